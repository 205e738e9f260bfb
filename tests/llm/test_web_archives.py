"""All pages and URLs in these tests are synthetic."""

import gzip
import json
import os
import zipfile

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from tests.llm.corpus import EDGE_CASE_TEXTS, with_conflicting_columns
from tests.support import make_df, to_sorted_tuples
from tidegauge.llm.binary_files import open_random_access
from tidegauge.llm.web_archives import (
    read_index,
    read_records,
    resolve_revisits,
    write_packages,
)
from tidegauge.llm.zip_directory import read_member, read_members

PAGES_SCHEMA = "page_id bigint, url string, html string"


def test_edge_case_pages_round_trip(spark, tmp_path):
    at_limit = "é" * 50
    below_limit = "x" * 99
    fake_headers = "a\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\nPK\x05\x06" * 5
    responses = [
        (100 + n, f"http://www.example.org/{n}", html)
        for n, html in enumerate(EDGE_CASE_TEXTS)
    ]
    responses += [
        (2, "http://example.org/a b\r\nX: é", at_limit),
        (3, None, below_limit),
        (4, "", below_limit),
        (5, "u", fake_headers),
    ]
    responses += [(5, "u", fake_headers), (6, "long", os.urandom(1_500_000).hex())]
    revisits = [
        (9, "http://example.org/", at_limit, 2),
        (None, None, at_limit, 2),
        (8, "v", fake_headers, 5),
    ]
    pages = with_conflicting_columns(
        make_df(spark, PAGES_SCHEMA, responses + [row[:3] for row in revisits]),
        "digest payload original",
    )
    folder = tmp_path / "with space"

    assert write_packages(pages.repartition(2), str(folder), package_records=4) == len(
        responses
    ) + len(revisits)

    resolved_df = resolve_revisits(
        read_records(read_index(spark, str(folder))),
        html=F.col("payload").cast("string"),
    )
    expected = [
        (page_id, "response", None, html or "") for page_id, _, html in responses
    ]
    expected += [
        (page_id, "revisit", original, html) for page_id, _, html, original in revisits
    ]
    assert to_sorted_tuples(resolved_df.drop("url")) == to_sorted_tuples(expected)
    archives = [
        gzip.decompress(zipfile.ZipFile(path).read("archive/data.warc.gz"))
        for path in folder.glob("*.wacz")
    ]
    assert len(archives) >= 5 and b"".join(archives).count(at_limit.encode()) == 1
    with pytest.raises(FileExistsError):
        write_packages(pages, str(folder))


def test_reads_only_requested_byte_ranges(spark, tmp_path):
    write_packages(
        make_df(spark, PAGES_SCHEMA, [(1, "a", "first"), (2, "b", "second")]).coalesce(
            1
        ),
        str(tmp_path / "out"),
    )
    index, (package,) = read_index(spark, str(tmp_path / "out")), tmp_path.glob(
        "out/*.wacz"
    )
    # One record is deliberately corrupted.
    corrupted = bytearray(package.read_bytes())
    corrupted[index.filter("url = 'a'").first().offset + 40] ^= 0xFF
    package.write_bytes(corrupted)
    assert to_sorted_tuples(
        read_records(index.filter("url = 'b'")).select("page_id", "payload")
    ) == [(2, b"second")]
    with pytest.raises(PythonException, match="cannot read bytes"):
        read_records(index).collect()


@pytest.mark.parametrize("zip64", [False, True])
def test_zip_directory_reader_matches_stdlib(tmp_path, monkeypatch, zip64):
    if zip64:
        monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 50)
        monkeypatch.setattr(zipfile, "ZIP_FILECOUNT_LIMIT", 2)
    contents = {
        "small": b"abc",
        "größer": os.urandom(3_000_000),
        "empty": b"",
        "packed": b"ab" * 10**6,
        "last": b"z",
    }
    with zipfile.ZipFile(tmp_path / "a.zip", "w") as package:
        package.comment = (
            b"PK\x05\x06 looks like the end record, and so does PK\x05\x06"
        )
        for name, content in contents.items():
            package.writestr(
                name,
                content,
                zipfile.ZIP_DEFLATED if name == "packed" else zipfile.ZIP_STORED,
            )
    assert (b"PK\x06\x06" in (tmp_path / "a.zip").read_bytes()[-300:]) == zip64
    with open_random_access(str(tmp_path / "a.zip")) as file:
        assert {
            member.name: b"".join(read_member(file, member))
            for member in read_members(file)
        } == contents

    (tmp_path / "cut.zip").write_bytes((tmp_path / "a.zip").read_bytes()[:-5])
    with open_random_access(str(tmp_path / "cut.zip")) as file, pytest.raises(
        ValueError, match="not a complete ZIP"
    ):
        list(read_members(file))


def test_reads_third_party_package(spark, tmp_path):
    record = b"WARC/1.0\r\nwarc-type: resource\r\nWARC-Target-URI: urn:x\r\nContent-Length: 2\r\n\r\nhi\r\n\r\n"
    entries = [
        {"url": "urn:x", "filename": name, "offset": "0", "length": str(len(record))}
        for name in "ab"
    ]
    with zipfile.ZipFile(tmp_path / "foreign.zip", "w") as package:
        package.writestr("archive/a", record)
        package.writestr("archive/b", record)
        lines = [
            "!meta 0 {}\n",
            *(f"urn:x 2024 {json.dumps(entry)}\n" for entry in entries),
        ]
        package.writestr(
            "indexes/index.cdx.gz",
            b"".join(gzip.compress(line.encode()) for line in lines),
        )
    records = read_records(read_index(spark, str(tmp_path))).select(
        "page_id", "record_type", "payload"
    )
    assert to_sorted_tuples(records) == [(None, "resource", b"hi")] * 2


def test_empty_table_yields_no_records(spark, tmp_path):
    assert write_packages(make_df(spark, PAGES_SCHEMA, []), str(tmp_path / "out")) == 0
    records = read_records(read_index(spark, str(tmp_path / "out")))
    assert resolve_revisits(records, size=F.length("payload")).collect() == []
