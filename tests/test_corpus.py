"""Tests for text folder I/O, tokenizers and block packing. All text is synthetic."""

import gzip
import random
from functools import partial

import pytest
import tokenizers

from tests import brute_force
from tests.support import (
    broadcast_threshold,
    data_dir,
    make_df,
    to_sorted_tuples,
    word_tokenizer_json,
)
from tidegauge.cluster import session_settings
from tidegauge.jobs.corpus import store_text_folder_blocks
from tidegauge.operators.tokenizing import (
    encoder_from_json,
    piece_tokenizer,
    pretrained_tokenizer,
)
from tidegauge.plans.corpus import tokenize_with_pretrained_model
from tidegauge.sources.inputs import load
from tidegauge.sources.text_folders import (
    read_text_folders,
    scan_text_folders,
    write_text_folders,
)

CODES = {"a": 2, "ab": 3, "abab ": 4, " ": 5, "b😀": 6, ".*": 7, "": 8}
LINES_SCHEMA = "folder string, file_name string, line_no bigint, text string"


def write_file(path, content: bytes) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(content)


def random_texts(count: int) -> list[str]:
    rng = random.Random(9)
    return [
        "".join(rng.choices("aabb .*😀", k=rng.randrange(25))) for _ in range(count)
    ]


@pytest.fixture
def pieces(spark):
    return make_df(spark, "token_pieces", list(CODES.items()))


def test_reader_handles_lf_and_crlf_and_preserves_empty_lines(spark, tmp_path):
    root = tmp_path / "a [b] é%20"
    write_file(root / "one" / "a.txt", b"x\r\n\r\n \ty\rz\n")
    write_file(root / "two" / "a.txt", b"\nno ending")
    write_file(root / "two" / "deep" / "b.txt", b"nested\n")
    write_file(root / "two" / "empty.txt", b"")
    assert to_sorted_tuples(read_text_folders(spark, str(root))) == [
        ("one", "a.txt", 0, "x"),
        ("one", "a.txt", 1, ""),
        ("one", "a.txt", 2, " \ty\rz"),
        ("two", "a.txt", 0, ""),
        ("two", "a.txt", 1, "no ending"),
        ("two", "deep/b.txt", 0, "nested"),
    ]


def test_large_file_round_trips_across_multiple_partitions(spark, tmp_path):
    rows = [
        ("train", "big.txt", line_no, text)
        for line_no, text in enumerate(random_texts(3000))
    ]
    write_text_folders(
        make_df(spark, LINES_SCHEMA, rows).repartition(5), str(tmp_path / "root")
    )
    assert (tmp_path / "root/train/big.txt").read_bytes() == "".join(
        f"{row[3]}\n" for row in rows
    ).encode()
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": 2000}):
        assert (
            to_sorted_tuples(read_text_folders(spark, str(tmp_path / "root"))) == rows
        )


def test_special_paths_and_root_level_files_round_trip(spark, tmp_path):
    paths = [
        ("a", "_notes.txt"),
        ("a", "a:b.txt"),
        ("a", "log.gz"),
        ("_b", "plain.txt"),
        ("", "flat.txt"),
    ]
    texts = ["\ufeffmarked", *random_texts(60), "x" * 700, ""]
    rows = [
        (*path, line_no, text) for path in paths for line_no, text in enumerate(texts)
    ]
    write_text_folders(make_df(spark, LINES_SCHEMA, rows), str(tmp_path / "root"))
    write_file(
        tmp_path / "root/a/real.gz", gzip.compress("\r\n".join(texts[1:-1]).encode())
    )
    write_file(tmp_path / "root/a/.hidden", b"passed over")
    rows += [
        ("a", "real.gz", line_no, text) for line_no, text in enumerate(texts[1:-1])
    ]
    assert to_sorted_tuples(
        read_text_folders(spark, str(tmp_path / "root"), split_bytes=37)
    ) == sorted(rows)


@pytest.mark.parametrize("folders", [None, ["a", "_b", "c:d"]], ids=["all", "named"])
def test_only_special_paths_use_byte_range_reads(spark, tmp_path, folders):
    special_paths = [
        ("a", "_notes.txt"),
        ("a", "a:b.txt"),
        ("a", "log.gz"),
        ("_b", "x.txt"),
        ("c:d", "x.txt"),
    ]
    regular_paths = [("a", "plain.txt"), ("a", "deep/er/plain.txt")]
    for folder, file_name in special_paths + regular_paths:
        write_file(tmp_path / folder / file_name, b"one\ntwo\n")
    lines_df = scan_text_folders(spark, str(tmp_path), folders, split_bytes=4).filter(
        "text = 'two'"
    )
    expected = [(*path, 4) for path in special_paths] + [
        (*path, 0) for path in regular_paths
    ]
    assert to_sorted_tuples(
        lines_df.select("folder", "file_name", "line_id.split")
    ) == sorted(expected)


def test_root_level_files_have_empty_folder_name(spark, tmp_path):
    write_file(tmp_path / "a.txt", b"x\n")
    assert to_sorted_tuples(read_text_folders(spark, str(tmp_path))) == [
        ("", "a.txt", 0, "x")
    ]


def test_empty_corpus_round_trips(spark, tmp_path):
    write_text_folders(make_df(spark, LINES_SCHEMA, []), str(tmp_path / "root"))
    assert to_sorted_tuples(read_text_folders(spark, str(tmp_path / "root"))) == []


def test_writer_raises_if_output_folder_exists(spark, tmp_path):
    with pytest.raises(FileExistsError):
        write_text_folders(
            make_df(spark, LINES_SCHEMA, [("train", "a.txt", 0, "x")]), str(tmp_path)
        )


@pytest.mark.parametrize("limit", [0, 10**6], ids=["joined", "broadcast"])
def test_piece_tokenizer_uses_longest_match(spark, pieces, limit):
    texts = [*random_texts(200), "abab" * 500]
    with broadcast_threshold(spark, limit):
        tokenized_df = piece_tokenizer(pieces)(
            make_df(spark, "line int, text string", list(enumerate(texts)))
        )
    expected = [brute_force.tokenize(text, CODES) for text in texts]
    assert to_sorted_tuples(tokenized_df) == [
        (line_no, ids, [1] * len(ids)) for line_no, ids in enumerate(expected)
    ]


def test_longest_match_handles_long_prefix_chain(spark):
    tokenizer = piece_tokenizer(
        make_df(
            spark, "token_pieces", [(" " * length, length) for length in range(2, 1200)]
        )
    )
    assert to_sorted_tuples(
        tokenizer(make_df(spark, "text string", [(" " * 1300,)]))
    ) == [([1, 1199, 101], [1, 1, 1])]


def test_json_tokenizer_does_not_truncate_or_pad(spark):
    tokenizer = pretrained_tokenizer(partial(encoder_from_json, word_tokenizer_json()))
    lines_df = make_df(
        spark, "line int, text string", [(0, "low tide " * 300), (1, "ebb")]
    )
    assert to_sorted_tuples(tokenizer(lines_df)) == [
        (0, [1, 2] * 300, [1] * 600),
        (1, [0], [1]),
    ]


def test_corpus_tokenization_matches_local_tokenizer_per_line(spark, odd_dir):
    for input_dir in (odd_dir, data_dir("sf0.01")):
        tokenizer = tokenizers.Tokenizer.from_str(
            dict(load(spark, input_dir, "tokenizer_files").collect())["tokenizer.json"]
        )
        tokenizer.no_padding()
        tokenizer.no_truncation()
        encoded = [
            (line, tokenizer.encode(line.text))
            for line in load(spark, input_dir, "corpus_lines").collect()
        ]
        expected = [
            (line.line_id, line.folder, tokens.ids, tokens.attention_mask)
            for line, tokens in encoded
        ]
        assert to_sorted_tuples(
            tokenize_with_pretrained_model(spark, input_dir)
        ) == sorted(expected)


def test_blocks_are_partitioned_by_folder(spark, pieces, tmp_path):
    for path, content in {
        "train_data/2": b"ab\n",
        "train_data/10": b"a?\n",
        "eval_data/1": b" a",
        "x/1": b"a",
    }.items():
        write_file(tmp_path / "text" / path, content)
    blocks_df = store_text_folder_blocks(
        spark, f"{tmp_path}/text", piece_tokenizer(pieces), f"{tmp_path}/blocks", 2
    )
    assert to_sorted_tuples(blocks_df.select("folder", "block_no", "labels")) == [
        ("eval_data", 0, [1, 5]),
        ("train_data", 0, [1, 2]),
        ("train_data", 1, [0, 1]),
    ]
    assert sorted(path.name for path in tmp_path.glob("blocks/folder=*")) == [
        "folder=eval_data",
        "folder=train_data",
    ]
