import random
from collections import defaultdict

import numpy as np
import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS, ascii_lower, documents, generate_text
from tests.support import assert_same_rows, broadcast_threshold
from tidegauge.llm import line_dedup
from tidegauge.llm.arrays import mix64
from tidegauge.llm.bloom import RepeatFilter, may_repeat, build_sparse_filter
from tidegauge.llm.line_dedup import drop_shared_lines, suspected_lines


def brute_force(rows: list[tuple], choose) -> list[tuple]:
    def normalize(line: str) -> str:
        return ascii_lower(line.strip(" \t\n\x0b\x0c\r"))

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalize(line)] |= {doc_id} - {None}
    retained_id_by_line = {
        line: choose(ids)
        for line, ids in doc_ids_by_line.items()
        if len(line) >= 40 and len(ids) >= 5
    }
    results = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if retained_id_by_line.get(normalize(line), doc_id) == doc_id
        ]
        results.append(
            (
                doc_id,
                text and "\n".join(retained_lines),
                len(lines),
                len(lines) - len(retained_lines),
            )
        )
    return results


def make_edge_case_rows() -> list[tuple]:
    rng = random.Random(3)
    footer = "All Rights Reserved by the Made-Up Publishing House"
    shared_lines = [
        footer,
        f" \t{footer.upper()}\r",
        f" {footer}",
        "é" * 39,
        "é" * 40,
        "É" * 40,
        "",
        "short",
    ]
    texts = [
        "\n".join(rng.choices([*shared_lines, generate_text(rng, 12)], k=5))
        for _ in range(40)
    ]
    long_text = "\n".join(
        footer if n % 2 else generate_text(rng, 9) for n in range(30_000)
    )
    duplicate_id_rows = [
        (200 + n % 4, "a line that stands in six rows but under four ids")
        for n in range(6)
    ]
    return [
        *enumerate([*texts, *EDGE_CASE_TEXTS, long_text]),
        *duplicate_id_rows,
        (None, footer),
        (99, footer),
        (99, f"x\n{footer}"),
    ]


@pytest.mark.parametrize(
    ("keep", "choose", "limit"),
    [("first", min, 1 << 20), ("last", max, 256), ("last", max, 8)],
)
def test_line_dedup_matches_brute_force_even_with_saturated_bloom_filter(
    spark, keep, choose, limit
):
    rows = make_edge_case_rows()
    with broadcast_threshold(spark, limit):
        cleaned = drop_shared_lines(
            documents(spark, rows, "n_lines digest text_hash keeper"), keep=keep
        )
    expected = [(*row, "mine", "mine") for row in brute_force(rows, choose)]
    assert_same_rows(
        cleaned.select("doc_id", "text", "n_lines", "n_dropped", "digest", "keeper"),
        expected,
    )


@pytest.mark.parametrize(
    "limit", [1 << 20, 1200], ids=["16 bits a line", "under 1 bit a line"]
)
def test_prunes_most_unique_lines_before_shuffle(spark, limit):
    template = "line {} of document {} is like no other line at all"
    texts = [
        "\n".join(template.format(n, doc_id) for n in range(50))
        for doc_id in range(200)
    ]
    with broadcast_threshold(spark, limit):
        candidates = suspected_lines(documents(spark, [*texts, texts[0]]), 40).collect()
    assert (
        sum(row.doc_id in (0, 200) for row in candidates) == 100
        and len(candidates) < 100 + 0.02 * 10_000
    )


def test_finds_duplicates_across_segments_and_batches_within_a_task(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "_HASHES_AT_ONCE", 1000)
    lines = [
        f"line number {n} is like no other line in this table" for n in range(60_000)
    ]
    texts = [
        "\n".join(lines[start : start + 1000]) for start in range(0, len(lines), 1000)
    ]
    docs = documents(spark, [*texts, "\n".join(lines[::100])]).coalesce(1)
    with broadcast_threshold(spark, 8000):
        assert line_dedup.build_repeated_line_filter(docs, 40).nbytes == 8000
        candidates = suspected_lines(docs, 40).collect()
    n_duplicates = sum(row.doc_id == 60 or row.line_no % 100 == 0 for row in candidates)
    assert n_duplicates == 1200 and len(candidates) < n_duplicates + 0.02 * len(lines)


@pytest.mark.parametrize("size", [1, 1000, 1 << 23, (1 << 28) - 1])
def test_folded_word_indices_match_smaller_filter(size):
    hashes = mix64(np.arange(5000))
    fold_factor = line_dedup._fold_factor(10**12, size)
    assert (
        np.unique(
            build_sparse_filter(hashes, size * fold_factor)[0] // fold_factor
        ).tolist()
        == build_sparse_filter(hashes, size)[0].tolist()
    )


def test_merged_partial_filters_match_full_filter():
    values = np.random.default_rng(4).integers(3000, size=2000)
    full_filter = RepeatFilter(300)
    merged = RepeatFilter(300)
    full_filter.add(mix64(values))
    for batch in np.array_split(values, 700):
        partial_filter = RepeatFilter(300)
        partial_filter.add(mix64(batch))
        merged.merge(np.arange(300), partial_filter.once, partial_filter.twice)
    assert (merged.once == full_filter.once).all() and (
        merged.twice == full_filter.twice
    ).all()
    assert may_repeat(
        full_filter.twice, mix64(np.flatnonzero(np.bincount(values) > 1))
    ).all()


def test_empty_input_returns_no_rows(spark):
    assert drop_shared_lines(documents(spark, [])).collect() == []
