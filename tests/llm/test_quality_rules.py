import random
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text, split_words
from tests.support import assert_same_rows, get_query_plan
from tidegauge.llm.quality_rules import fit_log_ratios, evaluate_quality

COUNT_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def brute_force(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    n_repeated = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(8)
        }
    )
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    failed = len(words) < 20 or 100 * n_repeated > 30 * len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def test_counts_match_brute_force_on_edge_cases(spark):
    rng = random.Random(1)
    passage = " ".join(f"p{n}" for n in range(9))
    at_threshold = " ".join([passage, *(f"w{n}" for n in range(42)), passage])
    texts = [
        *EDGE_CASE_TEXTS,
        "a\n \na\n \na \nb\na",
        "go " * 8,
        "go " * 9,
        at_threshold,
        generate_text(rng, 300_000, 12),
    ]
    rows = [*enumerate(texts), (None, passage), (7, passage), (7, passage)]
    quality_df = evaluate_quality(
        documents(spark, rows, "kept N_WORDS result other.name"), np.zeros(16)
    )
    assert_same_rows(
        quality_df.select("doc_id", *COUNT_COLUMNS),
        [(doc_id, *brute_force(text)) for doc_id, text in rows],
    )
    assert brute_force(at_threshold)[-2:] == (18, False)
    assert all(
        row.kept != row.base_failed and row.result == row["other.name"] == "mine"
        for row in quality_df.collect()
    )


def test_drops_texts_unlike_trusted_corpus_at_any_length(spark):
    rng = random.Random(2)
    clean = [generate_text(rng, rng.choice([25, 200, 2000])) for _ in range(120)]
    # Deliberately corrupted prose.
    corrupted = [
        generate_text(rng, size).replace(" ", sep)
        for size in (25, 2000)
        for sep in ("!! ", " | ", "### ")
    ]
    raw_df = documents(spark, clean + corrupted)
    filtered_df = evaluate_quality(
        raw_df, fit_log_ratios(documents(spark, clean[:60]), raw_df)
    ).filter("kept")
    assert sorted(row.doc_id for row in filtered_df.collect()) == list(range(120))
    assert get_query_plan(filtered_df.select("doc_id")).count("ArrowEvalPython (") == 1


def test_keeps_clean_text_regardless_of_duplicate_count(spark):
    rng = random.Random(3)
    texts = [generate_text(rng, 200) for _ in range(100)]
    raw_df = documents(
        spark, texts + [texts[98]] * 100 + [f"{texts[99]} copy {i}" for i in range(100)]
    )
    assert all(
        row.kept
        for row in evaluate_quality(
            raw_df, fit_log_ratios(documents(spark, texts[:50]), raw_df)
        ).collect()
    )


def test_small_and_large_duplicate_groups_count_as_one_text(spark):
    texts = [" ".join(f"{letter}{n}" for n in range(8)) for letter in "abc"]
    trusted_df = documents(spark, texts[:2])
    unique_df = documents(spark, texts)
    duplicates_df = (
        spark.range(140_000)
        .selectExpr("id", f"'{texts[0]}'")
        .union(documents(spark, [texts[1]]))
    )
    assert np.allclose(
        fit_log_ratios(trusted_df, unique_df.union(duplicates_df)),
        fit_log_ratios(trusted_df, unique_df),
    )


def test_texts_sharing_only_a_footer_are_not_downweighted(spark):
    footer = " ".join(f"footer{n}" for n in range(20))
    texts = [" ".join([*(f"w{i}x{n}" for n in range(40)), footer]) for i in range(100)]
    ratios = fit_log_ratios(
        documents(spark, ["a"]),
        documents(spark, [*texts, "a"]),
        buckets=1 << 20,
        pseudo_count=1,
    )
    n_terms = 100 * (60 + 59) + 1
    assert ratios.max() == pytest.approx(np.log(2) - np.log(1 + 1 / n_terms), abs=1e-9)


def test_log_ratios_compare_two_smoothed_multinomials(spark):
    ratios = fit_log_ratios(
        documents(spark, ["a"] * 4),
        documents(spark, ["a", "b"] * 4 + [None]),
        pseudo_count=1,
    )
    scores = {
        row.text: row.log_ratio
        for row in evaluate_quality(
            documents(spark, ["a", "b", "a b"]), ratios
        ).collect()
    }
    assert scores == pytest.approx(
        {"a": np.log(5 / 3), "b": np.log(1 / 3), "a b": np.log(5 / 9) / 3}
    )


def test_empty_tables_yield_zero_log_ratios_and_no_rows(spark):
    empty_df = documents(spark, [])
    nonempty_df = documents(spark, ["a b"])
    assert (
        not fit_log_ratios(empty_df, nonempty_df).any()
        and not fit_log_ratios(nonempty_df, empty_df).any()
    )
    assert evaluate_quality(empty_df, np.zeros(16)).collect() == []
