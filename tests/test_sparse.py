"""Tests for sparse feature parsing, feature dictionaries and vector encoding."""

import random

from pyspark.ml.linalg import SparseVector

from tests import brute_force
from tests.odd_tables import random_sparse_text
from tests.support import evaluate, make_df, to_sorted_tuples
from tidegauge.functions.sparse import entries, ml_vector, rejected_tokens
from tidegauge.jobs.encoding import (
    dictionary_table,
    refresh_dictionary,
    save_dictionary,
    save_matrix,
)
from tidegauge.operators.sparse import build_dictionary, encode_vectors, key_auc_ks


def samples(spark, *texts: str | None):
    rows = [
        {"sample_id": sample_id, "libsvm_feature": text, "label": 1}
        for sample_id, text in enumerate(texts)
    ]
    return make_df(spark, "train_samples", rows)


def test_entries_match_brute_force_on_random_text(spark):
    rng = random.Random(5)
    texts = [random_sparse_text(rng) for _ in range(3000)] + [
        " ".join(f"k{n % 20_000}:{n}" for n in range(50_000))
    ]
    parsed = evaluate(spark, "text string", texts, entries("text"))
    assert [sorted(map(tuple, row)) for row in parsed] == [
        sorted(brute_force.entries(t).items()) for t in texts
    ]


def test_rejected_tokens_report_first_rejection_reason(spark):
    (rejected,) = evaluate(
        spark,
        "text string",
        ["a:1  word a:1:2 a:0.00 a:NaN b:1e999 :3."],
        rejected_tokens("text"),
    )
    assert sorted(map(tuple, rejected)) == [
        (0, "a:1", "overwritten"),
        (2, "word", "no_colon"),
        (3, "a:1:2", "many_colons"),
        (5, "a:NaN", "bad_value"),
        (6, "b:1e999", "bad_value"),
    ]


def test_vectors_use_code_point_order_and_keep_explicit_zeros(spark):
    dictionary_df = build_dictionary(samples(spark, "2:1 a:x", "10:1 😀:1 ～:1"))
    encoded_df = encode_vectors(
        samples(spark, "2:0 😀:1.5 10:3", "2:0.00 unknown:4 a", None), dictionary_df
    )
    vectors_df = encoded_df.orderBy("sample_id").select(
        ml_vector(encoded_df.vector_size, "indices", "vector_values")
    )
    assert [row[0] for row in vectors_df.collect()] == [
        SparseVector(5, {0: 3, 1: 1e-6, 4: 1.5}),
        SparseVector(5, {}),
        SparseVector(5, {}),
    ]


def test_constant_feature_returns_sentinel_metrics(spark):
    rows = [(1, None, 202301, "always:1 often:1", 1), (2, None, 202301, "always:1", 0)]
    assert to_sorted_tuples(key_auc_ks(make_df(spark, "train_samples", rows))) == [
        ("always", 2, 0, -1),
        ("often", 1, 1, 1),
    ]


def test_dictionary_refresh_is_idempotent_and_keeps_previous_version(spark, tmp_path):
    save_dictionary(samples(spark, "b:1 d:1 d:2"), str(tmp_path))
    for _ in range(2):
        index_mapping_df = refresh_dictionary(
            samples(spark, "a:1 d:1"), str(tmp_path), "july"
        )
        assert to_sorted_tuples(index_mapping_df) == [
            ("a", None, 0),
            ("b", 0, 1),
            ("d", 1, 2),
        ]
    table = dictionary_table(spark, str(tmp_path))
    assert to_sorted_tuples(table.latest(before=1)) == [("b", 0, 1), ("d", 1, 1)]
    assert to_sorted_tuples(table.latest()) == [("a", 0, 1), ("b", 1, 1), ("d", 2, 2)]


def test_matrix_is_saved_with_its_dictionary(spark, tmp_path):
    matrix_df = save_matrix(samples(spark, "b:2 a:1", None, "b:3"), str(tmp_path))
    assert to_sorted_tuples(matrix_df) == [
        (0, 1, 0, 0, [0, 1], [1, 2]),
        (1, 1, 1, 2, [], []),
        (2, 1, 2, 2, [1], [3]),
    ]
    (version_dir,) = tmp_path.iterdir()
    assert to_sorted_tuples(spark.read.parquet(str(version_dir / "dictionary"))) == [
        ("a", 0, 1),
        ("b", 1, 2),
    ]
