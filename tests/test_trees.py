"""Tests for scoring with stored trees and for early stopping."""

import random

import pytest

from tests import brute_force
from tests.odd_tables import model_trees, random_sparse_text
from tests.support import (
    assert_same_rows,
    broadcast_threshold,
    make_df,
    to_sorted_tuples,
)
from tidegauge.operators.trees import (
    auc_by_round,
    apply_early_stopping,
    with_margin,
    with_score,
)

SAMPLES_SCHEMA = "sample_id bigint, label int, libsvm_feature string"


@pytest.mark.parametrize("limit", [2000, 10**6], ids=["in parts", "at once"])
def test_margins_match_brute_force_tree_traversal(spark, limit):
    rng = random.Random(6)
    nodes = model_trees(rng)
    rows = [(n, rng.randrange(2), random_sparse_text(rng)) for n in range(300)]
    leaf_weights = [
        (n, label, brute_force.tree_leaf_weights(nodes, text))
        for n, label, text in rows
    ]
    samples_df = make_df(spark, SAMPLES_SCHEMA, rows)
    trees_df = make_df(spark, "model_trees", nodes)

    def compute_expected_auc(num_trees: int) -> float:
        return brute_force.auc_ks(
            [
                (label, round(sum(weights[:num_trees]), 9))
                for _, label, weights in leaf_weights
            ]
        )[0]

    with broadcast_threshold(spark, limit):
        assert_same_rows(
            with_margin(samples_df, trees_df),
            [(n, label, sum(weights)) for n, label, weights in leaf_weights],
        )
        assert_same_rows(
            auc_by_round(samples_df, trees_df),
            [(num_trees, compute_expected_auc(num_trees)) for num_trees in range(1, 8)],
        )


def test_large_batch_scoring_matches_row_by_row_scoring(spark):
    rng = random.Random(7)
    nodes = model_trees(rng)
    rows = [(n, 0, random_sparse_text(rng)) for n in range(12_000)]
    margins_df = with_margin(
        make_df(spark, SAMPLES_SCHEMA, rows).coalesce(1),
        make_df(spark, "model_trees", nodes),
    )
    assert_same_rows(
        margins_df,
        [
            (n, 0, sum(brute_force.tree_leaf_weights(nodes, text)))
            for n, _, text in rows
        ],
    )


def test_empty_model_predicts_probability_one_half(spark):
    samples_df = make_df(spark, SAMPLES_SCHEMA, [(1, 1, "a:1")])
    trees_df = make_df(spark, "model_trees", [])
    assert to_sorted_tuples(with_score(samples_df, trees_df)) == [(1, 1, 0.5)]
    assert to_sorted_tuples(auc_by_round(samples_df, trees_df)) == []


def test_auc_by_round_is_zero_without_labelled_samples(spark):
    trees_df = make_df(
        spark,
        "model_trees",
        [(tree_no, 0, None, 0.0, True, 0.1) for tree_no in range(2)],
    )
    assert to_sorted_tuples(
        auc_by_round(make_df(spark, SAMPLES_SCHEMA, [(1, None, "a:1")]), trees_df)
    ) == [(1, 0.0), (2, 0.0)]


def test_extreme_margins_produce_valid_probabilities(spark):
    nodes = [
        (0, 0, "a", 1.0, True, 0.0),
        (0, 1, None, 0.0, True, -1e300),
        (0, 2, None, 0.0, True, 1e300),
    ]
    samples_df = make_df(spark, SAMPLES_SCHEMA, [(1, 0, None), (2, 1, "a:1")])
    trees_df = make_df(spark, "model_trees", nodes)
    assert to_sorted_tuples(with_score(samples_df, trees_df)) == [
        (1, 0, 0.0),
        (2, 1, 1.0),
    ]
    assert to_sorted_tuples(auc_by_round(samples_df, trees_df)) == [(1, 1.0)]


@pytest.mark.parametrize(
    ("aucs", "last", "best"),
    [
        ([0.6, 0.7, 0.7, 0.6, 0.9], 4, 2),
        ([0.6, 0.5, 0.7, 0.6, 0.8], 5, 5),
        ([0.0] * 5, 3, 1),
        ([0.7, 0.6], 2, 1),
    ],
)
def test_early_stopping_selects_earliest_best_round(spark, aucs, last, best):
    rounds_df = apply_early_stopping(
        make_df(spark, "round_no int, auc double", list(enumerate(aucs, 1))), patience=2
    )
    assert to_sorted_tuples(rounds_df) == [
        (round_no, aucs[round_no - 1], round_no == best)
        for round_no in range(1, last + 1)
    ]
