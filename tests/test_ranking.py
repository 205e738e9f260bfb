"""Tests for exact, approximate and staged AUC and KS metrics."""

import random

import pytest

from tests import brute_force
from tests.odd_tables import LABELS, SCORES
from tests.support import assert_same_rows, data_dir, make_df, run_sql, to_sorted_tuples
from tidegauge.cluster import session_settings
from tidegauge.operators import ranking
from tidegauge.operators.staged_auc import staged_auc
from tidegauge.plans import evaluation, evaluation_sql

SCORED_SCHEMA = "test_type string, label int, score double"


def test_auc_ks_matches_brute_force(spark):
    rng = random.Random(2)
    groups = {
        "smooth": [
            (label, rng.gauss(label, 1)) for label in rng.choices([0, 1], k=600)
        ],
        "reversed": [
            (label, rng.gauss(-9 * label, 1)) for label in rng.choices([0, 1], k=50)
        ],
        "odd": [(rng.choice(LABELS), rng.choice(SCORES)) for _ in range(200)],
        "one class": [(1, 0.3), (1, 0.4)],
        "one score": [(1, 0.0), (0, -0.0)],
    }
    scored_df = make_df(
        spark,
        SCORED_SCHEMA,
        [(name, *row) for name, rows in groups.items() for row in rows],
    )
    expected = [(name, *brute_force.auc_ks(rows)) for name, rows in groups.items()]
    assert_same_rows(
        ranking.evaluate_groups(scored_df).select("test_type", "auc", "ks"), expected
    )


def test_global_metrics_return_one_row_without_labelled_input(spark):
    unlabelled_df = make_df(spark, SCORED_SCHEMA, [("a", None, 0.5)])
    assert to_sorted_tuples(
        ranking.auc_ks(ranking.class_counts(unlabelled_df, []), [], with_threshold=True)
    ) == [(0, 0, 0, -1, None)]
    assert to_sorted_tuples(
        ranking.macro_average_metrics(ranking.evaluate_groups(unlabelled_df))
    )[0][:4] == (None, None, 0, 0)


@pytest.mark.parametrize(("surplus", "threshold"), [(0, 4.0), (1, 2.0)])
def test_ks_threshold_is_exact_for_very_large_counts(spark, surplus, threshold):
    n = 10**17
    counts = [
        (4.0, n, 0),
        (3.0, 0, n),
        (2.0, n + surplus, 0),
        (1.0, n - surplus, 2 * n),
    ]
    metrics_df = ranking.auc_ks(
        make_df(spark, "value double, pos bigint, neg bigint", counts),
        [],
        with_threshold=True,
    )
    assert_same_rows(metrics_df, [(3 * n, 3 * n, 2 / 3, 1 / 3, threshold)])


def assert_within_error(estimates, exact) -> None:
    for estimate, expected in zip(
        to_sorted_tuples(estimates), to_sorted_tuples(exact), strict=True
    ):
        assert estimate[:3] == expected[:3]
        if expected[4] == -1:
            assert estimate[3:] == (0, -1)
        else:
            assert estimate[3:] == pytest.approx(expected[3:], abs=0.005)
            assert all(0 <= metric <= 1 for metric in estimate[3:])


def test_estimates_match_exact_metrics_on_stored_scores(spark, odd_dir):
    for input_dir in (odd_dir, data_dir("sf0.1")):
        exact = run_sql(input_dir, evaluation_sql.AUC_KS_BY_TEST_TYPE)
        assert_within_error(evaluation.auc_ks_approximate(spark, input_dir), exact)


def test_estimates_are_accurate_for_extreme_ranges_and_heavy_ties(spark):
    rng = random.Random(3)
    transforms = {
        "narrow": lambda x: 0.5 + x * 1e-12,
        "vast": lambda x: 10 ** (x * 40),
        "tied": lambda x: float(round(x)),
        "nearly constant": lambda x: float(x > 4.3),
    }
    samples = [
        (label, rng.gauss(label, 1)) for label in rng.choices([0, 0, 1], k=20_000)
    ]
    scored_df = make_df(
        spark,
        SCORED_SCHEMA,
        [
            (name, label, transform(x))
            for name, transform in transforms.items()
            for label, x in samples
        ],
    )
    assert_within_error(
        ranking.estimate_auc_ks(scored_df, ["test_type"]),
        ranking.evaluate_groups(scored_df),
    )


@pytest.mark.parametrize("rows_per_slice", [20, 1000])
def test_staged_auc_is_independent_of_slice_and_batch_size(spark, rows_per_slice):
    rng = random.Random(4)
    rows = [
        (
            label,
            [
                1.0,
                rng.choice([0.0, -0.0, float(label)]),
                rng.gauss(label, 1),
                round(rng.gauss(-label, 1), 1),
            ],
        )
        for label in rng.choices([0, 1], k=400)
    ]
    expected = [
        (n + 1, brute_force.auc_ks([(label, scores[n]) for label, scores in rows])[0])
        for n in range(4)
    ]
    scores_df = make_df(spark, "label int, scores array<double>", rows)
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 7}):
        assert_same_rows(
            staged_auc(scores_df, lambda df: df, 4, rows_per_slice), expected
        )
