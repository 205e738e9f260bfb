"""Tests for the validation split, model fitting, model persistence and training jobs."""

import math
import random
from collections import defaultdict
from dataclasses import replace
from itertools import islice

import pytest
from pyspark.sql import functions as F

from tests import brute_force
from tests.odd_tables import random_sparse_text
from tests.support import (
    assert_same_rows,
    broadcast_threshold,
    data_dir,
    list_data_files,
    make_df,
    run_sql,
    to_sorted_tuples,
)
from tidegauge.jobs import training
from tidegauge.operators import boosting, tree_growing
from tidegauge.operators.boosting import fit_model, build_node_table, prepare_training
from tidegauge.operators.holdout import with_holdout
from tidegauge.operators.tree_growing import BoostingParameters, grow_trees
from tidegauge.operators.trees import with_score
from tidegauge.plans import models, sparse_sql
from tidegauge.sources.inputs import load
from tidegauge.sources.models import find_latest_model

FAST_PARAMETERS = BoostingParameters(max_depth=2, max_rounds=2)


def make_samples_df(spark, rows: list[tuple]):
    """Build a samples DataFrame from ``(ds, text, label)`` tuples."""
    return make_df(
        spark,
        "predict_samples",
        [(n, None, ds, "all", text, y) for n, (ds, text, y) in enumerate(rows)],
    )


def compute_auc(rows) -> float:
    return brute_force.auc_ks([(row.label, row.score) for row in rows])[0]


def group_rows(rows, *columns: str) -> dict:
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row[column] for column in columns)].append(row)
    return groups


@pytest.mark.parametrize(
    ("size", "share", "held"),
    [
        (0, 0.1, 0),
        (1, 0.1, 1),
        (30, 0.1, 3),
        (31, 0.1, 4),
        (9, 0, 0),
        (9, 1, 9),
        (200_001, 0.7, 140_001),
    ],
)
def test_holdout_count_is_exact(spark, size, share, held):
    flags = [
        flag
        for _, flag in to_sorted_tuples(with_holdout(spark.range(size), "id", share))
    ]
    assert (len(flags), sum(flags)) == (size, held)


def test_split_depends_on_seed_but_not_on_row_order_or_partitioning(spark):
    ids_df = spark.range(500)
    split = to_sorted_tuples(with_holdout(ids_df, "id", seed=3))
    assert (
        to_sorted_tuples(
            with_holdout(ids_df.orderBy(F.desc("id")).repartition(5), "id", seed=3)
        )
        == split
    )
    assert to_sorted_tuples(with_holdout(ids_df, "id", seed=4)) != split


def test_split_is_uniform_across_labels_months_and_ids(spark):
    rows = sorted(models.train_validation_split(spark, data_dir("sf0.1")).collect())
    id_deciles = [
        rows[len(rows) * n // 10 : len(rows) * (n + 1) // 10] for n in range(10)
    ]
    assert sum(row.held_out for row in rows) == math.ceil(len(rows) / 10)
    for group in [
        *group_rows(rows, "label").values(),
        *group_rows(rows, "ds").values(),
        *id_deciles,
    ]:
        assert (
            abs(sum(row.held_out for row in group) - len(group) / 10)
            <= 1.5 * math.sqrt(len(group)) + 2
        )


def score_texts(spark, trees_df, texts: list) -> list[float]:
    return [
        row[-1]
        for row in to_sorted_tuples(
            with_score(
                make_samples_df(spark, [(202301, text, None) for text in texts]),
                trees_df,
            )
        )
    ]


@pytest.fixture(scope="module")
def noisy(spark):
    """Prepare training data from edge-case feature text with random labels."""
    rng = random.Random(8)
    return prepare_training(
        make_samples_df(
            spark,
            [(202301, random_sparse_text(rng), rng.randrange(2)) for _ in range(400)],
        ),
        64,
    )


def test_stump_splits_and_leaf_weights_match_brute_force(noisy):
    nodes = to_sorted_tuples(
        build_node_table(
            noisy,
            list(islice(grow_trees(noisy.matrix, BoostingParameters(1, 0.5), 0), 5)),
        )
    )
    rows = noisy.samples.filter("NOT held_out").collect()
    feature_maps = [brute_force.entries(row.libsvm_feature) for row in rows]

    for tree_no in range(1, 5):
        margins = [
            sum(brute_force.tree_leaf_weights(nodes[: 3 * tree_no], row.libsvm_feature))
            for row in rows
        ]
        scores = [1 / (1 + math.exp(-margin)) for margin in margins]

        def compute_child_stats(
            key: str, threshold: float, absent_left: bool
        ) -> list[tuple[float, float]]:
            left_mask = [
                features[key] < threshold if key in features else absent_left
                for features in feature_maps
            ]
            children = [
                [
                    (p, row.label)
                    for p, row, is_left in zip(scores, rows, left_mask)
                    if is_left == side
                ]
                for side in (1, 0)
            ]
            valid_children = [child for child in children if len(child) >= 5]
            return [
                (
                    sum(p - label for p, label in child),
                    1 + sum(p * (1 - p) for p, _ in child),
                )
                for child in valid_children
            ]

        def score_split(split: tuple) -> float:
            return (
                sum(gradient**2 / hessian for gradient, hessian in stats)
                if len(stats := compute_child_stats(*split)) == 2
                else 0
            )

        root, left, right = nodes[3 * tree_no : 3 * tree_no + 3]
        candidate_splits = {
            (*entry, side)
            for features in feature_maps
            for entry in features.items()
            for side in (False, True)
        }
        assert score_split(root[2:5]) == pytest.approx(
            max(map(score_split, candidate_splits)), rel=1e-3
        )
        assert [left[-1], right[-1]] == pytest.approx(
            [-0.5 * g / h for g, h in compute_child_stats(*root[2:5])], abs=1e-4
        )


def test_distributed_training_matches_in_memory_training(spark, noisy, monkeypatch):
    parameters = BoostingParameters(
        max_depth=2, min_leaf_rows=1, subsample=0.8, column_share=0.6, positive_weight=3
    )
    in_memory_trees = list(islice(grow_trees(noisy.matrix, parameters, 5), 3))
    monkeypatch.setattr(tree_growing, "_TREES_PER_CHECKPOINT", 2)
    with broadcast_threshold(spark, 0):
        assert (
            list(islice(grow_trees(noisy.matrix.repartition(3), parameters, 5), 3))
            == in_memory_trees
        )
    assert (
        all(len(tree) > 3 for tree in in_memory_trees)
        and next(grow_trees(noisy.matrix, parameters, 6)) != in_memory_trees[0]
    )
    assert (
        len(next(grow_trees(noisy.matrix, replace(parameters, min_gain=1000), 5))) == 1
    )


def test_fit_stops_early_without_regrowing_trees(noisy, monkeypatch):
    grown_trees = []
    monkeypatch.setattr(
        boosting,
        "grow_trees",
        lambda *args: (grown_trees.append(t) or t for t in grow_trees(*args)),
    )
    rounds = to_sorted_tuples(
        fit_model(noisy, BoostingParameters(max_rounds=1000)).rounds
    )
    (best_round,) = [round_no for round_no, _, is_best in rounds if is_best]
    assert (
        len(grown_trees) == len(rounds) == best_round + 100
        and BoostingParameters().max_rounds > 100
    )


def test_default_parameters_learn_rare_features(spark, tmp_path):
    rows = [(202301, f"common:1 tag{i % 200}:1", i % 2) for i in range(20_000)]
    model, _ = training.train_classifier(make_samples_df(spark, rows), str(tmp_path))
    scores = score_texts(spark, model.trees(), [text for _, text, _ in rows[:200]])
    assert min(scores[1::2]) > 0.5 > max(scores[0::2])


def test_distinguishes_rare_zero_from_missing_in_high_cardinality_feature(
    spark, tmp_path
):
    rng = random.Random(12)
    rows = [(f"a:{rng.uniform(-50, 50)}", rng.randrange(2)) for _ in range(8730)] + [
        ("a:0", 1),
        ("", 0),
    ] * 135
    model, _ = training.train_classifier(
        make_samples_df(spark, [(202301, *row) for row in rows]), str(tmp_path)
    )
    zero_score, missing_score = score_texts(spark, model.trees(), ["a:0", ""])
    assert zero_score > 0.6 and missing_score < 0.2


def test_published_tree_table_respects_training_parameters(spark):
    trees_df = models.train_tree_table_job(spark, data_dir("sf0.01"))
    nodes = {(row.tree_no, row.node_no): row for row in trees_df.collect()}
    labelled_df = load(spark, data_dir("sf0.01"), "train_samples").filter(
        "label IN (0, 1)"
    )
    rows = with_score(
        labelled_df, make_df(spark, "model_trees", [row[:6] for row in nodes.values()])
    ).collect()
    for (tree_no, node_no), node in nodes.items():
        child_row_counts = [
            nodes[tree_no, n].row_count
            for n in (2 * node_no + 1, 2 * node_no + 2)
            if (tree_no, n) in nodes
        ]
        assert (len(child_row_counts), sum(child_row_counts)) == (
            (0, 0) if node.feature_key is None else (2, node.row_count)
        )
        assert (
            node_no < 31
            and node.row_count >= (5 if node_no else len(rows))
            and math.isfinite(node.threshold)
        )
    assert any(
        node.feature_key and node.absent_left != (0 < node.threshold)
        for node in nodes.values()
    )
    weighted_error = sum(
        (1 + 2 * row.label) * (row.score - row.label) for row in rows
    ) / sum(1 + 2 * row.label for row in rows)
    assert compute_auc(rows) >= 0.75 and abs(weighted_error) < 0.02


def test_training_distinguishes_zero_from_missing_stops_early_and_saves_best_round(
    spark, other_session, tmp_path
):
    rows = [(202301, "a:0", 1), (202301, None, 0)] * 100 + [
        (202301, "unlabelled:1", -1)
    ]
    parameters = BoostingParameters(max_depth=1, max_rounds=50, patience=2)
    training.train_classifier(
        make_samples_df(spark, rows), str(tmp_path), parameters, seed=7
    )

    model = find_latest_model(other_session, str(tmp_path))
    assert to_sorted_tuples(model.rounds()) == [
        (1, 1.0, True),
        (2, 1.0, False),
        (3, 1.0, False),
    ]
    assert to_sorted_tuples(model.dictionary()) == [("a", 0, 100), ("unlabelled", 1, 1)]
    assert {row.tree_no for row in model.trees().collect()} == {0}
    assert model.parameters()["seed"] == 7
    zero_row, missing_row = to_sorted_tuples(
        with_score(make_samples_df(other_session, rows[:2]), model.trees())
    )
    assert zero_row[-1] > 0.8 and missing_row[-1] < 0.2


def test_training_continues_while_validation_auc_improves(spark, tmp_path):
    rng = random.Random(11)
    feature_values = [rng.choices([1, 2], k=7) for _ in range(3000)]
    rows = [
        (202301, " ".join(f"k{i}:{v}" for i, v in enumerate(row)), int(sum(row) > 10))
        for row in feature_values
    ]
    parameters = BoostingParameters(max_depth=1, max_rounds=5, patience=2)
    model, _ = training.train_classifier(
        make_samples_df(spark, rows), str(tmp_path), parameters
    )
    assert [row[0::2] for row in to_sorted_tuples(model.rounds())] == [
        (round_no, round_no == 5) for round_no in range(1, 6)
    ]
    assert {row.tree_no for row in model.trees().collect()} == set(range(5))


@pytest.mark.parametrize(
    "rows",
    [[], [("a:1", 1)], [("a:1", 0), ("a:2", 0)] * 5, [(None, 0), ("", 1)] * 5],
    ids=lambda rows: str(rows[:2]),
)
def test_degenerate_training_data_produces_valid_model(spark, tmp_path, rows):
    samples_df = make_samples_df(spark, [(202301, *row) for row in rows])
    model, _ = training.train_classifier(samples_df, str(tmp_path), FAST_PARAMETERS)
    scores = [row.score for row in with_score(samples_df, model.trees()).collect()]
    assert len(scores) == len(rows) and all(0 < score < 1 for score in scores)


def test_training_handles_edge_case_feature_text(spark, odd_dir):
    scored_df = models.train_classifier_job(spark, odd_dir, FAST_PARAMETERS)
    labelled_df = load(spark, odd_dir, "train_samples").filter("label IN (0, 1)")
    rows = scored_df.join(labelled_df, ["sample_id", "label"]).collect()
    assert len(rows) == labelled_df.count() and all(0 <= row.score <= 1 for row in rows)
    assert all(
        len({row.score for row in group}) == 1
        for group in group_rows(rows, "libsvm_feature").values()
    )


def test_classifier_meets_minimum_validation_auc(spark):
    rows = models.train_classifier_job(spark, data_dir("sf0.01")).collect()
    held_out = [row for row in rows if row.held_out]
    assert len(held_out) == math.ceil(len(rows) / 10)
    assert compute_auc(held_out) >= 0.70


def test_train_score_evaluate_reports_metrics_matching_its_scores(spark):
    rows = models.train_score_evaluate_job(spark, data_dir("sf0.01")).collect()
    groups = group_rows(
        [row for row in rows if row.test_type is not None], "test_type"
    ).values()
    metrics = [
        brute_force.auc_ks([(row.label, row.score) for row in group])
        for group in groups
    ]
    valid_metrics = [(auc, ks) for auc, ks in metrics if ks != -1]
    (reported,) = group_rows(rows, "avg_auc", "avg_ks")
    assert reported == pytest.approx(
        [sum(values) / len(valid_metrics) for values in zip(*valid_metrics)]
    )
    assert len(rows) == load(spark, data_dir("sf0.01"), "predict_samples").count()
    assert compute_auc(rows) >= 0.75


def test_train_score_evaluate_resumes_from_saved_model(spark, tmp_path):
    train_df = make_samples_df(spark, [(202301, "a:1", 1), (202301, "a:2", 0)] * 20)
    predict_df = make_samples_df(
        spark, [(202302, "a:1", 1), (202302, "a:1 unknown:5", None), (202302, "a:2", 0)]
    )
    first_result = to_sorted_tuples(
        training.train_score_evaluate(
            train_df, predict_df, str(tmp_path), FAST_PARAMETERS
        )
    )
    saved_files = list_data_files(tmp_path / "model")
    assert (
        to_sorted_tuples(
            training.train_score_evaluate(
                make_samples_df(spark, []), predict_df, str(tmp_path), FAST_PARAMETERS
            )
        )
        == first_result
    )
    assert list_data_files(tmp_path / "model") == saved_files
    assert first_result[0][3] == first_result[1][3] > first_result[2][3]


def test_grid_search_saves_model_with_best_auc(spark, tmp_path):
    samples_df = load(spark, data_dir("sf0.01"), "train_samples")
    rows = training.search_parameters(
        samples_df, str(tmp_path), models.SEARCH_GRID
    ).collect()
    trials = group_rows(rows, "max_depth", "rate_percent", "valid_auc", "is_best")
    assert sorted(trial[:2] for trial in trials) == [(3, 10), (3, 30), (5, 10), (5, 30)]
    assert (
        len(
            {
                frozenset(row.sample_id for row in scored_rows)
                for scored_rows in trials.values()
            }
        )
        == 1
    )
    assert all(
        trial[2] == pytest.approx(compute_auc(scored_rows))
        for trial, scored_rows in trials.items()
    )
    best_trial = min(trials, key=lambda trial: (-trial[2], trial[:2]))
    assert [trial for trial in trials if trial[3]] == [best_trial] and best_trial[
        2
    ] >= 0.70
    saved_parameters = find_latest_model(spark, str(tmp_path)).parameters()
    assert (
        saved_parameters["max_depth"],
        round(100 * saved_parameters["learning_rate"]),
    ) == best_trial[:2]


def test_walk_forward_meets_minimum_out_of_time_auc(spark):
    rows_by_cutoff = group_rows(
        models.walk_forward_retraining(spark, data_dir("sf0.01")).collect(), "cutoff_ds"
    )
    assert sorted(rows_by_cutoff) == [(202307,), (202401,)]
    assert compute_auc(rows_by_cutoff[202401,]) >= 0.75


def test_walk_forward_avoids_data_leakage_and_skips_trained_cutoffs(spark, tmp_path):
    past_rows = [("a:1", 1), ("a:2", 0)] * 10
    flipped_future_rows = [("a:1 new:1", 0), ("a:2", 1)] * 50
    samples_df = make_samples_df(
        spark,
        [(202312, *row) for row in past_rows]
        + [(202401, *row) for row in flipped_future_rows],
    )
    args = (samples_df, str(tmp_path), [202312, 202401], 1, FAST_PARAMETERS)
    rows_by_cutoff = group_rows(
        training.walk_forward(*args).collect(), "cutoff_ds", "train_rows"
    )
    assert [row.score for row in rows_by_cutoff[202312, 0]] == [None] * 20
    assert len(rows_by_cutoff[202401, 20]) == 100 and all(
        (row.score < 0.5) == row.label for row in rows_by_cutoff[202401, 20]
    )
    assert to_sorted_tuples(
        find_latest_model(spark, str(tmp_path / "202401")).dictionary()
    ) == [("a", 0, 20)]

    saved_files = list_data_files(tmp_path)
    training.walk_forward(*args)
    assert list_data_files(tmp_path) == saved_files


def test_retraining_uses_stable_keys_only(spark, tmp_path):
    input_dir = data_dir("sf0.01")
    psi_rows = to_sorted_tuples(run_sql(input_dir, sparse_sql.SPARSE_FEATURE_PSI))
    stable_keys = {
        key
        for key, _, predict_count, psi in psi_rows
        if predict_count and psi is not None and psi <= 0.25
    }
    predict_df = load(spark, input_dir, "predict_samples")

    rows = training.retrain_on_stable_keys(
        load(spark, input_dir, "train_samples"), predict_df, str(tmp_path)
    ).collect()

    expected_counts = {
        row.sample_id: len(stable_keys & brute_force.entries(row.libsvm_feature).keys())
        for row in predict_df.collect()
    }
    assert {row.sample_id: row.stable_keys for row in rows} == expected_counts
    assert {
        row.feature_key
        for row in find_latest_model(spark, str(tmp_path / "model"))
        .dictionary()
        .collect()
    } == stable_keys
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/left_out/*"),
        [row for row in psi_rows if row[0] not in stable_keys],
    )
    assert compute_auc(rows) >= 0.75
