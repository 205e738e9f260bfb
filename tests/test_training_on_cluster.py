"""Tests that training above the broadcast threshold matches in-memory training, using one single-stage job per tree level."""

import gc
from bisect import bisect_right
from collections.abc import Iterator
from contextlib import closing
from itertools import islice
from uuid import uuid4

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.support import broadcast_threshold, make_df, to_sorted_tuples
from tidegauge.cluster import run_concurrently
from tidegauge.jobs import training
from tidegauge.operators import boosting, tree_growing
from tidegauge.operators.tree_growing import BoostingParameters, Tree, grow_trees
from tidegauge.operators.trees import auc_by_round

HISTOGRAM_BUDGET = 1_000_000


@pytest.fixture(scope="module")
def tall(spark):
    """Build a binned training matrix of just over 1 MB, with two dense features and 60 sparse features."""
    first_bin, second_bin, sparse_feature, noise = (
        F.pmod(F.xxhash64("id", F.lit(size)), F.lit(size)) for size in (7, 11, 60, 9)
    )
    label = (
        (first_bin + second_bin + sparse_feature % 4 + noise > 14)
        .cast("int")
        .alias("label")
    )
    cells = F.array(first_bin, 64 + second_bin, 64 * (2 + sparse_feature)).alias(
        "cells"
    )
    return spark.range(20_000).select(F.col("id").alias("sample_id"), label, cells)


def grow_first_trees(
    matrix_df, parameters: BoostingParameters, num_trees: int
) -> list[Tree]:
    with closing(grow_trees(matrix_df, parameters, 0)) as tree_iter:
        return list(islice(tree_iter, num_trees))


def grow_trees_with_stage_counts(
    matrix_df, parameters: BoostingParameters, seed: int, stage_counts: list
) -> Iterator[Tree]:
    """Yield trees, appending each Spark job's stage count to ``stage_counts`` for every tree after the first."""
    sc = matrix_df.sparkSession.sparkContext
    tracker = sc.statusTracker()
    with closing(grow_trees(matrix_df, parameters, seed)) as tree_iter:
        yield next(tree_iter)
        while True:
            sc.setLocalProperty("spark.jobGroup.id", group_id := uuid4().hex)
            tree = next(tree_iter)
            sc.setLocalProperty("spark.jobGroup.id", None)
            stage_counts += [
                len(tracker.getJobInfo(job_id).stageIds)
                for job_id in tracker.getJobIdsForGroup(group_id)
            ]
            yield tree


def test_each_tree_level_runs_one_job_without_shuffle(spark, tall):
    parameters = BoostingParameters(max_depth=3)
    stage_counts = []
    with broadcast_threshold(spark, HISTOGRAM_BUDGET):
        trees = list(
            islice(grow_trees_with_stage_counts(tall, parameters, 0, stage_counts), 7)
        )
    assert stage_counts == [1] * 18
    assert trees == grow_first_trees(tall, parameters, 7)


def test_levels_shuffle_only_when_histograms_exceed_threshold(spark, tall):
    parameters = BoostingParameters(max_depth=3)
    stage_counts = []
    single_node_bytes = 32 * (1 + 7 + 11 + 60) * spark.sparkContext.defaultParallelism
    with broadcast_threshold(spark, single_node_bytes):
        trees = list(
            islice(grow_trees_with_stage_counts(tall, parameters, 0, stage_counts), 2)
        )
    assert sorted(stage_counts) == [1, 1, 2]
    assert trees == grow_first_trees(tall, parameters, 2)


def test_concurrent_fits_each_cache_and_unpersist_one_rdd(spark, tall):
    def get_cached_rdd_ids() -> set[int]:
        return set(spark.sparkContext._jsc.getPersistentRDDs())

    parameter_sets = [BoostingParameters(1, 0.1), BoostingParameters(2, 0.3)]
    initial_rdd_ids = get_cached_rdd_ids()
    tree_iters = [grow_trees(tall, parameters, 0) for parameters in parameter_sets]
    with broadcast_threshold(spark, HISTOGRAM_BUDGET), closing(tree_iters[0]), closing(
        tree_iters[1]
    ):
        trees = run_concurrently(
            spark, lambda tree_iter: list(islice(tree_iter, 6)), tree_iters
        )
        assert len(get_cached_rdd_ids() - initial_rdd_ids) == 2
    assert get_cached_rdd_ids() <= initial_rdd_ids
    assert trees == [
        grow_first_trees(tall, parameters, 6) for parameters in parameter_sets
    ]


def test_deep_weighted_trees_build_histograms_only_for_smaller_siblings(
    spark, tall, monkeypatch
):
    parameters = BoostingParameters(max_depth=4, positive_weight=3.0)
    row_counts = []
    expected = grow_first_trees(tall, parameters, 1)
    original_histograms = tree_growing._DistributedBlocks.histograms

    def record_row_counts(*args):
        histograms = original_histograms(*args)
        row_counts.append(
            sum(histogram.sums[2, 0] for histogram in histograms.values())
        )
        return histograms

    monkeypatch.setattr(
        tree_growing._DistributedBlocks, "histograms", record_row_counts
    )
    with broadcast_threshold(spark, HISTOGRAM_BUDGET):
        assert grow_first_trees(tall, parameters, 1) == expected
    assert (
        len(row_counts) == 4
        and row_counts[0] == 20_000
        and max(row_counts[1:]) <= 10_000
    )


@pytest.fixture
def stages(spark, monkeypatch):
    """Record stage counts per tree level, with a broadcast threshold that 1,000 samples exceed."""
    stage_counts = []
    monkeypatch.setattr(
        boosting,
        "grow_trees",
        lambda *args: grow_trees_with_stage_counts(*args, stage_counts),
    )
    with broadcast_threshold(spark, 30_000):
        yield stage_counts


def make_alternating_samples(
    spark, negative_text: str, positive_text: str, num_rows: int
):
    rows = [
        (n, None, 202301, "all", (negative_text, positive_text)[n % 2], n % 2)
        for n in range(num_rows)
    ]
    return make_df(spark, "predict_samples", rows)


def test_train_score_evaluate_trains_with_single_stage_jobs(spark, stages, tmp_path):
    train_df = make_alternating_samples(spark, "a:1", "a:2", 1000)
    predict_df = make_alternating_samples(spark, "a:1", "a:2 unknown:1", 10)
    result_df = training.train_score_evaluate(
        train_df, predict_df, str(tmp_path), BoostingParameters(1, max_rounds=3)
    )
    assert stages == [1, 1]
    assert to_sorted_tuples(result_df.select("avg_auc", "avg_ks")) == [(1.0, 1.0)] * 10


def test_retraining_uses_single_stage_jobs_and_includes_rows_without_stable_keys(
    spark, stages, tmp_path
):
    train_df = make_alternating_samples(spark, "gone:1", "a:2 gone:2", 1000)
    predict_df = make_alternating_samples(spark, "", "a:2", 10)
    result_df = training.retrain_on_stable_keys(
        train_df,
        predict_df,
        str(tmp_path),
        parameters=BoostingParameters(1, max_rounds=3),
    )
    assert stages == [1, 1]
    assert {
        (row.label, row.stable_keys, round(row.score, 1)) for row in result_df.collect()
    } == {(0, 0, 0.1), (1, 1, 0.9)}


def test_small_node_histogram_skips_entries_of_other_rows(monkeypatch):
    cells = [
        [int(row >= 10), *(64 * (1 + (row + 7 * n) % 500) for n in range(50))]
        for row in range(2000)
    ]
    block = tree_growing._Block(
        pa.table({"label": [0, 1] * 1000, "cells": cells}), BoostingParameters(), 0
    )
    tree = {
        0: tree_growing.Node(0.0, 1),
        1: tree_growing.Node(0.0),
        2: tree_growing.Node(0.0),
    }
    read_counts = []
    monkeypatch.setattr(
        tree_growing,
        "_at",
        lambda values, indices: read_counts.append(len(indices)) or values[indices],
    )
    histogram = block.histograms(tree, 0, [1])[1]

    rows_by_cell = {
        cell: [row for row in range(10) if cell in [-1, *cells[row]]]
        for cell in sum(cells[:10], [-1])
    }
    expected_sums = {
        cell: [sum(0.5 - row % 2 for row in rows), len(rows) / 4, len(rows)]
        for cell, rows in rows_by_cell.items()
    }
    assert list(zip(histogram.cells.tolist(), histogram.sums.T.tolist())) == sorted(
        expected_sums.items()
    )
    assert sum(read_counts) < sum(map(len, cells)) / 10


def test_worker_gc_skips_objects_allocated_after_earlier_freeze(tall):
    def allocate_after_freeze(partition: Iterator[dict]) -> Iterator[dict]:
        gc.freeze()
        return (fields for fields, _ in zip(partition, [[] for _ in range(50_000)]))

    with closing(
        tree_growing._DistributedBlocks(tall, 80_000, BoostingParameters(), 0)
    ) as blocks:
        blocks.cached.append(blocks.cached[-1].mapPartitions(allocate_after_freeze))
        assert blocks._blocks().map(lambda _: len(gc.get_objects())).max() < 10_000


def test_block_class_is_not_reserialized_per_tree_level(spark, tall, monkeypatch):
    parameters = BoostingParameters(max_depth=4, positive_weight=3.0)
    serializations = []
    expected = grow_first_trees(tall, parameters, 2)

    class SerializationSpy:
        def __reduce__(self):
            serializations.append(self)
            return tuple, ()

    monkeypatch.setattr(
        tree_growing._Block, "witness", SerializationSpy(), raising=False
    )
    with broadcast_threshold(spark, HISTOGRAM_BUDGET), closing(
        grow_trees(tall, parameters, 0)
    ) as tree_iter:
        first_tree = next(tree_iter)
        initial_count = len(serializations)
        assert [first_tree, next(tree_iter)] == expected
    assert len(serializations) == initial_count > 0


def test_continued_training_evaluates_each_round_once(spark, monkeypatch):
    texts = [
        " ".join(f"k{bit}:{1 + (n >> bit) % 2}" for bit in range(7))
        for n in range(3000)
    ]
    rows = [
        (n, None, 202301, "all", text, int(text.count(":2") > 3))
        for n, text in enumerate(texts)
    ]
    training_data = boosting.prepare_training(
        make_df(spark, "predict_samples", rows), 64
    )
    auc_calls = []
    monkeypatch.setattr(
        boosting,
        "auc_by_round",
        lambda *args: auc_calls.append(args) or auc_by_round(*args),
    )
    model = boosting.fit_model(
        training_data, BoostingParameters(max_depth=1, max_rounds=5, patience=2)
    )
    assert [
        [round_no for round_no, _ in to_sorted_tuples(auc_by_round(*args))]
        for args in auc_calls
    ] == [[1, 2, 3], [4, 5]]
    assert to_sorted_tuples(model.rounds.drop("is_best")) == to_sorted_tuples(
        auc_by_round(*auc_calls[-1][:2])
    )


@pytest.mark.parametrize("max_bins", [5, 64])
def test_values_are_binned_by_search_before_aggregation(
    spark, monkeypatch, capsys, max_bins
):
    values = [1 + n**3 // 200_000 for n in range(400)]
    original_materialize = boosting.materialize
    samples_df = make_df(
        spark,
        "predict_samples",
        [(n, None, 202301, "all", f"a:{v}", n % 2) for n, v in enumerate(values)],
    )

    def explain_and_materialize(df):
        if "cells" in df.columns:
            df.explain()
        return original_materialize(df)

    monkeypatch.setattr(boosting, "materialize", explain_and_materialize)
    training_data = boosting.prepare_training(samples_df, max_bins)
    plan = capsys.readouterr().out
    edges = training_data.bins.first().edges
    rows = training_data.matrix.collect()
    assert "partial_collect_list(cell#" in plan and "lambdafunction" not in plan
    assert len(rows) == 360 and all(
        row.cells == [bisect_right(edges, values[row.sample_id]) - 1] for row in rows
    )
