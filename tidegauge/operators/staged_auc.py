"""Exact AUC for multiple scores per row, such as a sample's margin after each boosting round.

Shuffling one row per sample and round would multiply the table size by the number of rounds. Instead, each task
pre-aggregates class counts per distinct score and emits them as arrays, one row per round and slice of the score range.
Pairs within a slice are counted when its arrays are merged, and pairs across slices are derived from slice totals.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidegauge.operators.lookup import get_broadcast_limit
from tidegauge.operators.ranking import UNDEFINED_AUC, exact_product

ROWS_PER_SLICE = 1_000_000

_CLASS_COUNTS_SCHEMA = (
    "round_no int, slice int, value array<double>, pos array<bigint>, neg array<bigint>"
)
_SLICE_TOTALS_SCHEMA = (
    "round_no int, slice int, scores bigint, pos bigint, neg bigint, half_wins double"
)


def _to_score_matrix(score_lists: pa.ListArray) -> np.ndarray:
    """Convert equal-length score lists to a matrix with one row per round."""
    return score_lists.flatten().to_numpy().reshape(len(score_lists), -1).T


def _sum_class_counts(
    values: np.ndarray, pos: np.ndarray, neg: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the distinct values in ascending order, with the sums of ``pos`` and ``neg`` for each."""
    order = np.argsort(values)
    sorted_values = values[order]
    starts = np.flatnonzero(np.append(True, sorted_values[1:] != sorted_values[:-1]))
    return (
        sorted_values[starts],
        np.add.reduceat(pos[order], starts),
        np.add.reduceat(neg[order], starts),
    )


def _count_classes_by_slice(
    batch: pa.RecordBatch, bounds: np.ndarray
) -> Iterator[pa.RecordBatch]:
    labels = batch["label"].to_numpy().astype(np.int64)
    for round_idx, scores in enumerate(_to_score_matrix(batch["scores"])):
        counts = _sum_class_counts(scores, labels, 1 - labels)
        slice_ids, starts = np.unique(
            np.searchsorted(bounds[round_idx], counts[0]), return_index=True
        )
        list_arrays = [
            pa.ListArray.from_arrays(np.append(starts, len(column)), column)
            for column in counts
        ]
        keys = [
            np.full(len(slice_ids), round_idx + 1, np.int32),
            slice_ids.astype(np.int32),
        ]
        yield pa.record_batch(
            [*keys, *list_arrays], ["round_no", "slice", "value", "pos", "neg"]
        )


def _compute_slice_totals(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Compute one slice's totals, merging class counts incrementally so duplicate scores use no extra memory."""
    counts = {
        "value": np.empty(0),
        "pos": np.empty(0, np.int64),
        "neg": np.empty(0, np.int64),
    }
    for batch in batches:
        concatenated = [
            np.append(column, batch[name].flatten().to_numpy())
            for name, column in counts.items()
        ]
        counts = dict(zip(counts, _sum_class_counts(*concatenated)))
    values, pos, neg = counts.values()
    twice_u_statistic = np.sum(pos * (2.0 * np.cumsum(neg) - neg))
    totals = {
        "scores": [len(values)],
        "pos": [pos.sum()],
        "neg": [neg.sum()],
        "half_wins": [twice_u_statistic],
    }
    yield pa.record_batch(
        {"round_no": batch["round_no"][:1], "slice": batch["slice"][:1]} | totals
    )


def staged_auc(
    df: DataFrame,
    score_fn: Callable[[DataFrame], DataFrame],
    num_rounds: int,
    rows_per_slice: int = ROWS_PER_SLICE,
) -> DataFrame:
    """Compute ``auc`` per ``round_no`` (one-based). AUC is 0 for empty input, a single class or one distinct score.

    ``score_fn`` maps rows to a ``label`` of 0 or 1 and ``scores``, an array of ``num_rounds`` finite numbers. It is
    first applied to a small random sample, whose scores split each round into slices of about ``rows_per_slice`` rows.
    """
    row_count = df.count()
    if not row_count:
        rounds_df = df.sparkSession.range(1, num_rounds + 1)
        return rounds_df.select(
            F.col("id").cast("int").alias("round_no"), F.lit(UNDEFINED_AUC).alias("auc")
        )
    num_bounds = min(
        row_count // rows_per_slice,
        get_broadcast_limit(df.sparkSession) // (8 * max(num_rounds, 1)),
    )
    sampled_scores = (
        score_fn(df.sample(num_bounds / row_count, seed=0)).toArrow()["scores"]
        if num_bounds
        else []
    )
    bounds = (
        np.sort(_to_score_matrix(sampled_scores.combine_chunks()))
        if len(sampled_scores)
        else np.empty((num_rounds, 0))
    )

    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows and num_rounds:
                yield pa.concat_batches(list(_count_classes_by_slice(batch, bounds)))

    slice_totals = (
        score_fn(df)
        .mapInArrow(aggregate_batches, _CLASS_COUNTS_SCHEMA)
        .groupBy("round_no", "slice")
        .applyInArrow(_compute_slice_totals, _SLICE_TOTALS_SCHEMA)
    )
    lower_negatives = F.sum("neg").over(
        Window.partitionBy("round_no").orderBy("slice")
    ) - F.col("neg")
    twice_u_statistic = F.col("half_wins").cast("decimal(37,0)") + exact_product(
        2 * F.col("pos"), lower_negatives
    )
    pair_count = F.sum("pos").cast("double") * F.sum("neg")
    auc = F.when(
        (pair_count > 0) & (F.sum("scores") > 1),
        F.sum("half_wins").cast("double") / (2 * pair_count),
    )
    return (
        slice_totals.withColumn("half_wins", twice_u_statistic)
        .groupBy("round_no")
        .agg(auc.otherwise(UNDEFINED_AUC).alias("auc"))
    )
