"""Running sums and row numbers over groups of any size.

A standard window sorts a whole group in one task. This module range-partitions the sort order into slices instead.
It aggregates each slice, uses a small window over those totals to get each slice's starting offset, and then
computes running sums within each slice. Slice assignment is a pure function of the row, so it is stable on recompute.
"""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tidegauge.cluster import get_shuffle_parallelism

_SLICES_PER_TASK = 16
_SMALLEST_SLICE, _LARGEST_SLICE = 10_000, 500_000
_FEWEST_SLICES, _MOST_SLICES = 100, 50_000

Slices = Column | DataFrame | None


def integer_slices(column: str) -> Column:
    """Split a 32-bit column into at most 65,536 slices, each with at most 65,536 distinct values."""
    return F.shiftright(column, 16)


def _slice_count(row_count: int, num_tasks: int) -> int:
    """Choose a slice count that targets several slices per task, subject to the slice size and count limits."""
    target_count = min(_SLICES_PER_TASK * num_tasks, row_count // _SMALLEST_SLICE)
    return min(
        max(target_count, row_count // _LARGEST_SLICE, _FEWEST_SLICES),
        _MOST_SLICES,
        row_count,
    )


def _assign_balanced_slices(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    reference_df: DataFrame,
) -> tuple[DataFrame, DataFrame]:
    """Return all rows with their ``_slice``, and the subset whose group may span multiple slices.

    Slice boundaries are randomly sampled from ``reference_df``, so large groups are split many times and small ones
    rarely. The boundaries only affect load balancing, never the results.
    """
    sort_key = F.struct(F.xxhash64(F.lit(0), *keys).alias("_group"), *order_cols)
    row_count = max(reference_df.count(), 1)
    fraction = (
        _slice_count(row_count, get_shuffle_parallelism(df.sparkSession)) / row_count
    )
    sampled_df = reference_df.sample(fraction, seed=0).select(sort_key.alias("cut"))
    bounds = sampled_df.agg(
        F.transform(F.sort_array(F.collect_set("cut")), lambda bound: F.to_json(bound))
    ).first()[0]
    bound_type = sampled_df.schema.toNullable()["cut"].dataType

    # Binary search in generated code. Each step is a projection that holds one level of the search tree.
    sliced_df = df.withColumns(
        {"_point": sort_key.cast(bound_type), "_slice": F.lit(0)}
    )
    node = F.col("_slice")
    for power in reversed(range(len(bounds).bit_length())):
        level_json = ",".join(bounds[2**power - 1 :: 2 ** (power + 1)])
        go_right = F.get(
            F.from_json(F.lit(f"[{level_json}]"), ArrayType(bound_type)), node
        ) <= F.col("_point")
        sliced_df = sliced_df.withColumn(
            "_slice", 2 * node + F.when(go_right, 1).otherwise(0)
        )
    split_group_hashes = sorted(
        {str(json.loads(bound)["_group"]) for bound in bounds}
    ) or ["NULL"]
    return sliced_df.drop("_point"), sliced_df.filter(
        f"_point._group IN ({', '.join(split_group_hashes)})"
    )


def _with_unbounded_frame(window: WindowSpec) -> WindowSpec:
    """Extend the frame to the whole partition. Keeping the ordering lets Spark evaluate both frames in one pass."""
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def _build_slice_offset_rows(
    sliced_df: DataFrame, keys: Sequence[str], sum_cols: Sequence[str]
) -> DataFrame:
    """Build one offset row per slice, with earlier slices summed in ``sum_cols`` and later ones in ``_later_{col}``."""
    slice_window = Window.partitionBy(*keys).orderBy("_slice")
    columns = {"_opener": F.lit(True)}
    for name in sum_cols:
        running_sum = F.sum(name).over(slice_window)
        columns[name] = running_sum - F.col(name)
        columns[f"_later_{name}"] = (
            F.sum(name).over(_with_unbounded_frame(slice_window)) - running_sum
        )
    return (
        sliced_df.groupBy(*keys, "_slice")
        .agg(*[F.sum(name).alias(name) for name in sum_cols])
        .withColumns(columns)
    )


def with_running_sums(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    sum_cols: Sequence[str],
    slices: Slices = None,
) -> DataFrame:
    """Add ``{col}_through`` and ``{col}_total`` for each column in ``sum_cols``, which must be non-null.

    The first is the group's running sum by ascending ``order_cols``, including the current row and its ties; the
    second is the group total. ``df`` is read more than once, so materialize expensive input first.

    ``slices`` may be a column that is non-decreasing in the sort order within each group. Otherwise, boundaries for
    similarly sized slices are sampled from ``df``, or from a cheaper DataFrame passed as ``slices`` that has the
    same key and order columns.
    """
    if isinstance(slices, Column):
        sliced_df = spanning_df = df.withColumn("_slice", slices)
    else:
        sliced_df, spanning_df = _assign_balanced_slices(
            df, keys, order_cols, df if slices is None else slices
        )

    window = Window.partitionBy(*keys, "_slice").orderBy(
        F.desc_nulls_last("_opener"), *order_cols
    )
    sums = {f"{name}_through": F.sum(name).over(window) for name in sum_cols}
    for name in sum_cols:
        sums[f"{name}_total"] = F.sum(
            F.col(name) + F.zeroifnull(f"_later_{name}")
        ).over(_with_unbounded_frame(window))
    # The union widens the summed columns to the type of their sums, so cast them back.
    input_cols = [
        F.col(name).cast(df.schema[name].dataType) if name in sum_cols else name
        for name in df.columns
    ]
    union_df = sliced_df.unionByName(
        _build_slice_offset_rows(spanning_df, keys, sum_cols), allowMissingColumns=True
    )
    return (
        union_df.withColumns(sums)
        .filter(F.isnull("_opener"))
        .select(*input_cols, *sums)
    )


def with_row_numbers(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    output_col: str,
    slices: Slices = None,
) -> DataFrame:
    """Add consecutive zero-based row numbers per group. ``order_cols`` must be unique within a group."""
    counted_df = with_running_sums(
        df.withColumn("_one", F.lit(1)), keys, order_cols, ["_one"], slices
    )
    return counted_df.select(*df.columns, (F.col("_one_through") - 1).alias(output_col))
