"""Exact and approximate quantile boundaries per group.

Exact boundaries are computed from value counts. Duplicates are aggregated before the shuffle, and cumulative sums
are computed in value-range slices, so no task holds an entire feature. With ``bins`` bins, boundary j is the
ceil(j * n / bins)-th smallest of the n non-null values.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from tidegauge.cluster import materialize, get_shuffle_parallelism
from tidegauge.functions.bins import MISSING_BIN
from tidegauge.functions.dates import shift_month_key
from tidegauge.operators.lookup import get_broadcast_limit, size_in_bytes
from tidegauge.operators.running import integer_slices, with_running_sums

DECILES = 10
RANK_ERROR = 0.0001
SKETCHES_PER_TASK = 16_384
SKETCHES_PER_MERGE = 256

# Each range between consecutive powers of two is split into 16 bands, so under 900 bands cover all 32-bit integers.
_BAND_BITS = 4


def value_counts(values: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count rows as ``cnt`` by ``keys`` and ``value``, including null values."""
    return values.groupBy(*keys, "value").agg(F.count("*").alias("cnt"))


def accumulate_by_value(
    counts: DataFrame, keys: Sequence[str], sum_cols: Sequence[str]
) -> DataFrame:
    """Add running sums of ``sum_cols`` by ascending ``value``, choosing the slicing strategy from its data type."""
    if counts.schema["value"].dataType == IntegerType():
        return with_running_sums(
            counts, keys, ["value"], sum_cols, integer_slices("value")
        )
    return with_running_sums(materialize(counts), keys, ["value"], sum_cols)


def _with_ranks(counts: DataFrame, keys: Sequence[str], weight: str) -> DataFrame:
    rank_weight = F.when(F.isnotnull("value"), F.col(weight)).otherwise(0)
    return accumulate_by_value(
        counts.withColumn("ranked", rank_weight), keys, ["ranked"]
    )


def _compute_boundaries(
    ranked: DataFrame, keys: Sequence[str], bins: int, *extra_aggs: Column
) -> DataFrame:
    scaled_rank = F.col("ranked_through") * bins
    total = F.col("ranked_total")
    boundaries = [
        F.min(F.when(scaled_rank >= total * j, F.col("value"))) for j in range(1, bins)
    ]
    return (
        ranked.groupBy(*keys)
        .agg(
            *extra_aggs,
            F.sum("ranked").alias("value_count"),
            F.array(*boundaries).alias("quantiles"),
        )
        .withColumn("quantiles", F.array_compact("quantiles"))
    )


def exact_quantiles(
    values: DataFrame, keys: Sequence[str], bins: int = DECILES
) -> DataFrame:
    """Compute each group's ``row_count``, non-null ``value_count`` and ``quantiles`` (empty if all values are null)."""
    ranked = _with_ranks(value_counts(values, keys), keys, "cnt")
    return _compute_boundaries(ranked, keys, bins, F.sum("cnt").alias("row_count"))


def _approx_quantiles_two_stage(
    values: DataFrame, keys: Sequence[str], bins: int, accuracy: int
) -> DataFrame:
    """Summarize each batch of partitions as ``accuracy`` evenly spaced percentiles, then take their exact quantiles."""
    percentiles = F.from_json(
        F.lit(str([(step + 0.5) / accuracy for step in range(accuracy)])),
        "array<double>",
    )
    batched_df = values.withColumn(
        "bundle", F.floor(F.spark_partition_id() / SKETCHES_PER_MERGE)
    )
    count_aggs = F.count("*").alias("all"), F.count("value").alias("cnt")
    summaries = batched_df.groupBy(*keys, "bundle").agg(
        *count_aggs, F.percentile_approx("value", percentiles, accuracy).alias("at")
    )
    points = materialize(summaries).select(
        *keys, "all", "cnt", F.posexplode_outer("at").alias("nth", "value")
    )
    row_count = F.sum(F.when(F.zeroifnull("nth") == 0, F.col("all"))).alias("row_count")
    quantiles_df = _compute_boundaries(
        _with_ranks(points, keys, "cnt"), keys, bins, row_count
    )
    return quantiles_df.withColumn("value_count", F.expr(f"value_count div {accuracy}"))


def sketched_quantiles(
    values: DataFrame,
    keys: Sequence[str],
    bins: int = DECILES,
    rank_error: float = RANK_ERROR,
) -> DataFrame:
    """Like :func:`exact_quantiles`, but each boundary's rank may be off by up to ``rank_error`` * n.

    Per-group state stays small regardless of cardinality, and streaming input is supported. For batch input with
    many partitions, the sketches are merged in two stages.
    """
    if not values.isStreaming and values.rdd.getNumPartitions() > SKETCHES_PER_MERGE:
        return _approx_quantiles_two_stage(values, keys, bins, round(2 / rank_error))
    boundaries = F.percentile_approx(
        "value", [j / bins for j in range(1, bins)], round(2 / rank_error)
    )
    return values.groupBy(*keys).agg(
        F.count("*").alias("row_count"),
        F.count("value").alias("value_count"),
        F.coalesce(boundaries, F.array()).alias("quantiles"),
    )


def trailing_quantiles(
    values: DataFrame, keys: Sequence[str], months: int, bins: int = DECILES
) -> DataFrame:
    """Compute exact integer ``quantiles`` per non-null group over a rolling window of ``months`` ending at each ``ds``.

    Counts are shuffled once, by group and value slice, before being replicated to every window that includes them.
    """

    def explode_to_windows(df: DataFrame) -> DataFrame:
        exploded_df = df.withColumn("age", F.explode(F.lit(list(range(months)))))
        return exploded_df.withColumn("ds", shift_month_key("ds", F.col("age")))

    rank_weight = F.when(F.isnotnull("value"), F.col("cnt")).otherwise(0)
    derived_cols = {
        "ranked": rank_weight,
        "slice": F.zeroifnull(integer_slices("value")),
    }
    counts = materialize(
        value_counts(values, [*keys, "ds"]).withColumns(derived_cols).drop("cnt")
    )

    month_window = Window.partitionBy(*keys, "ds")
    weight_sum = F.sum("ranked").alias("ranked")
    slice_counts = explode_to_windows(
        counts.groupBy(*keys, "ds", "slice").agg(weight_sum)
    ).repartition(*keys)
    rolling_counts = slice_counts.groupBy(*keys, "ds", "slice").agg(
        weight_sum, F.min("age").alias("age")
    )
    rank_offset = F.sum("ranked").over(month_window.orderBy("slice")) - F.col("ranked")
    slice_stats = F.struct(
        rank_offset.alias("before"), F.sum("ranked").over(month_window).alias("total")
    )
    offsets_df = rolling_counts.withColumns(
        {"place": slice_stats, "age": F.min("age").over(month_window)}
    ).filter("age = 0")
    offsets_by_month = F.map_from_entries(F.collect_list(F.struct("ds", "place")))
    slice_offsets = offsets_df.groupBy(*keys, "slice").agg(
        offsets_by_month.alias("places")
    )

    windowed_df = explode_to_windows(
        counts.repartition(*keys, "slice").join(slice_offsets, [*keys, "slice"])
    )
    windowed_df = windowed_df.withColumn(
        "place", F.try_element_at("places", "ds")
    ).filter(F.isnotnull("place"))
    rank_in_slice = F.sum("ranked").over(
        Window.partitionBy(*keys, "slice", "ds").orderBy("value")
    )
    rank_cols = {
        "ranked_through": F.col("place.before") + rank_in_slice,
        "ranked_total": F.col("place.total"),
    }
    return _compute_boundaries(windowed_df.withColumns(rank_cols), [*keys, "ds"], bins)


def _bin_at_rank(rank: str, bins: int) -> Column:
    bin_no = F.least(F.expr(f"{rank} * {bins} div ranked_total"), F.lit(bins - 1))
    return (
        F.when(F.isnull("value"), MISSING_BIN)
        .when(F.col("ranked_total") == 0, 0)
        .otherwise(bin_no)
        .cast("int")
    )


def with_quantile_bins(
    counts: DataFrame, keys: Sequence[str], weight: str = "cnt", bins: int = DECILES
) -> DataFrame:
    """Add ``bin_no``, the exact quantile bin of ``value`` within its group, weighted by ``weight``.

    A value with cumulative weight c out of a total n is at or above floor(bins * c / n) boundaries, so the boundaries
    never need to be computed or joined back. Zero-weight rows are binned without affecting the boundaries.
    """
    bin_no = _bin_at_rank("ranked_through", bins)
    return _with_ranks(counts, keys, weight).select(
        *counts.columns, bin_no.alias("bin_no")
    )


def _band_width(column: str) -> Column:
    dropped_bits = F.greatest(
        F.floor(F.log2(F.abs(F.col(column).cast("double")))) - _BAND_BITS, F.lit(0)
    )
    return F.call_function("shiftleft", F.lit(1), dropped_bits.cast("int"))


def compact_bin_counts(
    counts: DataFrame, keys: Sequence[str], weight: str = "cnt", bins: int = DECILES
) -> DataFrame:
    """Compact ``counts`` into fewer rows while preserving the per-bin sums under :func:`with_quantile_bins`.

    ``counts`` holds ``keys``, a 32-bit integer ``value`` and count columns, which are first summed over bands of
    adjacent values. Only bands that span a bin boundary keep their individual values; the rest are merged into one
    row per bin. Each group has fewer than ``bins`` such bands regardless of its size. If they still exceed the
    broadcast limit, ``counts`` is returned unchanged.

    ``counts`` is scanned more than once, so materialize it first if it is expensive to compute.
    """
    spark = counts.sparkSession
    sum_cols = [name for name in counts.columns if name not in (*keys, "value")]
    sum_aggs = [F.sum(name).alias(name) for name in sum_cols]
    band_start = F.col("value") - F.pmod("value", _band_width("value"))
    bands = (
        counts.groupBy(*keys, band_start.alias("value"))
        .agg(*sum_aggs)
        .repartition(get_shuffle_parallelism(spark), *keys)
    )

    # Each group has few enough bands to rank in a single task, so no slicing is needed.
    window = Window.partitionBy(*keys).orderBy("value")
    rank_weight = F.when(F.isnotnull("value"), F.col(weight)).otherwise(0)
    rank_cols = {
        "ranked_before": F.sum(rank_weight).over(window) - rank_weight,
        "ranked_through": F.sum(rank_weight).over(window),
        "ranked_total": F.sum(rank_weight).over(
            window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        ),
    }
    bin_range_cols = {
        "first_bin": _bin_at_rank("ranked_before", bins),
        "last_bin": _bin_at_rank("ranked_through", bins),
    }
    grouped_bands = (
        bands.withColumns(rank_cols)
        .withColumns(bin_range_cols)
        .groupBy(*keys, *bin_range_cols)
    )
    merged_bands = materialize(
        grouped_bands.agg(F.min("value").alias("value"), *sum_aggs)
    )

    spans_boundary = (F.col("first_bin") < F.col("last_bin")) & (
        _band_width("value") > 1
    )
    boundary_bands = merged_bands.filter(spans_boundary).select(
        *keys, F.col("value").alias("band_start")
    )
    if boundary_bands.agg(size_in_bytes(boundary_bands)).first()[
        0
    ] > get_broadcast_limit(spark):
        return counts
    key_conditions = [
        F.col(f"own.{key}").eqNullSafe(F.col(f"split.{key}")) for key in keys
    ]
    join_conditions = [*key_conditions, band_start == F.col("split.band_start")]
    unmerged_counts = counts.alias("own").join(
        F.broadcast(boundary_bands.alias("split")), join_conditions, "left_semi"
    )
    return unmerged_counts.unionByName(
        merged_bands.filter(~spans_boundary).select(*counts.columns)
    )
