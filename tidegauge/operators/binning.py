"""Bin values using a stored quantile table (``feature_index, quantiles, ds, source_name``)."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidegauge.functions.bins import MISSING_BIN, bin_number
from tidegauge.functions.common import finite_or_null
from tidegauge.functions.packed import feature_name, feature_position
from tidegauge.operators.lookup import get_broadcast_limit, join_lookup, size_in_bytes
from tidegauge.operators.packed import explode_features

_BYTES_PER_SLOT = 8


def _collect_boundary_stats(
    lookup_df: DataFrame, join_keys: Sequence[str], *aggs: Column
) -> list[int]:
    """Return the maximum ``quantiles`` length, the table size in bytes and any extra ``aggs`` over the join keys.

    Duplicate join keys raise ``ValueError``, since they would double-count values.
    """
    stats_df = lookup_df.groupBy(*join_keys).agg(
        F.count("*").alias("lists"),
        F.max(F.array_size("quantiles")).alias("longest"),
        size_in_bytes(lookup_df).alias("bytes"),
    )
    max_per_key, *stats = (
        n or 0
        for n in stats_df.agg(
            F.max("lists"), F.max("longest"), F.sum("bytes"), *aggs
        ).first()
    )
    if max_per_key > 1:
        raise ValueError(
            f"the boundaries hold more than one list for the same {', '.join(join_keys)}"
        )
    return stats


def with_bins(
    values_df: DataFrame, boundaries_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Add ``bin_no`` for ``value``. ``boundaries_df`` must contain ``join_keys`` and sorted ``quantiles``.

    Values with no matching boundaries are assigned to the Missing bin.
    """
    lookup_df = boundaries_df.select(*join_keys, "quantiles").dropna(
        subset=list(join_keys)
    )
    max_edges, size_bytes = _collect_boundary_stats(lookup_df, join_keys)
    joined_df = join_lookup(values_df, lookup_df, join_keys, "left", size_bytes)
    return joined_df.select(
        *values_df.columns, bin_number("value", "quantiles", max_edges).alias("bin_no")
    )


def _group_quantiles_by_position(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per group, where ``lists[i]`` holds the quantiles for position i, or null if there are none."""
    entries = F.col("stored")

    def pad_with_nulls(entry: Column, index: Column) -> Column:
        gap = (
            entry["position"]
            - F.coalesce(F.get(entries, index - 1)["position"], F.lit(-1))
            - 1
        )
        return F.concat(
            F.array_repeat(F.lit(None).cast("array<float>"), gap),
            F.array(entry["quantiles"]),
        )

    grouped_df = df.groupBy(*keys).agg(
        F.sort_array(F.collect_list(F.struct("position", "quantiles"))).alias("stored")
    )
    return grouped_df.select(
        *keys, F.flatten(F.transform(entries, pad_with_nulls)).alias("lists")
    )


def bin_fields(
    df: DataFrame,
    boundaries_df: DataFrame,
    join_keys: Sequence[str],
    keep_cols: Sequence[str],
) -> DataFrame:
    """Return one row per packed field with ``join_keys``, ``keep_cols``, ``position``, ``value`` and ``bin_no``.

    ``boundaries_df`` must contain ``join_keys``, ``feature_index`` and ``quantiles``. If it is small enough to
    broadcast, it is joined once per row before exploding, which is twice as fast as joining per field.
    """
    lookup_df = boundaries_df.select(
        *join_keys, feature_position(), "quantiles"
    ).dropna(subset=[*join_keys, "position"])
    slots = (F.max("position").cast("bigint") + 1) * F.count_distinct(*join_keys)
    max_edges, size_bytes, slot_bytes = _collect_boundary_stats(
        lookup_df, [*join_keys, "position"], slots * _BYTES_PER_SLOT
    )
    if size_bytes + slot_bytes > get_broadcast_limit(df.sparkSession):
        return with_bins(
            explode_features(df, [*join_keys, *keep_cols]),
            lookup_df,
            [*join_keys, "position"],
        )
    joined_df = df.join(
        F.broadcast(_group_quantiles_by_position(lookup_df, join_keys)),
        list(join_keys),
        "left",
    )
    bin_no = bin_number("value", F.get("lists", "position"), max_edges)
    return (
        explode_features(joined_df, [*join_keys, *keep_cols, "lists"])
        .withColumn("bin_no", bin_no)
        .drop("lists")
    )


def count_bins(binned_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count rows as ``cnt``, grouped by ``keys`` and ``bin_no``."""
    return binned_df.groupBy(*keys, "bin_no").agg(F.count("*").alias("cnt"))


def bin_packed(
    packed_df: DataFrame,
    quantiles_df: DataFrame,
    base_month: int,
    keep_cols: Sequence[str],
) -> DataFrame:
    """Return one row per field, binned using its source's boundaries for ``base_month``."""
    boundaries_df = quantiles_df.filter(F.col("ds") == base_month).withColumnRenamed(
        "source_name", "source"
    )
    return bin_fields(packed_df, boundaries_df, ["source"], keep_cols)


def count_packed_bins(
    packed_df: DataFrame, quantiles_df: DataFrame, base_month: int
) -> DataFrame:
    """Compute ``cnt`` by ``source, ds, position, bin_no``. Fields are binned map-side, so only counts are shuffled."""
    return count_bins(
        bin_packed(packed_df, quantiles_df, base_month, ["ds"]),
        ["source", "ds", "position"],
    )


def unpivot_columns(
    df: DataFrame, keep_cols: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Unpivot ``columns`` into ``feature, value`` rows, retaining ``keep_cols``. Non-finite values become null."""
    numeric_df = df.select(
        *keep_cols,
        *[finite_or_null(F.col(name).cast("double")).alias(name) for name in columns],
    )
    return numeric_df.unpivot(list(keep_cols), list(columns), "feature", "value")


def bin_columns(
    df: DataFrame,
    keep_cols: Sequence[str],
    columns: Sequence[str],
    quantiles_df: DataFrame,
    base_month: int,
    source: str,
) -> DataFrame:
    """Apply :func:`unpivot_columns` and add ``bin_no``.

    Boundaries are looked up by column name for ``base_month`` and ``source``.
    """
    boundaries_df = quantiles_df.filter(
        (F.col("ds") == base_month) & (F.col("source_name") == source)
    )
    long_df = unpivot_columns(df, keep_cols, columns)
    return with_bins(
        long_df,
        boundaries_df.withColumnRenamed("feature_index", "feature"),
        ["feature"],
    )


def boundary_coverage(
    packed_df: DataFrame, quantiles_df: DataFrame, base_month: int
) -> DataFrame:
    """Compare the ``base_month`` boundaries with the observed features and report missing or unused boundaries."""
    bin_counts_df = (
        bin_packed(packed_df, quantiles_df, base_month, [])
        .groupBy("source", "position", "bin_no")
        .agg(F.count("value").alias("cnt"))
    )
    observed_df = bin_counts_df.groupBy("source", feature_name()).agg(
        F.sum("cnt").alias("value_count"),
        F.count_if(F.col("bin_no") != MISSING_BIN).alias("bins_used"),
    )
    boundaries_df = quantiles_df.filter(F.col("ds") == base_month).select(
        F.col("source_name").alias("source"),
        "feature_index",
        "ds",
        F.array_size("quantiles").alias("edges"),
    )
    status = (
        F.when(F.isnull("value_count"), "unused")
        .when(F.isnull("ds"), "no_edges")
        .when(F.isnull("edges"), "null_edges")
        .when(F.col("edges") == 0, "empty_edges")
        .otherwise("ok")
    )
    return observed_df.join(boundaries_df, ["source", "feature_index"], "full").select(
        "source",
        "feature_index",
        status.alias("status"),
        F.coalesce("value_count", F.lit(0)).alias("value_count"),
        F.when(status == "ok", F.col("bins_used").cast("int")).alias("bins_used"),
    )
