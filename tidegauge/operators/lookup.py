"""Lookup joins that choose a join strategy from the measured size of the lookup table."""

import json
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType

from tidegauge.cluster import materialize

BROADCAST_LIMIT_SETTING = "spark.tidegauge.broadcastLimitBytes"

_DEFAULT_BROADCAST_LIMIT = 64 * 1024 * 1024
_MAX_HOT_KEYS = 100_000
_SALT_BUCKETS = 16

# An inlined table adds planning and serialization overhead to every stage that uses it.
_INLINE_LIMIT_BYTES = 1024 * 1024


def get_broadcast_limit(spark: SparkSession) -> int:
    """Return the library's maximum broadcast size in bytes."""
    return int(spark.conf.get(BROADCAST_LIMIT_SETTING, str(_DEFAULT_BROADCAST_LIMIT)))


def size_in_bytes(df: DataFrame) -> Column:
    """Return an aggregate expression for the JSON size of ``df``, which approximates its in-memory size."""
    return F.coalesce(F.sum(F.octet_length(F.to_json(F.struct(*df.columns)))), F.lit(0))


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``df`` fits the broadcast limit, or a sort-merge join hint otherwise.

    Intended for joins on IDs without key skew. Scans ``df`` to measure its size.
    """
    can_broadcast = df.agg(size_in_bytes(df)).first()[0] <= get_broadcast_limit(
        df.sparkSession
    )
    return F.broadcast(df) if can_broadcast else df.hint("merge")


def get_inline_limit(spark: SparkSession) -> int:
    """Return the maximum table size in bytes for :func:`build_inline_lookup`."""
    return min(get_broadcast_limit(spark), _INLINE_LIMIT_BYTES)


def build_inline_lookup(
    lookup_df: DataFrame, row_count: int
) -> Callable[[Column], Column]:
    """Build a function that maps a string key column to its lookup value, or null if the key is missing.

    ``lookup_df`` holds ``row_count`` key-value rows and must fit within :func:`get_inline_limit`. Unlike a join, the
    lookup works inside array expressions. Spark map lookups are linear scans, so the table is inlined as an array of
    small maps, bucketed by key hash.
    """
    key_field, value_field = lookup_df.schema

    def hash_to_bucket(key: Column) -> Column:
        return F.pmod(F.hash(key), F.lit(row_count + 1))

    buckets: list[dict] = [{} for _ in range(row_count + 1)]
    for bucket_index, key, value in lookup_df.select(
        hash_to_bucket(F.col(key_field.name)), "*"
    ).collect():
        buckets[bucket_index][key] = value
    hash_table = F.from_json(
        F.lit(json.dumps(buckets)),
        ArrayType(MapType(key_field.dataType, value_field.dataType)),
    )
    return lambda key: F.try_element_at(hash_table[hash_to_bucket(key)], key)


def sample_for_skew_detection(df: DataFrame) -> DataFrame:
    """Return a 1% random sample, which is enough to detect hot keys in a large table."""
    return df.sample(0.01, seed=0)


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "left",
    lookup_bytes: int | None = None,
    sample_df: DataFrame | None = None,
) -> DataFrame:
    """Join ``df`` to ``lookup_df``; ``how`` is ``left``, ``inner`` or ``left_semi``.

    A lookup table within the broadcast limit is broadcast in full. Otherwise, hot keys use a broadcast join to avoid a
    shuffle, and the remaining keys use a sort-merge join without skew. The choice of hot keys does not affect the
    result. They are detected from :func:`sample_for_skew_detection`, or from ``sample_df`` if the caller has a cheaper
    sample.

    Unless ``lookup_bytes`` is given, ``lookup_df`` is scanned to measure its size, so materialize it first if it is
    expensive to compute.
    """
    on, max_bytes = list(on), get_broadcast_limit(df.sparkSession)
    if lookup_bytes is None:
        lookup_bytes = lookup_df.agg(size_in_bytes(lookup_df)).first()[0]
    if lookup_bytes <= max_bytes:
        return df.join(F.broadcast(lookup_df), on, how)
    if df.isStreaming:
        # A stream's hot keys are not known in advance, so salt every key to spread it across tasks.
        salted_df = df.withColumn(
            "_salt",
            F.pmod(
                F.xxhash64(F.spark_partition_id(), *df.columns), F.lit(_SALT_BUCKETS)
            ),
        )
        replicated_df = lookup_df.withColumn(
            "_salt", F.explode(F.sequence(F.lit(0), F.lit(_SALT_BUCKETS - 1)))
        )
        return salted_df.join(replicated_df.hint("merge"), [*on, "_salt"], how).drop(
            "_salt"
        )

    hot_keys = materialize(
        find_hot_keys(
            sample_for_skew_detection(df) if sample_df is None else sample_df,
            lookup_df,
            on,
            max_bytes,
        )
    )
    hot_lookup_df = lookup_df.join(F.broadcast(hot_keys), on, "left_semi")
    flagged_df = df.join(
        F.broadcast(hot_keys.withColumn("_frequent", F.lit(True))), on, "left"
    )
    # Null join keys never match, so those rows can skip the shuffle too.
    skip_shuffle = F.greatest(
        F.isnotnull("_frequent"), *[F.isnull(name) for name in on]
    )
    broadcast_joined_df = flagged_df.filter(skip_shuffle).join(
        F.broadcast(hot_lookup_df), on, how
    )
    merge_joined_df = flagged_df.filter(~skip_shuffle).join(
        lookup_df.hint("merge"), on, how
    )
    return broadcast_joined_df.unionByName(merge_joined_df).drop("_frequent")


def find_hot_keys(
    df: DataFrame, lookup_df: DataFrame, on: list[str], max_bytes: int
) -> DataFrame:
    """Return the join keys that each account for more than 1/100,000 of the rows in ``df``.

    Keys are selected in descending order of frequency while their combined lookup rows fit within ``max_bytes``.
    """
    counts = materialize(df.groupBy(*on).agg(F.count("*").alias("_rows")))
    total = counts.agg(F.sum("_rows")).scalar()
    candidates = counts.filter(F.col("_rows") > total / _MAX_HOT_KEYS)
    sizes = (
        candidates.join(lookup_df, on, "left")
        .groupBy(*on, "_rows")
        .agg(size_in_bytes(lookup_df).alias("_bytes"))
    )
    cumulative_sizes = sizes.withColumn(
        "_bytes", F.sum("_bytes").over(Window.orderBy(F.desc("_rows"), *on))
    )
    return cumulative_sizes.filter(F.col("_bytes") <= max_bytes).select(*on)
