"""Reproducible random holdout split with an exact size."""

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HOLDOUT_FRACTION = 0.1

_BITS_PER_PASS = 12


def _find_hash_threshold(hashes_df: DataFrame, fraction: Fraction) -> int | None:
    """Find an inclusive upper bound selecting ceil(fraction * n) of the n distinct 64-bit hashes in ``draw``.

    Each pass builds a 4,096-bucket histogram and narrows the search to the bucket containing the cutoff, until the
    cutoff falls on a bucket boundary. A trillion uniform hashes take about four passes, and only counts are shuffled.
    Returns None if there are no rows to select.
    """
    remaining = None
    for shift in (*range(64 - _BITS_PER_PASS, 0, -_BITS_PER_PASS), 0):
        hash_prefix = F.shiftright("draw", shift)
        histogram = sorted(hashes_df.groupBy(hash_prefix).count().collect())
        remaining = remaining or math.ceil(
            fraction * sum(bucket_size for _, bucket_size in histogram)
        )
        if not remaining:
            return None
        for bucket, bucket_size in histogram:
            if bucket_size >= remaining:
                break
            remaining -= bucket_size
        if bucket_size == remaining:
            return ((bucket + 1) << shift) - 1
        hashes_df = hashes_df.filter(hash_prefix == bucket)
    raise ValueError("the ids are not unique, so no split has the exact size")


def with_holdout(
    df: DataFrame, id_column: str, fraction: float = HOLDOUT_FRACTION, seed: int = 0
) -> DataFrame:
    """Add ``held_out``, true for the ceil(fraction * n) rows whose unique integer IDs have the lowest seeded hashes.

    The split depends only on the seed and the IDs, not on partitioning or task retries. No input rows are shuffled.
    """
    if not 0 <= fraction <= 1:
        raise ValueError(f"the held-out share must lie between 0 and 1, not {fraction}")
    # For a fixed seed this hash is one-to-one on 64-bit integers, so distinct IDs never collide.
    id_hash = F.xxhash64(F.lit(seed).cast("bigint"), id_column)
    threshold = _find_hash_threshold(
        df.select(id_hash.alias("draw")), Fraction(str(fraction))
    )
    return df.withColumn(
        "held_out", F.lit(False) if threshold is None else id_hash <= threshold
    )
