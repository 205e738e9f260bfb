"""Deterministic, size-bounded sampling for model fitting and calibration."""

from pyspark.sql import Column, DataFrame

_OVERSAMPLING_MARGIN = 100


def sample_by_lowest_hash(
    df: DataFrame, hash_col: Column, size: int, total_rows: int | None = None
) -> DataFrame:
    """Return the ``size`` rows with the lowest 64-bit ``hash_col``, or possibly fewer if most hashes are duplicates.

    Rows are first filtered by a hash threshold within each partition, since a plain top-k would gather ``size`` rows
    from every task in one place. Computing the threshold triggers a count of ``df`` unless ``total_rows`` is given.
    """
    fraction = (2 * size + _OVERSAMPLING_MARGIN) / max(
        df.count() if total_rows is None else total_rows, 1
    )
    candidates = (
        df.filter(hash_col < int(fraction * 2**64) - 2**63) if fraction < 1 else df
    )
    return candidates.orderBy(hash_col).limit(size)
