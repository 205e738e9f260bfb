"""Jobs that compute decile boundaries of packed features and write them to a quantile table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidegauge.cluster import materialize, sort_fallback_threshold
from tidegauge.functions.bins import float_at_or_below
from tidegauge.functions.packed import feature_name
from tidegauge.operators.binning import unpivot_columns
from tidegauge.operators.lookup import join_lookup
from tidegauge.operators.packed import (
    DimensionError,
    explode_features,
    infer_field_counts,
    require_single_dimension,
)
from tidegauge.operators.quantiles import (
    SKETCHES_PER_TASK,
    exact_quantiles,
    sketched_quantiles,
)
from tidegauge.sources.tables import quantile_table
from tidegauge.sources.versions import VersionedTable

METHODS = {"exact": exact_quantiles, "sketch": sketched_quantiles}

_PARTITION = ["ds", "source"]


def _compute_quantiles(
    packed: DataFrame, group_keys: Sequence[str], method: str
) -> DataFrame:
    if method not in METHODS:
        raise ValueError(f"method must be one of {sorted(METHODS)}, not {method!r}")
    with sort_fallback_threshold(packed.sparkSession, SKETCHES_PER_TASK):
        return materialize(
            METHODS[method](
                explode_features(packed, group_keys), [*group_keys, "position"]
            )
        )


def _to_table_rows(quantiles_df: DataFrame) -> DataFrame:
    return quantiles_df.select(
        feature_name(), "quantiles", "ds", F.col("source").alias("source_name")
    )


def read_quantiles(spark: SparkSession, table: str, ds: int, source: str) -> DataFrame:
    """Read the stored quantile boundaries for one month and source."""
    return (
        quantile_table(spark, table)
        .read()
        .filter((F.col("ds") == ds) & (F.col("source_name") == source))
    )


def store_quantiles(
    packed: DataFrame, table: str, ds: int, source: str, method: str = "exact"
) -> DataFrame:
    """Overwrite one (month, source) partition with its feature deciles, and return it.

    Raises ``DimensionError`` before writing if there are no rows or their dimensions differ.
    """
    month_df = packed.filter((F.col("ds") == ds) & (F.col("source") == source))
    quantiles_df = _compute_quantiles(month_df, [], method)
    require_single_dimension(quantiles_df, f"source {source!r} in {ds}")
    partition_df = quantiles_df.withColumns({"ds": F.lit(ds), "source": F.lit(source)})
    quantile_table(packed.sparkSession, table).replace_partitions(
        _to_table_rows(partition_df)
    )
    return read_quantiles(packed.sparkSession, table, ds, source)


def store_column_quantiles(
    month_df: DataFrame, columns: Sequence[str], table: str, ds: int, source: str
) -> DataFrame:
    """Like :func:`store_quantiles` for the numeric ``columns`` of one month of a wide table, such as model scores."""
    quantiles_df = materialize(
        exact_quantiles(unpivot_columns(month_df, [], columns), ["feature"])
    )
    if quantiles_df.isEmpty():
        raise DimensionError(f"source {source!r} in {ds} has no rows")
    partition_df = quantiles_df.select(
        F.col("feature").alias("feature_index"),
        F.transform("quantiles", float_at_or_below).alias("quantiles"),
        F.lit(ds).alias("ds"),
        F.lit(source).alias("source_name"),
    )
    quantile_table(month_df.sparkSession, table).replace_partitions(partition_df)
    return read_quantiles(month_df.sparkSession, table, ds, source)


def recompute_month(
    packed: DataFrame, table: str, ds: int, method: str = "exact"
) -> DataFrame:
    """Overwrite one month's partitions for every source with features in that month, and return the whole table.

    Rows may differ in dimension: each contributes only the fields it has.
    """
    target_table = quantile_table(packed.sparkSession, table)
    target_table.replace_partitions(
        _to_table_rows(
            _compute_quantiles(packed.filter(F.col("ds") == ds), _PARTITION, method)
        )
    )
    return target_table.read()


def backfill_ledger(spark: SparkSession, folder: str) -> VersionedTable:
    """Return the table tracking backfill status (``written`` or ``refused``) and field counts per month and source."""
    return VersionedTable(
        spark,
        folder,
        "ds bigint, source string, status string, field_counts array<int>",
    )


def backfill_quantiles(
    packed: DataFrame,
    table: str,
    ledger_folder: str,
    before: int | None = None,
    months_per_batch: int = 24,
    method: str = "exact",
) -> DataFrame:
    """Backfill deciles for every month and source, optionally only ``before`` a given month, and return the table.

    A partition with inconsistent field counts is marked ``refused`` without failing the others. Each batch records
    its partitions in the ledger only after writing them, so a rerun skips completed partitions and reprocesses any
    that were partially written.
    """
    spark = packed.sparkSession
    target_table = quantile_table(spark, table)
    ledger = backfill_ledger(spark, ledger_folder)
    in_range_df = packed if before is None else packed.filter(F.col("ds") < before)
    pending_df = materialize(
        in_range_df.select(*_PARTITION)
        .distinct()
        .join(ledger.read(), _PARTITION, "left_anti")
    )
    months = pending_df.agg(F.sort_array(F.collect_set("ds"))).first()[0]
    for start in range(0, len(months), months_per_batch):
        batch_filter = F.col("ds").isin(months[start : start + months_per_batch])
        batch_df = join_lookup(
            packed.filter(batch_filter), pending_df, _PARTITION, "left_semi"
        )
        quantiles_df = _compute_quantiles(batch_df, _PARTITION, method)
        status_df = (
            pending_df.filter(batch_filter)
            .join(infer_field_counts(quantiles_df, _PARTITION), _PARTITION, "left")
            .withColumn(
                "status",
                F.when(F.array_size("field_counts") == 1, "written").otherwise(
                    "refused"
                ),
            )
        )
        valid_df = quantiles_df.join(
            status_df.filter(F.col("status") == "written"), _PARTITION, "left_semi"
        )
        target_table.replace_partitions(_to_table_rows(valid_df))
        ledger.add(status_df)
    return target_table.read()
