"""Streaming drift, quantile and dimension monitoring for packed feature rows.

No watermark is set, since late data is always accepted. State is keyed by feature and month, so it does not grow with
the row count.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidegauge.cluster import materialize, sort_fallback_threshold
from tidegauge.functions.packed import feature_name, field_count
from tidegauge.operators.binning import count_packed_bins
from tidegauge.operators.drift import FEATURE, FEATURE_MONTH
from tidegauge.operators.lookup import join_lookup
from tidegauge.operators.packed import explode_features, get_modal_dimensions
from tidegauge.operators.psi import psi_against_base
from tidegauge.operators.quantiles import SKETCHES_PER_TASK, sketched_quantiles
from tidegauge.sources.inputs import SCHEMAS
from tidegauge.sources.versions import VersionedTable
from tidegauge.streaming.runner import start

_FEATURE_MONTH_SCHEMA = (
    "source string, ds bigint, feature_index string, value_count bigint"
)


def _get_psi_table(spark: SparkSession, folder: str) -> VersionedTable:
    return VersionedTable(
        spark, f"{folder}/scores", f"{_FEATURE_MONTH_SCHEMA}, psi_score double"
    )


def track_drift(
    packed: DataFrame,
    boundaries: DataFrame,
    base_month: int,
    folder: str,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain bin counts in the state store and write the PSI of all months after ``base_month`` in each micro-batch.

    All scores are recomputed because a late-arriving row in the base month affects every one of them.
    """
    psi_table = _get_psi_table(packed.sparkSession, folder)

    def write_batch(counts: DataFrame, batch_id: int) -> None:
        scores = psi_against_base(counts, FEATURE, base_month).filter(
            F.col("ds") > base_month
        )
        psi_table.add(scores.withColumn("feature_index", feature_name()), batch_id)

    counts = count_packed_bins(
        packed.filter(F.col("ds") >= base_month), boundaries, base_month
    )
    return start(
        counts.writeStream.outputMode("complete").foreachBatch(write_batch),
        folder,
        every,
    )


def read_latest_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Read the latest PSI scores written by :func:`track_drift`."""
    return _get_psi_table(spark, folder).latest()


def _get_quantile_updates_table(spark: SparkSession, folder: str) -> VersionedTable:
    return VersionedTable(
        spark,
        f"{folder}/quantiles",
        f"{_FEATURE_MONTH_SCHEMA}, quantiles array<int>, batch_id bigint",
    )


def track_quantiles(
    packed: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Maintain a mergeable quantile sketch per feature and month, and write the deciles updated by each micro-batch."""
    updates_table = _get_quantile_updates_table(packed.sparkSession, folder)

    def write_batch(updates: DataFrame, batch_id: int) -> None:
        updates_table.add(
            updates.withColumns(
                {"feature_index": feature_name(), "batch_id": F.lit(batch_id)}
            ),
            batch_id,
        )

    deciles = sketched_quantiles(
        explode_features(packed, ["source", "ds"]), FEATURE_MONTH
    )
    with sort_fallback_threshold(packed.sparkSession, SKETCHES_PER_TASK):
        return start(
            deciles.writeStream.outputMode("update").foreachBatch(write_batch),
            folder,
            every,
        )


def read_latest_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Read the latest deciles written by :func:`track_quantiles` for each feature and month."""
    latest_update = F.max(F.struct("batch_id", "value_count", "quantiles")).alias(
        "newest"
    )
    keys = ["source", "ds", "feature_index"]
    updates = _get_quantile_updates_table(spark, folder).read()
    return (
        updates.groupBy(*keys)
        .agg(latest_update)
        .select(*keys, "newest.value_count", "newest.quantiles")
    )


def compute_expected_dimensions(packed: DataFrame, base_month: int) -> DataFrame:
    """Materialize each source's most common field count in ``base_month`` as a fixed baseline for stream validation."""
    modal_dimensions = get_modal_dimensions(
        packed.filter(F.col("ds") == base_month), ["source"]
    )
    return materialize(
        modal_dimensions.select(
            "source", F.col("dimension").alias("expected_dimension")
        )
    )


def get_dimension_quarantine_table(spark: SparkSession, folder: str) -> VersionedTable:
    """Return the table of rows quarantined by :func:`check_dimensions`, including their ``verdict``."""
    return VersionedTable(
        spark, f"{folder}/quarantine", f"{SCHEMAS['packed_features']}, verdict string"
    )


def _get_verdict_counts_table(spark: SparkSession, folder: str) -> VersionedTable:
    schema = (
        "source string, ds bigint, verdict string, expected_dimension int, count bigint"
    )
    return VersionedTable(spark, f"{folder}/verdicts", schema)


def check_dimensions(
    packed: DataFrame, expected: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Validate each row's field count, write row counts per ``verdict``, and quarantine invalid rows."""
    spark = packed.sparkSession
    dimension_diff = field_count("features") - F.col("expected_dimension")
    verdict = (
        F.when(F.isnull("features"), "null_features")
        .when(F.isnull("expected_dimension"), "unknown_source")
        .when(dimension_diff < 0, "too_short")
        .when(dimension_diff > 0, "too_long")
        .otherwise("ok")
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        get_dimension_quarantine_table(spark, folder).add(
            batch_df.filter(F.col("verdict") != "ok"), batch_id
        )
        counts = batch_df.groupBy(
            "source", "ds", "verdict", "expected_dimension"
        ).count()
        _get_verdict_counts_table(spark, folder).add(counts, batch_id)

    checked_df = join_lookup(packed, expected, ["source"]).withColumn(
        "verdict", verdict
    )
    return start(checked_df.writeStream.foreachBatch(write_batch), folder, every)


def read_verdict_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``row_count`` by source, month and verdict across all batches processed by :func:`check_dimensions`."""
    batch_counts = _get_verdict_counts_table(spark, folder).read()
    return batch_counts.groupBy("source", "ds", "verdict", "expected_dimension").agg(
        F.sum("count").alias("row_count")
    )
