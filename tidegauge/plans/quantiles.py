"""Queries that compute decile bin boundaries for packed features."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidegauge.cluster import new_run_folder, ensure_min_partitions
from tidegauge.functions.packed import feature_name
from tidegauge.jobs.quantiles import (
    backfill_quantiles,
    recompute_month,
    store_column_quantiles,
    store_quantiles,
)
from tidegauge.operators.drift import FEATURE, FEATURE_MONTH, filter_by_months
from tidegauge.operators.packed import explode_features
from tidegauge.operators.quantiles import exact_quantiles, trailing_quantiles
from tidegauge.plans.defaults import (
    BASE_MONTH,
    MAIN_SOURCE,
    NEW_BASE_MONTH,
    SCORE_COLUMNS,
    SCORE_SOURCE,
)
from tidegauge.sources.inputs import load
from tidegauge.sources.tables import quantile_table


def _load_monthly_feature_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return explode_features(
        ensure_min_partitions(load(spark, data_dir, "packed_features")),
        ["source", "ds"],
    )


def feature_quantiles_job(
    spark: SparkSession, data_dir: str, ds: int = BASE_MONTH, source: str = MAIN_SOURCE
) -> DataFrame:
    """Store the deciles of one month and source, for drift jobs to use as bin boundaries."""
    return store_quantiles(
        load(spark, data_dir, "packed_features"),
        new_run_folder(spark, "quantiles"),
        ds,
        source,
    )


def feature_quantiles_sketch_job(
    spark: SparkSession, data_dir: str, ds: int = BASE_MONTH, source: str = MAIN_SOURCE
) -> DataFrame:
    """Store sketch-based deciles, which shuffle less data than exact counts when nearly all values are distinct."""
    packed_df = load(spark, data_dir, "packed_features")
    return store_quantiles(
        packed_df, new_run_folder(spark, "quantiles"), ds, source, method="sketch"
    )


def score_quantiles_job(
    spark: SparkSession, data_dir: str, ds: int = BASE_MONTH
) -> DataFrame:
    """Store one month's score deciles for both models, for use in score drift and score bands."""
    scores_df = filter_by_months(
        load(spark, data_dir, "model_scores"), "date_key", [ds]
    )
    return store_column_quantiles(
        scores_df, SCORE_COLUMNS, new_run_folder(spark, "quantiles"), ds, SCORE_SOURCE
    )


def feature_deciles_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact deciles for each feature and month."""
    return exact_quantiles(
        _load_monthly_feature_values(spark, data_dir), FEATURE_MONTH
    ).select(
        "source",
        "ds",
        feature_name(),
        "value_count",
        F.col("quantiles").alias("deciles"),
    )


def trailing_quarter_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute deciles over a trailing three-month window for more stable boundaries."""
    quantiles_df = trailing_quantiles(
        _load_monthly_feature_values(spark, data_dir), FEATURE, months=3
    )
    return quantiles_df.select(
        "source", "ds", feature_name(), "value_count", "quantiles"
    )


def quantile_partition_overwrite(
    spark: SparkSession, data_dir: str, ds: int = NEW_BASE_MONTH
) -> DataFrame:
    """Load the stored bin boundaries into a quantile table, then recompute and overwrite one month's partitions."""
    table_path = new_run_folder(spark, "quantiles")
    quantile_table(spark, table_path).replace_partitions(
        load(spark, data_dir, "bin_edges")
    )
    return recompute_month(load(spark, data_dir, "packed_features"), table_path, ds)


def quantiles_backfill_resume(
    spark: SparkSession, data_dir: str, first_stop: int = NEW_BASE_MONTH
) -> DataFrame:
    """Backfill deciles for the months before ``first_stop``, then resume in a second run for the remaining months."""
    packed_df = ensure_min_partitions(load(spark, data_dir, "packed_features"))
    run_dir = new_run_folder(spark, "backfill")
    backfill_quantiles(
        packed_df, f"{run_dir}/table", f"{run_dir}/ledger", before=first_stop
    )
    quantiles_df = backfill_quantiles(
        packed_df, f"{run_dir}/table", f"{run_dir}/ledger"
    )
    return quantiles_df.select("ds", "source_name", "feature_index", "quantiles")
