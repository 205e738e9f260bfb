"""Queries that load, parse and profile packed features."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidegauge.cluster import new_run_folder, ensure_min_partitions
from tidegauge.functions.packed import feature_values
from tidegauge.jobs.encoding import store_sparse_rows
from tidegauge.jobs.loading import load_packed_rows
from tidegauge.operators import packed as packed_rows
from tidegauge.operators.packed import with_feature_index
from tidegauge.sources.inputs import load


def packed_features_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw rows by month and source, and return loaded and quarantined row counts."""
    run_dir = new_run_folder(spark, "packed-features")
    return load_packed_rows(
        load(spark, data_dir, "packed_features"),
        f"{run_dir}/table",
        f"{run_dir}/quarantine",
    )


def packed_features_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each packed feature string into an integer array."""
    return ensure_min_partitions(load(spark, data_dir, "packed_features")).select(
        "user_id",
        "phone_enc",
        "ds",
        "source",
        feature_values("features").alias("feature_values"),
    )


def feature_wide_columns(
    spark: SparkSession, data_dir: str, source: str = "device", width: int = 8
) -> DataFrame:
    """Unpack a single source's rows into one column per feature."""
    source_rows = load(spark, data_dir, "packed_features").filter(
        F.col("source") == source
    )
    return packed_rows.unpack_to_columns(source_rows, ["user_id", "ds"], range(width))


def monthly_sparse_rows_job(
    spark: SparkSession,
    data_dir: str,
    months: Sequence[int] | None = None,
    sources: Sequence[str] | None = None,
) -> DataFrame:
    """Merge packed features across sources and store one sparse row per user and month for training and scoring."""
    packed = load(spark, data_dir, "packed_features")
    return store_sparse_rows(
        packed, new_run_folder(spark, "sparse-rows"), months, sources
    )


def feature_dimension_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report field counts by source and month to catch dimension mismatches before they fail a job."""
    return packed_rows.build_dimension_report(load(spark, data_dir, "packed_features"))


def feature_missing_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's monthly rate of blank and unparseable values."""
    packed = ensure_min_partitions(load(spark, data_dir, "packed_features"))
    return with_feature_index(
        packed_rows.compute_missing_rates(packed, ["source", "ds"])
    )


def feature_cardinality_approximate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct value and user counts to find features with too few of either for decile binning."""
    packed = ensure_min_partitions(load(spark, data_dir, "packed_features"))
    return with_feature_index(packed_rows.estimate_cardinality(packed, ["source"]))


def packed_feature_auc_ks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each packed feature's AUC and KS against the training labels, using the previous month's values."""
    metrics = packed_rows.feature_auc_ks(
        load(spark, data_dir, "train_samples"), load(spark, data_dir, "packed_features")
    )
    sample_count = (F.col("positives") + F.col("negatives")).alias("sample_count")
    return with_feature_index(
        metrics.select("source", "position", sample_count, "auc", "ks")
    )
