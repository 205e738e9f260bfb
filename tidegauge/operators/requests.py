"""Batch processing of drift request tables (``run_id, ds, source_name, ds_start, ds_len``)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidegauge.functions.month_windows import compare_months, comparison_name
from tidegauge.functions.packed import feature_name
from tidegauge.operators.binning import bin_fields, count_bins
from tidegauge.operators.lookup import join_lookup
from tidegauge.operators.packed import field_counts
from tidegauge.operators.psi import psi_against_base


def _get_request_windows(requests: DataFrame) -> DataFrame:
    return requests.select(
        "run_id",
        F.col("ds").alias("base"),
        F.col("source_name").alias("source"),
        compare_months("ds", "ds_start", "ds_len").alias("months"),
    )


def _explode_required_months(windows: DataFrame) -> DataFrame:
    """Return one row per request and required month ``ds``, including the base month."""
    return windows.select(
        "run_id",
        "base",
        "source",
        F.explode(F.concat(F.array("base"), "months")).alias("ds"),
    )


def expand_requests(requests: DataFrame, packed_df: DataFrame) -> DataFrame:
    """Return one row per request and comparison month, with that month's packed row count."""
    row_counts = packed_df.groupBy("source", "ds").count()
    return (
        _get_request_windows(requests)
        .select("run_id", "base", "source", F.explode("months").alias("ds"))
        .join(row_counts, ["source", "ds"], "left")
        .select(
            "run_id",
            F.col("ds").alias("compare_ds"),
            comparison_name(F.col("base"), F.col("ds")).alias("psi_between"),
            F.coalesce("count", F.lit(0)).alias("row_count"),
        )
    )


def validate_requests(requests: DataFrame, packed_df: DataFrame) -> DataFrame:
    """Return ``run_id, base, source, months, dimension`` and the rejection reason ``refusal`` (null if valid)."""
    windows = _get_request_windows(requests)
    required_months = _explode_required_months(windows)
    lengths = field_counts(
        join_lookup(packed_df, required_months, ["source", "ds"], "left_semi"),
        ["source", "ds"],
    )
    field_count_ranges = (
        required_months.join(lengths, ["source", "ds"])
        .groupBy("run_id")
        .agg(
            F.min("field_count").alias("shortest"),
            F.max("field_count").alias("dimension"),
        )
    )
    rejection_reason = (
        F.when(F.isnull("months"), "bad_start")
        .when(F.size("months") == 0, "no_compare_months")
        .when(F.isnull("dimension"), "no_rows")
        .when(F.col("shortest") != F.col("dimension"), "mixed_field_counts")
    )
    return (
        windows.join(field_count_ranges, "run_id", "left")
        .withColumn("refusal", rejection_reason)
        .drop("shortest")
    )


def compute_requested_psi(
    valid_requests: DataFrame, packed_df: DataFrame, boundaries: DataFrame
) -> DataFrame:
    """Compute PSI table rows for validated requests in one pass. Expects at most one request per base and source."""
    feature_keys = ["source", "base", "position"]
    required_months = _explode_required_months(valid_requests)
    features_df = join_lookup(
        packed_df.select("source", "ds", "features"),
        required_months,
        ["source", "ds"],
        "inner",
    )
    base_boundaries = boundaries.withColumnsRenamed(
        {"source_name": "source", "ds": "base"}
    )
    binned_df = bin_fields(features_df, base_boundaries, ["source", "base"], ["ds"])
    psi_scores = psi_against_base(
        count_bins(binned_df, [*feature_keys, "ds"]), feature_keys, F.col("base")
    )
    comparisons = valid_requests.select(
        "source", "base", "dimension", F.explode("months").alias("ds")
    ).withColumn("position", F.explode(F.sequence(F.lit(0), F.col("dimension") - 1)))
    return comparisons.join(psi_scores, [*feature_keys, "ds"], "left").select(
        feature_name(),
        comparison_name(F.col("base"), F.col("ds")).alias("psi_between"),
        "psi_score",
        F.col("base").alias("ds"),
        "source",
    )
