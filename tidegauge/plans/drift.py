"""Queries that measure feature and score drift using the Population Stability Index (PSI)."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidegauge.cluster import new_run_folder, ensure_min_partitions
from tidegauge.functions.bins import bin_label
from tidegauge.functions.month_windows import list_compare_months
from tidegauge.functions.packed import feature_name
from tidegauge.jobs.drift import (
    upsert_bin_counts,
    monitor_columns,
    set_up_monitoring,
    store_monthly_psi,
)
from tidegauge.jobs.drift_requests import run_requests
from tidegauge.operators import drift
from tidegauge.operators.binning import (
    bin_columns,
    boundary_coverage,
    count_packed_bins,
)
from tidegauge.operators.packed import is_late
from tidegauge.operators.psi import bin_contributions, with_bin_ratios
from tidegauge.operators.requests import expand_requests
from tidegauge.plans.defaults import (
    BASE_MONTH,
    MAIN_SOURCE,
    NEW_BASE_MONTH,
    SCORE_COLUMNS,
    SCORE_SOURCE,
)
from tidegauge.sources.inputs import load


def _load_packed_and_edges(
    spark: SparkSession, data_dir: str, needed: Column | None = None
) -> tuple[DataFrame, DataFrame]:
    packed = load(spark, data_dir, "packed_features")
    return ensure_min_partitions(
        packed if needed is None else packed.filter(needed)
    ), load(spark, data_dir, "bin_edges")


def _source_since_filter(base: int, source: str) -> Column:
    return (F.col("ds") >= base) & (F.col("source") == source)


def monthly_psi_job(
    spark: SparkSession,
    data_dir: str,
    base: int = BASE_MONTH,
    source: str = MAIN_SOURCE,
) -> DataFrame:
    """Compute and store each feature's PSI for the months after the base month, using stored bin edges."""
    packed, edges = _load_packed_and_edges(
        spark, data_dir, _source_since_filter(base, source)
    )
    return store_monthly_psi(packed, edges, new_run_folder(spark, "psi"), base, source)


def quantiles_then_psi_job(
    spark: SparkSession,
    data_dir: str,
    base: int = NEW_BASE_MONTH,
    source: str = MAIN_SOURCE,
) -> DataFrame:
    """Compute and store bin edges for a new base month, then use them to compute PSI for later months."""
    packed = ensure_min_partitions(
        load(spark, data_dir, "packed_features").filter(
            _source_since_filter(base, source)
        )
    )
    run_dir = new_run_folder(spark, "monitoring")
    psi_scores = set_up_monitoring(
        packed, f"{run_dir}/quantiles", f"{run_dir}/psi", base, source
    )
    return psi_scores.select("feature_index", "psi_between", "quantiles", "psi_score")


def psi_scheduled_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all drift requests and write the results to one table; later requests overwrite earlier ones."""
    requests = load(spark, data_dir, "monitor_runs")
    run_dir = new_run_folder(spark, "requests")
    packed = load(spark, data_dir, "packed_features")
    edges = load(spark, data_dir, "bin_edges")
    psi_scores = run_requests(
        requests, packed, edges, f"{run_dir}/psi", f"{run_dir}/ledger"
    )
    return psi_scores.select(
        "ds", "source", "feature_index", "psi_between", "psi_score"
    )


def psi_compare_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the comparison months for each drift request, with their row counts."""
    return expand_requests(
        load(spark, data_dir, "monitor_runs"), load(spark, data_dir, "packed_features")
    )


def psi_late_rows_refresh(
    spark: SparkSession, data_dir: str, base: int = BASE_MONTH
) -> DataFrame:
    """Store bin counts for on-time rows, merge in late-arriving rows, and compare PSI before and after."""
    packed, edges = _load_packed_and_edges(spark, data_dir)
    run_dir = new_run_folder(spark, "bin-counts")
    on_time_counts = upsert_bin_counts(
        packed.filter(~is_late()), edges, base, run_dir, "on time"
    )
    final_counts = upsert_bin_counts(
        packed.filter(is_late()), edges, base, run_dir, "late"
    )
    return drift.compare_late_data_psi(on_time_counts, final_counts, base)


def feature_bin_ratios(
    spark: SparkSession, data_dir: str, base: int = BASE_MONTH
) -> DataFrame:
    """Return each feature's monthly distribution over its stored bins."""
    bin_ratios = with_bin_ratios(
        count_packed_bins(*_load_packed_and_edges(spark, data_dir), base), drift.FEATURE
    )
    return bin_ratios.select(
        "source", "ds", feature_name(), bin_label(), "cnt", "all_cnt", "ratio"
    )


def bin_edges_coverage(
    spark: SparkSession, data_dir: str, base: int = BASE_MONTH
) -> DataFrame:
    """Flag unused bin edges, and features whose drift would go undetected because they have no edges."""
    packed, edges = _load_packed_and_edges(spark, data_dir)
    return boundary_coverage(
        packed, edges.filter(F.col("source_name") != SCORE_SOURCE), base
    )


def psi_wide_by_month(
    spark: SparkSession,
    data_dir: str,
    base: int = NEW_BASE_MONTH,
    months: Sequence[int] = (202402, 202403, 202404),
    ordered: bool = False,
) -> DataFrame:
    """Build a PSI report across all sources, with one row per feature and one column per comparison month."""
    packed, edges = _load_packed_and_edges(
        spark, data_dir, F.col("ds").isin(base, *months)
    )
    return drift.build_wide_report(packed, edges, base, months, ordered)


def psi_bin_contributions(
    spark: SparkSession, data_dir: str, base: int = BASE_MONTH
) -> DataFrame:
    """Break down PSI by bin, including bins that PSI ignores because they appear in only one of the two months."""
    bin_counts = count_packed_bins(*_load_packed_and_edges(spark, data_dir), base)
    return bin_contributions(bin_counts, drift.FEATURE, base).select(
        "source",
        "ds",
        feature_name(),
        bin_label(),
        "base_ratio",
        "month_ratio",
        "psi_term",
    )


def psi_top_drifting_features(
    spark: SparkSession, data_dir: str, base: int = BASE_MONTH
) -> DataFrame:
    """Return the five features with the highest PSI for each source and month."""
    return drift.top_drifting(
        drift.drift_history(*_load_packed_and_edges(spark, data_dir), base), base
    )


def psi_stability_summary(
    spark: SparkSession, data_dir: str, base: int = BASE_MONTH
) -> DataFrame:
    """Summarize each feature's full PSI history for feature selection."""
    return drift.summarize_stability(
        drift.drift_history(*_load_packed_and_edges(spark, data_dir), base), base
    )


def psi_month_over_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-over-month PSI to detect sudden shifts."""
    return drift.month_over_month_drift(
        ensure_min_partitions(load(spark, data_dir, "packed_features"))
    )


def psi_retained_users(
    spark: SparkSession, data_dir: str, base: int = BASE_MONTH
) -> DataFrame:
    """Compute PSI for users present in both months, to separate behaviour changes from population changes."""
    return drift.retained_user_drift(
        load(spark, data_dir, "packed_features"),
        load(spark, data_dir, "bin_edges"),
        base,
    )


def score_bin_rows(
    spark: SparkSession, data_dir: str, base: int = BASE_MONTH
) -> DataFrame:
    """Return one row per score, binned using the stored edges."""
    scores = load(spark, data_dir, "model_scores")
    edges = load(spark, data_dir, "bin_edges")
    binned_scores = bin_columns(
        scores, ["score_id"], SCORE_COLUMNS, edges, base, SCORE_SOURCE
    )
    return binned_scores.select("score_id", "feature", "value", bin_label())


def _score_drift(
    spark: SparkSession, data_dir: str, base: int, months: int, wide: bool
) -> DataFrame:
    compare_months = list_compare_months(base, base, months)
    edges = load(spark, data_dir, "bin_edges")
    scores = drift.filter_by_months(
        load(spark, data_dir, "model_scores"), "date_key", [base, *compare_months]
    )
    return drift.column_drift(
        scores, SCORE_COLUMNS, "ds", base, compare_months, edges, SCORE_SOURCE, wide
    )


def score_psi_monthly(
    spark: SparkSession, data_dir: str, base: int = BASE_MONTH, months: int = 25
) -> DataFrame:
    """Compute both models' score PSI for each of the ``months`` months after the base month."""
    return _score_drift(spark, data_dir, base, months, wide=False)


def score_psi_wide(
    spark: SparkSession, data_dir: str, base: int = BASE_MONTH, months: int = 25
) -> DataFrame:
    """Return both models' score PSI in wide format, with one row per model and one column per month."""
    return _score_drift(spark, data_dir, base, months, wide=True)


def score_monitoring_job(
    spark: SparkSession, data_dir: str, base: int = BASE_MONTH
) -> DataFrame:
    """Compute and store both models' base-month score deciles, then the later months' PSI over those bins."""
    scores = load(spark, data_dir, "model_scores")
    run_dir = new_run_folder(spark, "score-monitoring")
    table_paths = f"{run_dir}/quantiles", f"{run_dir}/psi"
    return monitor_columns(
        scores, SCORE_COLUMNS, "date_key", *table_paths, base, SCORE_SOURCE
    )


def score_psi_week_over_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each test group's daily score PSI against the same weekday of the previous week."""
    scores = load(spark, data_dir, "model_scores").filter(F.isnotnull("test_type"))
    return drift.daily_drift(scores, ["test_type"], "score", "date_key", days=7)
