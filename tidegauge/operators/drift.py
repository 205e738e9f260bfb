"""Drift reports for packed features and for wide tables of features or scores."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidegauge.cluster import write_staging_table
from tidegauge.functions.common import finite_or_null
from tidegauge.functions.dates import (
    shift_month_key,
    parse_day_key,
    format_day,
    in_month_range,
    month_of,
)
from tidegauge.functions.packed import feature_name
from tidegauge.operators import psi
from tidegauge.operators.binning import (
    bin_columns,
    bin_packed,
    count_bins,
    count_packed_bins,
)
from tidegauge.operators.packed import explode_features, get_latest_rows
from tidegauge.operators.quantiles import (
    compact_bin_counts,
    value_counts,
    with_quantile_bins,
)

FEATURE = ("source", "position")
FEATURE_MONTH = ("source", "ds", "position")


def drift_history(packed: DataFrame, quantile_table: DataFrame, base: int) -> DataFrame:
    """Compute ``psi_score`` per source and feature for the ``base`` month and every later month."""
    counts = count_packed_bins(packed.filter(F.col("ds") >= base), quantile_table, base)
    return psi.psi_against_base(counts, FEATURE, base)


def top_drifting(history: DataFrame, base: int, top_n: int = 5) -> DataFrame:
    """Return the ``top_n`` features by PSI for each source and month after ``base``.

    Scores are compared at nine decimal places, with ties broken by position.
    """
    rank_window = Window.partitionBy("source", "ds").orderBy(
        F.round("psi_score", 9).desc(), "position"
    )
    return (
        history.filter((F.col("ds") > base) & F.isnotnull("psi_score"))
        .select(
            "source",
            "ds",
            F.row_number().over(rank_window).alias("drift_rank"),
            feature_name(),
            "psi_score",
        )
        .filter(F.col("drift_rank") <= top_n)
    )


def summarize_stability(
    history: DataFrame, base: int, psi_threshold: float = psi.PSI_INSTABILITY_THRESHOLD
) -> DataFrame:
    """Return the mean PSI, maximum PSI and first unstable month for each feature in the base month."""
    score = F.when(F.col("ds") > base, F.col("psi_score"))
    summary = history.groupBy(*FEATURE).agg(
        F.bool_or(F.col("ds") == base).alias("in_base"),
        F.count(score).cast("int").alias("months_scored"),
        F.avg(score).alias("mean_psi"),
        F.max(score).alias("max_psi"),
        F.min(F.when(score > psi_threshold, F.col("ds"))).alias("first_unstable_ds"),
    )
    return summary.filter("in_base").select(
        "source",
        feature_name(),
        "months_scored",
        "mean_psi",
        "max_psi",
        "first_unstable_ds",
    )


def build_wide_report(
    packed: DataFrame,
    quantile_table: DataFrame,
    base: int,
    months: Sequence[int],
    ordered: bool = False,
) -> DataFrame:
    """Return one row per source and feature with one PSI column per month, sorted by name if ``ordered``."""
    counts = count_packed_bins(
        packed.filter(F.col("ds").isin(base, *months)), quantile_table, base
    )
    feature_counts = counts.withColumn("feature", feature_name())
    report = psi.psi_wide(feature_counts, ["source", "feature"], base, months)
    return report.orderBy("source", "feature") if ordered else report


def month_over_month_drift(packed: DataFrame) -> DataFrame:
    """Compute each month's PSI against the previous month, binned by the previous month's exact deciles."""
    counts = write_staging_table(
        value_counts(explode_features(packed, ["source", "ds"]), FEATURE_MONTH),
        "value-counts",
    )
    # Emit each month's value counts twice: once for that month and once as the next month's baseline.
    as_base = F.col("as_base")
    paired_counts = counts.withColumn("as_base", F.explode(F.lit([0, 1]))).select(
        *FEATURE,
        shift_month_key("ds", as_base).alias("ds"),
        "value",
        (F.col("cnt") * as_base).alias("base_cnt"),
        (F.col("cnt") * (1 - as_base)).alias("cnt"),
    )
    bin_counts = (
        with_quantile_bins(
            compact_bin_counts(paired_counts, FEATURE_MONTH, "base_cnt"),
            FEATURE_MONTH,
            "base_cnt",
        )
        .groupBy(*FEATURE_MONTH, "bin_no")
        .agg(F.sum("base_cnt").alias("base_cnt"), F.sum("cnt").alias("cnt"))
    )
    return (
        psi.psi_from_paired_counts(bin_counts, FEATURE_MONTH)
        .filter((F.col("base_count") > 0) & (F.col("value_count") > 0))
        .select(
            "source",
            "ds",
            feature_name(),
            shift_month_key("ds", -1).alias("base_ds"),
            "psi_score",
        )
    )


def retained_user_drift(
    packed: DataFrame, quantile_table: DataFrame, base: int
) -> DataFrame:
    """Compute PSI for each month after ``base``, using only users present in both months.

    Rows are first deduplicated per user, source and month, so a placeholder ID cannot skew the per-user window.
    """
    base_features = F.when(F.col("ds") == base, F.col("features"))
    retained_df = (
        get_latest_rows(packed.filter(F.col("ds") >= base))
        .withColumn(
            "base_features",
            F.max(base_features).over(Window.partitionBy("user_id", "source")),
        )
        .filter((F.col("ds") > base) & F.isnotnull("base_features"))
        .select(
            "source",
            "ds",
            F.posexplode(F.array("base_features", "features")).alias(
                "later", "features"
            ),
        )
    )
    bin_counts = (
        bin_packed(retained_df, quantile_table, base, ["ds", "later"])
        .groupBy(*FEATURE_MONTH, "bin_no")
        .agg(F.sum(1 - F.col("later")).alias("base_cnt"), F.sum("later").alias("cnt"))
    )
    # Every row has at least one field, so the largest value count equals the number of retained users.
    user_count = F.max("value_count").over(Window.partitionBy("source", "ds"))
    return (
        psi.psi_from_paired_counts(bin_counts, FEATURE_MONTH)
        .filter(F.col("value_count") > 0)
        .select(
            "source",
            "ds",
            feature_name(),
            user_count.alias("retained_users"),
            "psi_score",
        )
    )


def filter_by_months(
    table: DataFrame, date_key: str, months: Sequence[int]
) -> DataFrame:
    """Keep rows whose month or day key falls in one of ``months``, and add that month as ``ds``."""
    in_range_df = table.filter(
        in_month_range(F.col(date_key).cast("string"), min(months), max(months))
    )
    return in_range_df.withColumn("ds", month_of(date_key).cast("bigint")).filter(
        F.col("ds").isin(*months)
    )


def column_drift(
    table: DataFrame,
    columns: Sequence[str],
    period: str,
    base: int,
    periods: Sequence[int],
    quantile_table: DataFrame,
    source: str,
    wide: bool = False,
) -> DataFrame:
    """Compute the PSI of numeric ``columns`` for each of ``periods`` against ``base``, using stored bin boundaries.

    Returns one row per column and period or, if ``wide``, one row per column with one PSI column per period.
    """
    filtered_df = table.filter(F.col(period).isin(base, *periods))
    binned_df = bin_columns(
        filtered_df, [period], columns, quantile_table, base, source
    )
    # A placeholder row with a null count keeps each column in the report even if every period is empty.
    placeholder_df = table.sparkSession.range(1).select(
        F.explode(F.lit(list(columns))).alias("feature")
    )
    counts = count_bins(binned_df, ["feature", period]).unionByName(
        placeholder_df.withColumn(
            period, F.lit(base).cast(table.schema[period].dataType)
        ),
        allowMissingColumns=True,
    )
    build_report = psi.psi_wide if wide else psi.psi_long
    return build_report(counts, ["feature"], base, list(periods), period)


def daily_drift(
    table: DataFrame, keys: Sequence[str], column: str, day_key: str, days: int = 7
) -> DataFrame:
    """Compute each group's daily PSI of ``column`` at a lag of ``days``, binned by the group's exact deciles."""
    daily_df = table.select(
        *keys,
        F.unix_date(parse_day_key(day_key)).alias("day"),
        finite_or_null(column).alias("value"),
    )
    counts = value_counts(daily_df.dropna(subset=["day"]), [*keys, "day"])
    bin_counts = (
        with_quantile_bins(counts, keys)
        .groupBy(*keys, "day", "bin_no")
        .agg(F.sum("cnt").alias("cnt"))
    )
    return psi.psi_against_lagged(bin_counts, keys, "day", days).select(
        *keys,
        format_day(F.date_from_unix_date("day")).alias(day_key),
        F.col("value_count").alias("row_count"),
        "psi_score",
    )


def compare_late_data_psi(
    on_time_counts: DataFrame, final_counts: DataFrame, base: int
) -> DataFrame:
    """Compute PSI for each month after ``base`` from bin counts with and without late-arriving rows."""
    counts = on_time_counts.withColumn("final", F.lit(False)).unionByName(
        final_counts.withColumn("final", F.lit(True))
    )
    scores = psi.psi_against_base(counts, [*FEATURE, "final"], base).filter(
        F.col("ds") > base
    )
    is_final = F.col("final")
    value_count = F.col("value_count")
    return scores.groupBy("source", "ds", feature_name()).agg(
        F.max(F.when(~is_final, F.col("psi_score"))).alias("psi_on_time"),
        F.max(F.when(is_final, F.col("psi_score"))).alias("psi_final"),
        F.sum(F.when(is_final, value_count).otherwise(-value_count)).alias(
            "late_values"
        ),
    )
