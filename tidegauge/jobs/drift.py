"""Jobs that measure the drift of packed features or of wide tables against a base month and store the scores."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidegauge.cluster import materialize
from tidegauge.functions.month_windows import (
    DEFAULT_FURTHER_MONTHS,
    DEFAULT_START,
    list_compare_months,
)
from tidegauge.functions.packed import feature_name
from tidegauge.jobs.quantiles import (
    read_quantiles,
    store_column_quantiles,
    store_quantiles,
)
from tidegauge.operators.binning import bin_packed, count_bins, count_packed_bins
from tidegauge.operators.drift import FEATURE_MONTH, column_drift, filter_by_months
from tidegauge.operators.packed import require_single_dimension
from tidegauge.operators.psi import psi_long
from tidegauge.sources.tables import psi_table
from tidegauge.sources.versions import VersionedTable


def _resolve_compare_months(
    base_month: int, start_month: int | str, additional_months: int
) -> list[int]:
    months = list_compare_months(base_month, start_month, additional_months)
    if not months:
        raise ValueError(
            f"{start_month} and the {additional_months} months after it hold no month after {base_month}"
        )
    return months


def _store_scores(
    scores_df: DataFrame, table: str, base_month: int, source: str
) -> DataFrame:
    target_table = psi_table(scores_df.sparkSession, table)
    target_table.replace_partitions(
        scores_df.withColumns({"ds": F.lit(base_month), "source": F.lit(source)})
    )
    return target_table.read().filter(
        (F.col("ds") == base_month) & (F.col("source") == source)
    )


def store_monthly_psi(
    packed_df: DataFrame,
    boundaries_df: DataFrame,
    table: str,
    base_month: int,
    source: str,
    start_month: int | str = DEFAULT_START,
    additional_months: int = DEFAULT_FURTHER_MONTHS,
) -> DataFrame:
    """Overwrite the PSI partition for one base month and source, and return the stored partition.

    Writes one row per feature for each month in the window after the base, with a null score for empty
    months. Raises ``DimensionError`` before writing if the input for the base and comparison months is empty
    or has inconsistent field counts.
    """
    months = _resolve_compare_months(base_month, start_month, additional_months)
    month_filter = (F.col("ds") == base_month) | F.col("ds").between(
        months[0], months[-1]
    )
    filtered_df = packed_df.filter(month_filter & (F.col("source") == source))
    binned_df = bin_packed(
        filtered_df,
        boundaries_df.filter(F.col("source_name") == source),
        base_month,
        ["ds"],
    )
    bin_counts_df = materialize(count_bins(binned_df, ["ds", "position"]))
    position_counts_df = bin_counts_df.groupBy("position").agg(
        F.sum("cnt").alias("row_count")
    )
    require_single_dimension(
        position_counts_df,
        f"source {source!r} in {base_month} and {months[0]} to {months[-1]}",
    )

    scores_df = psi_long(bin_counts_df, ["position"], base_month, months)
    return _store_scores(
        scores_df.withColumn("feature_index", feature_name()), table, base_month, source
    )


def set_up_monitoring(
    packed_df: DataFrame,
    quantile_table: str,
    score_table: str,
    base_month: int,
    source: str,
    start_month: int | str = DEFAULT_START,
    additional_months: int = DEFAULT_FURTHER_MONTHS,
    recompute_boundaries: bool = False,
) -> DataFrame:
    """Store a base month's boundaries and the PSI of later months; return the scores joined with ``quantiles``.

    Existing boundaries are reused unless ``recompute_boundaries`` is set, so a run interrupted between the
    two stages resumes at the PSI stage.
    """
    boundaries_df = read_quantiles(
        packed_df.sparkSession, quantile_table, base_month, source
    )
    if recompute_boundaries or boundaries_df.isEmpty():
        boundaries_df = store_quantiles(packed_df, quantile_table, base_month, source)
    scores_df = store_monthly_psi(
        packed_df,
        boundaries_df,
        score_table,
        base_month,
        source,
        start_month,
        additional_months,
    )
    return scores_df.join(
        boundaries_df.select("feature_index", "quantiles"), "feature_index", "left"
    )


def monitor_columns(
    wide_df: DataFrame,
    columns: Sequence[str],
    date_col: str,
    quantile_table: str,
    score_table: str,
    base_month: int,
    source: str,
    start_month: int | str = DEFAULT_START,
    additional_months: int = DEFAULT_FURTHER_MONTHS,
    recompute_boundaries: bool = False,
) -> DataFrame:
    """Like :func:`set_up_monitoring`, but for the numeric ``columns`` of a wide feature or score table.

    ``date_col`` names the column holding each row's month or day key. Returns the stored PSI partition.
    """
    months = _resolve_compare_months(base_month, start_month, additional_months)
    boundaries_df = read_quantiles(
        wide_df.sparkSession, quantile_table, base_month, source
    )
    if recompute_boundaries or boundaries_df.filter(
        F.col("feature_index").isin(*columns)
    ).count() < len(columns):
        boundaries_df = store_column_quantiles(
            filter_by_months(wide_df, date_col, [base_month]),
            columns,
            quantile_table,
            base_month,
            source,
        )
    scores_df = column_drift(
        filter_by_months(wide_df, date_col, [base_month, *months]),
        columns,
        "ds",
        base_month,
        months,
        boundaries_df,
        source,
    )
    return _store_scores(
        scores_df.withColumnRenamed("feature", "feature_index"),
        score_table,
        base_month,
        source,
    )


def bin_count_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the bin count table, which has one version per merged batch."""
    return VersionedTable(
        spark, path, "source string, ds bigint, position int, bin_no int, cnt bigint"
    )


def upsert_bin_counts(
    packed_df: DataFrame,
    boundaries_df: DataFrame,
    base_month: int,
    path: str,
    batch_id: str,
) -> DataFrame:
    """Upsert a batch's bin counts into the table at ``path``, and return the merged counts.

    Existing bins are incremented and new ones inserted, without rescanning earlier batches. The counts and
    ``batch_id`` are committed atomically, so replaying a batch is a no-op.
    """
    target_table = bin_count_table(packed_df.sparkSession, path)
    if any(version.label == batch_id for version in target_table.versions()):
        return target_table.latest()
    combined_df = target_table.latest().unionByName(
        count_packed_bins(packed_df, boundaries_df, base_month)
    )
    return target_table.add(
        combined_df.groupBy(*FEATURE_MONTH, "bin_no").agg(F.sum("cnt").alias("cnt")),
        label=batch_id,
    )
