"""The Population Stability Index (PSI), computed from bin counts.

``counts`` always holds ``cnt`` by feature ``keys``, period and ``bin_no``. Only bins present in both periods
contribute to the PSI, and the Missing bin is treated like any other. No smoothing is applied, and the PSI is null
if the periods share no bins. Each feature has at most periods x bins counts regardless of input size, so a single
repartition by feature serves all the window functions.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidegauge.functions.bins import psi_term
from tidegauge.functions.month_windows import comparison_name

PSI_INSTABILITY_THRESHOLD = 0.25

Period = Column | int | str


def with_bin_ratios(
    counts: DataFrame, keys: Sequence[str], period: str = "ds"
) -> DataFrame:
    """Add ``all_cnt``, the total count per feature and period, and ``ratio``, each bin's fraction of that total."""
    total = F.sum("cnt").over(Window.partitionBy(*keys, period))
    return counts.repartition(*keys).select(
        "*", total.alias("all_cnt"), (F.col("cnt") / total).alias("ratio")
    )


def _sum_psi_terms(
    ratios: DataFrame, keys: Sequence[str], period: str, base_ratio: Column
) -> DataFrame:
    terms = ratios.withColumn("term", psi_term(base_ratio, "ratio"))
    return terms.groupBy(*keys, period).agg(
        F.sum("cnt").alias("value_count"), F.sum("term").alias("psi_score")
    )


def psi_against_base(
    counts: DataFrame, keys: Sequence[str], base: Period, period: str = "ds"
) -> DataFrame:
    """Compute ``value_count`` and ``psi_score`` for every feature and period in ``counts``, including ``base``."""
    ratio_if_base = F.when(F.col(period) == base, F.col("ratio"))
    base_ratio = F.max(ratio_if_base).over(Window.partitionBy(*keys, "bin_no"))
    return _sum_psi_terms(
        with_bin_ratios(counts, keys, period), keys, period, base_ratio
    )


def psi_against_lagged(
    counts: DataFrame, keys: Sequence[str], period: str, lag: int
) -> DataFrame:
    """Like :func:`psi_against_base`, but compare each numeric period against ``period - lag``."""
    lag_window = (
        Window.partitionBy(*keys, "bin_no").orderBy(period).rangeBetween(-lag, -lag)
    )
    return _sum_psi_terms(
        with_bin_ratios(counts, keys, period),
        keys,
        period,
        F.max("ratio").over(lag_window),
    )


def psi_from_paired_counts(
    counts: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Compute ``base_count``, ``value_count`` and ``psi_score`` from per-bin ``base_cnt`` and ``cnt`` columns.

    ``extra_aggs`` are additional aggregate expressions over ``counts``.
    """

    def compute_ratio(count_col: str) -> Column:
        return F.when(
            F.col(count_col) > 0,
            F.col(count_col) / F.sum(count_col).over(Window.partitionBy(*keys)),
        )

    return (
        counts.withColumn(
            "term", psi_term(compute_ratio("base_cnt"), compute_ratio("cnt"))
        )
        .groupBy(*keys)
        .agg(
            F.sum("base_cnt").alias("base_count"),
            F.sum("cnt").alias("value_count"),
            F.sum("term").alias("psi_score"),
            *extra_aggs,
        )
    )


def psi_long(
    counts: DataFrame,
    keys: Sequence[str],
    base: Period,
    periods: Column | list,
    period: str = "ds",
) -> DataFrame:
    """Return ``psi_between`` and ``psi_score`` for every feature and each of ``periods``, including empty periods."""
    scores = F.map_from_entries(F.collect_list(F.struct(period, "psi_score")))
    feature_scores = (
        psi_against_base(counts, keys, base, period)
        .groupBy(*keys)
        .agg(scores.alias("scores"))
    )
    comparison_period = F.col("compared").cast(counts.schema[period].dataType)
    return feature_scores.withColumn("compared", F.explode(F.lit(periods))).select(
        *keys,
        comparison_name(F.lit(base), comparison_period).alias("psi_between"),
        F.try_element_at("scores", comparison_period).alias("psi_score"),
    )


def psi_wide(
    counts: DataFrame,
    keys: Sequence[str],
    base: int | str,
    periods: Sequence[int | str],
    period: str = "ds",
) -> DataFrame:
    """Return one row per feature, with a ``psi_{base}_{period}`` column for each of ``periods``."""
    scores = psi_against_base(counts, keys, base, period).withColumn(
        "psi_between", comparison_name(F.lit(base), F.col(period))
    )
    columns = [
        f"psi_{base}_{comparison_period}"
        for comparison_period in dict.fromkeys(periods)
    ]
    return (
        scores.groupBy(*keys)
        .pivot("psi_between", columns)
        .agg(F.first("psi_score", ignorenulls=True))
    )


def bin_contributions(counts: DataFrame, keys: Sequence[str], base: int) -> DataFrame:
    """Compute per-bin ``base_ratio``, ``month_ratio`` and ``psi_term`` for each month after ``base``.

    Includes every bin present in either that month or the base month.
    """
    is_base = F.col("ds") == base
    ratios = with_bin_ratios(counts.filter(F.col("ds") >= base), keys).withColumn(
        "later_months",
        F.collect_set(F.when(~is_base, F.col("ds"))).over(Window.partitionBy(*keys)),
    )
    comparison_month = F.explode(
        F.when(is_base, F.col("later_months")).otherwise(F.array("ds"))
    )
    return (
        ratios.withColumn("month", comparison_month)
        .groupBy(*keys, "month", "bin_no")
        .agg(
            F.max(F.when(is_base, F.col("ratio"))).alias("base_ratio"),
            F.max(F.when(~is_base, F.col("ratio"))).alias("month_ratio"),
        )
        .withColumnRenamed("month", "ds")
        .withColumn("psi_term", psi_term("base_ratio", "month_ratio"))
    )
