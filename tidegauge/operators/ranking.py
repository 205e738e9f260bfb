"""Ranking metrics for binary classification: ROC curves, AUC, KS and decile tables.

AUC is the fraction of positive-negative pairs in which the positive scores higher, with ties counted as half. KS is
the maximum of true-positive rate minus false-positive rate. Both are computed from class counts per distinct score
using range-sliced running sums, which avoids generating pairs or sorting a whole group in one task.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidegauge.functions.common import is_binary_label, is_finite
from tidegauge.operators.quantiles import accumulate_by_value, with_quantile_bins

# Sentinel values for groups whose metrics are undefined because they have a single class or a single distinct score.
UNDEFINED_AUC = 0.0
UNDEFINED_KS = -1.0

_SKETCHES_PER_MERGE = 512


def filter_evaluable_rows(
    scored_df: DataFrame, *score_cols: str, label: str = "label"
) -> DataFrame:
    """Keep rows whose label is 0 or 1 and whose ``score_cols`` are all finite."""
    is_valid = is_binary_label(label)
    for score_col in score_cols:
        is_valid &= is_finite(score_col)
    return scored_df.filter(is_valid)


def class_totals(label: str = "label") -> list[Column]:
    """Return aggregate expressions that count positive (``pos``) and negative (``neg``) labels."""
    return [
        F.count_if(F.col(label) == 1).alias("pos"),
        F.count_if(F.col(label) == 0).alias("neg"),
    ]


def class_counts(
    scored_df: DataFrame,
    keys: Sequence[str],
    score_col: str = "score",
    label: str = "label",
) -> DataFrame:
    """Count ``pos`` and ``neg`` by ``keys`` and distinct score (``value``), as input to this module's metrics."""
    by_score = filter_evaluable_rows(scored_df, score_col, label=label).groupBy(
        *keys, F.col(score_col).alias("value")
    )
    return by_score.agg(*class_totals(label))


def merge_class_counts(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum class counts that share the same keys and score."""
    return counts.groupBy(*keys, "value").agg(
        F.sum("pos").alias("pos"), F.sum("neg").alias("neg")
    )


def _with_tp_fp(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``tp`` and ``fp``, the counts of positives and negatives that score at least ``value``."""
    return accumulate_by_value(counts, keys, ["pos", "neg"]).withColumns(
        {
            "tp": F.col("pos_total") - F.col("pos_through") + F.col("pos"),
            "fp": F.col("neg_total") - F.col("neg_through") + F.col("neg"),
        }
    )


def exact_product(left: Column, right: Column) -> Column:
    """Multiply two row counts as decimals, since their product overflows 64 bits at a few billion rows."""
    return left.cast("decimal(18,0)") * right.cast("decimal(18,0)")


def roc_curve(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one ROC point per group and distinct score. A rate is null if the group lacks that class."""
    return _with_tp_fp(counts, keys).select(
        *keys,
        F.col("value").alias("threshold"),
        F.col("tp").alias("true_positives"),
        F.col("fp").alias("false_positives"),
        F.try_divide("tp", "pos_total").alias("tpr"),
        F.try_divide("fp", "neg_total").alias("fpr"),
    )


def auc_ks(
    counts: DataFrame,
    keys: Sequence[str],
    *extra_aggs: Column,
    with_threshold: bool = False,
) -> DataFrame:
    """Compute exact ``positives``, ``negatives``, ``auc`` and ``ks`` per group, or one row if there are no keys.

    ``extra_aggs`` are additional aggregates over the counts. ``with_threshold`` adds ``ks_threshold``, the highest
    score at which KS is reached.
    """
    pos, neg, tp, fp = (F.col(name) for name in ("pos", "neg", "tp", "fp"))
    positives = F.coalesce(F.sum(pos), F.lit(0))
    negatives = F.coalesce(F.sum(neg), F.lit(0))
    is_evaluable = (positives > 0) & (negatives > 0) & (F.count_if(pos + neg > 0) > 1)
    pair_count = positives.cast("double") * negatives
    twice_u_statistic = F.sum(neg * (2.0 * tp - pos))
    ks_numerator = tp.cast("double") * F.col("neg_total") - fp.cast("double") * F.col(
        "pos_total"
    )
    metrics = [
        positives.alias("positives"),
        negatives.alias("negatives"),
        F.when(is_evaluable, twice_u_statistic / (2 * pair_count))
        .otherwise(UNDEFINED_AUC)
        .alias("auc"),
        F.when(is_evaluable, F.max(ks_numerator) / pair_count)
        .otherwise(UNDEFINED_KS)
        .alias("ks"),
    ]
    if with_threshold:
        exact_numerator = exact_product(tp, F.col("neg_total")) - exact_product(
            fp, F.col("pos_total")
        )
        metrics.append(
            F.when(
                is_evaluable, F.max(F.struct(exact_numerator, "value"))["value"]
            ).alias("ks_threshold")
        )
    return _with_tp_fp(counts, keys).groupBy(*keys).agg(*metrics, *extra_aggs)


def macro_average_metrics(metrics: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute unweighted ``avg_auc`` and ``avg_ks`` over groups with defined metrics, plus group and row counts."""
    is_evaluable = F.col("ks") != UNDEFINED_KS
    return metrics.groupBy(*keys).agg(
        F.avg(F.when(is_evaluable, F.col("auc"))).alias("avg_auc"),
        F.avg(F.when(is_evaluable, F.col("ks"))).alias("avg_ks"),
        F.count_if(is_evaluable).alias("groups_used"),
        F.count_if(~is_evaluable).alias("groups_skipped"),
        F.sum(F.col("positives") + F.col("negatives")).alias("row_count"),
    )


def evaluate_groups(
    scored_df: DataFrame, group_col: str = "test_type", score_col: str = "score"
) -> DataFrame:
    """Compute :func:`auc_ks` from labels and scores for each non-null value of ``group_col``."""
    return auc_ks(
        class_counts(scored_df.filter(F.isnotnull(group_col)), [group_col], score_col),
        [group_col],
    )


def compare_scores(
    scored_df: DataFrame, keys: Sequence[str], current_col: str, challenger_col: str
) -> DataFrame:
    """Compute AUC and KS for two score columns side by side, over the rows where both are finite."""
    valid_df = filter_evaluable_rows(scored_df, current_col, challenger_col)
    unpivoted_df = valid_df.unpivot(
        [*keys, "label"], [current_col, challenger_col], "model", "value"
    )
    metrics = auc_ks(
        class_counts(unpivoted_df, [*keys, "model"], "value"), [*keys, "model"]
    )

    def get_metric(model: str, metric: str) -> Column:
        return F.max(F.when(F.col("model") == model, F.col(metric)))

    return metrics.groupBy(*keys).agg(
        F.max(F.col("positives") + F.col("negatives")).alias("row_count"),
        get_metric(current_col, "auc").alias("auc"),
        get_metric(current_col, "ks").alias("ks"),
        get_metric(challenger_col, "auc").alias("challenger_auc"),
        get_metric(challenger_col, "ks").alias("challenger_ks"),
    )


def build_decile_table(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the positive rate per group and score decile, with TPR and FPR accumulated from the top decile."""
    deciles = (
        with_quantile_bins(counts.withColumn("cnt", F.col("pos") + F.col("neg")), keys)
        .groupBy(*keys, F.col("bin_no").alias("band"))
        .agg(
            *[F.sum(name).alias(name) for name in ("cnt", "pos", "neg")],
            F.min("value").alias("min_score"),
        )
    )
    return deciles.select(
        *keys,
        "band",
        F.col("cnt").alias("row_count"),
        F.col("pos").alias("positives"),
        (F.col("pos") / F.col("cnt")).alias("positive_rate"),
        "min_score",
        _cumulative_share_desc("pos", keys, "band").alias("tpr"),
        _cumulative_share_desc("neg", keys, "band").alias("fpr"),
    )


def _cumulative_share_desc(sum_col: str, keys: Sequence[str], order_col: str) -> Column:
    """Return the cumulative share of ``sum_col`` by descending ``order_col``. Intended for small, bounded groups."""
    window = Window.partitionBy(*keys)
    return F.try_divide(
        F.sum(sum_col).over(window.orderBy(F.desc(order_col))),
        F.sum(sum_col).over(window),
    )


def _approx_class_counts(
    df: DataFrame, keys: Sequence[str], max_error: float
) -> DataFrame:
    """Approximate class counts using evenly spaced, equally weighted quantiles of each class's ``value``.

    The spacing adds at most max_error / 4 to a class's CDF error and the sketch at most max_error / 5. Each group is
    sketched in batches of partitions, so no task has to merge the sketches of a whole scan. Counts are scaled by the
    number of quantiles to keep them integers. The min and max values are always included, with counts of 0 if needed.
    """
    num_points = _num_sketch_points(max_error)
    midpoints = F.from_json(
        F.lit(str([(i + 0.5) / num_points for i in range(num_points)])), "array<double>"
    )

    def class_quantiles(label: int) -> Column:
        values = F.percentile_approx(
            F.when(F.col("label") == label, F.col("value")),
            midpoints,
            math.ceil(5 / max_error),
        )
        return F.coalesce(values, F.array())

    def with_weights(values: Column, pos: Column, neg: Column) -> Column:
        return F.struct(values.alias("values"), pos.alias("pos"), neg.alias("neg"))

    (positives, negatives), zero = class_totals(), F.lit(0).cast("bigint")
    sketches = F.array(
        with_weights(class_quantiles(1), positives, zero),
        with_weights(class_quantiles(0), zero, negatives),
        with_weights(F.array(F.min("value"), F.max("value")), zero, zero),
    )
    batched_df = df.withColumn(
        "part", F.floor(F.spark_partition_id() / _SKETCHES_PER_MERGE)
    )
    sketch_df = (
        batched_df.groupBy(*keys, "part")
        .agg(sketches.alias("outlines"))
        .select(*keys, F.inline("outlines"))
    )
    return merge_class_counts(sketch_df.withColumn("value", F.explode("values")), keys)


def _num_sketch_points(max_error: float) -> int:
    return math.ceil(2 / max_error)


def estimate_auc_ks(
    scored_df: DataFrame,
    keys: Sequence[str],
    max_error: float = 0.005,
    score_col: str = "score",
    label: str = "label",
) -> DataFrame:
    """Approximate :func:`auc_ks` to within ``max_error`` in a single pass that shuffles only sketches.

    The AUC and KS errors are bounded by the sum of the two classes' CDF errors, regardless of score range or
    ties. Class sizes and the sentinel values for undefined metrics remain exact.
    """
    valid_df = filter_evaluable_rows(scored_df, score_col, label=label).select(
        *keys,
        F.col(label).alias("label"),
        F.col(score_col).cast("double").alias("value"),
    )
    roc_df = _approx_class_counts(valid_df, keys, max_error).withColumns(
        {
            "tpr": _cumulative_share_desc("pos", keys, "value"),
            "fpr": _cumulative_share_desc("neg", keys, "value"),
        }
    )
    pos = F.col("pos")
    neg = F.col("neg").cast("double")
    tpr = F.col("tpr")
    is_evaluable = (F.sum(pos) > 0) & (F.sum(neg) > 0) & (F.count("*") > 1)
    auc = (F.sum(neg * tpr) - F.sum(neg * pos) / (2 * F.sum(pos))) / F.sum(neg)
    return roc_df.groupBy(*keys).agg(
        F.expr(f"sum(pos) div {_num_sketch_points(max_error)}").alias("positives"),
        F.expr(f"sum(neg) div {_num_sketch_points(max_error)}").alias("negatives"),
        F.when(is_evaluable, F.least(auc, F.lit(1.0)))
        .otherwise(UNDEFINED_AUC)
        .alias("auc"),
        F.when(is_evaluable, F.max(tpr - F.col("fpr")))
        .otherwise(UNDEFINED_KS)
        .alias("ks"),
    )
