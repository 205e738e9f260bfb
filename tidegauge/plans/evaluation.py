"""Queries that evaluate stored model scores against their labels."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidegauge.functions.dates import month_of
from tidegauge.operators import ranking
from tidegauge.sources.inputs import load

_GROUP = ["test_type"]


def _load_grouped_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "model_scores").filter(F.isnotnull("test_type"))


def auc_ks_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact AUC, KS and the KS-optimal threshold over the whole score table."""
    return ranking.auc_ks(
        ranking.class_counts(load(spark, data_dir, "model_scores"), []),
        [],
        with_threshold=True,
    )


def auc_ks_by_test_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact AUC and KS per test group; groups that cannot be evaluated get AUC 0 and KS -1."""
    return ranking.evaluate_groups(load(spark, data_dir, "model_scores"))


def auc_ks_approximate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate AUC and KS per test group to within 0.005 in a single pass."""
    return ranking.estimate_auc_ks(_load_grouped_scores(spark, data_dir), _GROUP)


def grouped_evaluation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute macro-averaged AUC and KS over the test groups that can be evaluated."""
    return ranking.macro_average_metrics(auc_ks_by_test_type(spark, data_dir)).drop(
        "row_count"
    )


def monthly_grouped_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly macro-averaged AUC and KS across test groups to track model decay."""
    group_keys = ["month_key", *_GROUP]
    scores = _load_grouped_scores(spark, data_dir).withColumn(
        "month_key", month_of("date_key")
    )
    metrics = ranking.auc_ks(
        ranking.class_counts(scores.dropna(subset=group_keys), group_keys), group_keys
    )
    return ranking.macro_average_metrics(metrics, ["month_key"]).select(
        "month_key", "row_count", "groups_used", "avg_auc", "avg_ks"
    )


def roc_curve_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each test group's full ROC curve for threshold selection."""
    return ranking.roc_curve(
        ranking.class_counts(_load_grouped_scores(spark, data_dir), _GROUP), _GROUP
    )


def challenger_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the champion and challenger models on the same rows of each test group."""
    return ranking.compare_scores(
        _load_grouped_scores(spark, data_dir), _GROUP, "score", "challenger_score"
    )


def score_decile_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the positive rate and cumulative capture rates by score decile for each test group."""
    return ranking.build_decile_table(
        ranking.class_counts(_load_grouped_scores(spark, data_dir), _GROUP), _GROUP
    )
