"""Queries on month and day keys."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidegauge.functions import dates
from tidegauge.operators.packed import summarize_load_delays
from tidegauge.sources.inputs import load


def shift_day_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each score's lookback date (7 days earlier) and outcome date (90 days later)."""
    return load(spark, data_dir, "model_scores").select(
        "score_id",
        "date_key",
        dates.shift_days("date_key", -7).alias("week_before"),
        dates.shift_days("date_key", 90, dates.ISO_DAY).alias("outcome_day"),
    )


def shift_month_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each score's month, the next month and the month 13 months earlier."""
    offsets = {"this_month": 0, "next_month": 1, "earlier_month": -13}
    return load(spark, data_dir, "model_scores").select(
        "score_id",
        "date_key",
        *[dates.shift_months("date_key", n).alias(name) for name, n in offsets.items()]
    )


def date_key_month_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize mixed month and day keys to the last day of the month."""
    scores = load(spark, data_dir, "model_scores")
    return scores.select(
        "score_id", "date_key", dates.month_end("date_key").alias("month_end")
    )


def month_last_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the month-end date of each monthly feature load and how long after it the rows arrived."""
    return summarize_load_delays(load(spark, data_dir, "packed_features"))


def month_last_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count scores on the last occurrence of each day of the week per month, to help choose a snapshot date."""
    counts_by_date = load(spark, data_dir, "model_scores").groupBy("date_key").count()
    return (
        counts_by_date.withColumn("month_key", dates.month_of("date_key"))
        .filter(F.isnotnull("month_key"))
        .withColumn("day_of_week", F.explode(F.sequence(F.lit(0), F.lit(7))))
        .withColumn("day_key", dates.last_weekday("month_key", F.col("day_of_week")))
        .groupBy("month_key", "day_of_week", "day_key")
        .agg(
            F.sum(
                F.when(F.col("date_key") == F.col("day_key"), F.col("count")).otherwise(
                    0
                )
            ).alias("score_rows")
        )
    )
