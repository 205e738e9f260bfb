"""Reshaping and profiling tables of packed feature rows (``user_id, features, ds, source, loaded_at``)."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidegauge.cluster import materialize, sort_fallback_threshold
from tidegauge.functions.common import is_binary_label
from tidegauge.functions.dates import shift_month_key, days_after_month_end, month_end
from tidegauge.functions.packed import (
    NAME_PREFIX,
    feature_name,
    field_count,
    is_blank,
    parse_int,
    split_fields,
)
from tidegauge.functions.sparse import TEXT
from tidegauge.operators.ranking import auc_ks, class_totals, merge_class_counts

GRACE_DAYS = 5

# 2^14 HyperLogLog registers give distinct counts a standard error of 0.8%.
_SKETCH_BITS = 14

# This many pairs of sketches use at most 128 MB.
_SKETCHES_PER_TASK = 4096


class DimensionError(ValueError):
    """Raised when a run has no feature rows or its rows have inconsistent field counts."""


def explode_fields(packed: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
    """Explode to one row per field with ``keep_cols``, ``position`` and the string ``field``.

    Rows with null features are dropped.
    """
    return packed.select(
        *keep_cols, F.posexplode(split_fields("features")).alias("position", "field")
    )


def explode_features(packed: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
    """Explode to one row per field with ``keep_cols``, ``position`` and the nullable integer ``value``."""
    return explode_fields(packed, keep_cols).select(
        *keep_cols, "position", parse_int("field").alias("value")
    )


def with_feature_index(df: DataFrame) -> DataFrame:
    """Replace the ``position`` column with ``feature_index``, which holds the feature name."""
    return df.select(
        *[feature_name() if name == "position" else name for name in df.columns]
    )


def unpack_to_columns(
    packed: DataFrame, keep_cols: Sequence[str], positions: Iterable[int]
) -> DataFrame:
    """Unpack each position into an integer column ``num{i}``, which is null if the row has too few fields."""
    split_df = packed.select(*keep_cols, split_fields("features").alias("fields"))
    return split_df.select(
        *keep_cols,
        *[parse_int(F.get("fields", i)).alias(f"{NAME_PREFIX}{i}") for i in positions],
    )


def get_latest_rows(packed: DataFrame) -> DataFrame:
    """Return the most recently loaded features for each user, source and month.

    Rows with a null user ID or null features are dropped. Ties are broken by the greatest ``features`` string.
    """
    return (
        packed.dropna(subset=["user_id", "features"])
        .groupBy("user_id", "source", "ds")
        .agg(F.max(F.struct("loaded_at", "features"))["features"].alias("features"))
    )


def sparse_rows(packed: DataFrame) -> DataFrame:
    """Build one sparse text row per user and month, combining :func:`get_latest_rows` of ``source_count`` sources.

    Each parseable field becomes a ``{source}.num{i}:{value}`` token, ordered by source and position. Spaces and
    colons are delimiters, so they are replaced with underscores in source names.
    """

    def format_token(field: Column, position: Column) -> Column:
        return F.concat(
            "prefix",
            position.cast("string"),
            F.lit(":"),
            parse_int(field).cast("string"),
        )

    # Packed strings are much smaller than their tokens, so expand them only after the last shuffle.
    latest_df = get_latest_rows(packed).repartition("user_id", "ds")
    prefixed_df = latest_df.withColumn(
        "prefix", F.concat(F.translate("source", " :", "__"), F.lit(f".{NAME_PREFIX}"))
    )
    tokens_df = prefixed_df.withColumn(
        "tokens", F.array_join(F.transform(split_fields("features"), format_token), " ")
    )
    sorted_tokens = F.sort_array(F.collect_list(F.struct("source", "tokens")))["tokens"]
    return tokens_df.groupBy("user_id", "ds").agg(
        F.count("*").cast("int").alias("source_count"),
        F.array_join(F.array_remove(sorted_tokens, ""), " ").alias(TEXT),
    )


def is_late(grace_days: int = GRACE_DAYS) -> Column:
    """Return whether a row was loaded more than ``grace_days`` after its month ended."""
    return days_after_month_end("ds", "loaded_at") > grace_days


def summarize_load_delays(packed: DataFrame, grace_days: int = GRACE_DAYS) -> DataFrame:
    """Return the month-end date, total and late row counts, and maximum load delay per source and month."""
    daily_counts = packed.groupBy(
        "source", "ds", F.col("loaded_at").cast("date").alias("loaded_at")
    ).count()
    return daily_counts.groupBy("source", "ds").agg(
        month_end("ds").alias("last_day_key"),
        month_end("ds", None).alias("last_day_date"),
        F.sum("count").alias("row_count"),
        F.sum(F.when(is_late(grace_days), F.col("count")).otherwise(0)).alias(
            "late_rows"
        ),
        F.max(days_after_month_end("ds", "loaded_at")).alias("max_delay_days"),
    )


def field_counts(packed: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute ``row_count`` by ``keys`` and ``field_count``, which is null for rows with null features."""
    grouped = packed.groupBy(*keys, field_count("features").alias("field_count"))
    return grouped.agg(F.count("*").alias("row_count"))


def build_dimension_report(packed: DataFrame) -> DataFrame:
    """Report field counts per source and month, and whether they are uniform within the month and the source."""
    counts = field_counts(
        packed.dropna(subset=["features"]), ["source", "ds"]
    ).repartition("source")

    def is_uniform(*keys: str) -> Column:
        window = Window.partitionBy(*keys)
        return F.min("field_count").over(window) == F.max("field_count").over(window)

    return counts.select(
        "*",
        is_uniform("source", "ds").alias("month_uniform"),
        is_uniform("source").alias("source_uniform"),
    )


def get_modal_dimensions(packed: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each group's most common field count as ``dimension``, preferring the larger one on ties.

    ``usual_rows``, ``null_rows`` and ``wrong_rows`` count the rows with that field count, with null features and with
    a different field count, respectively.
    """
    has_features = F.isnotnull("field_count")
    mode = F.max(F.when(has_features, F.struct("row_count", "field_count")))
    non_null_count = F.when(has_features, F.col("row_count")).otherwise(0)
    return (
        field_counts(packed, keys)
        .groupBy(*keys)
        .agg(
            mode["field_count"].alias("dimension"),
            F.max(non_null_count).alias("usual_rows"),
            (F.sum("row_count") - F.sum(non_null_count)).alias("null_rows"),
            (F.sum(non_null_count) - F.max(non_null_count)).alias("wrong_rows"),
        )
    )


def infer_field_counts(position_counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Infer each group's sorted ``field_counts`` from its ``row_count`` by ``position``.

    Some rows end at a position if and only if the next position has fewer rows. This lets jobs validate their small
    aggregates instead of rescanning the packed rows.
    """
    next_count = F.lead("row_count", 1, 0).over(
        Window.partitionBy(*keys).orderBy("position")
    )
    lengths_df = position_counts.withColumn(
        "length", F.when(F.col("row_count") > next_count, F.col("position") + 1)
    )
    return lengths_df.groupBy(*keys).agg(
        F.sort_array(F.collect_list("length")).alias("field_counts")
    )


def require_single_dimension(position_counts: DataFrame, dataset_name: str) -> int:
    """Return the field count inferred from ``row_count`` by ``position``.

    Raises :class:`DimensionError` unless there is exactly one distinct field count.
    """
    lengths = infer_field_counts(position_counts, []).first()["field_counts"]
    if not lengths:
        raise DimensionError(f"{dataset_name} has no rows with features")
    if len(lengths) > 1:
        raise DimensionError(f"{dataset_name} mixes the field counts {lengths}")
    return lengths[0]


def compute_missing_rates(packed: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute blank and unparseable field counts, the missing rate and the value range by ``keys`` and ``position``."""
    fields = explode_fields(packed, keys).withColumn("value", parse_int("field"))
    row_count = F.count("*")
    blank_count = F.count_if(is_blank("field"))
    missing_count = row_count - F.count("value")
    return fields.groupBy(*keys, "position").agg(
        row_count.alias("row_count"),
        blank_count.alias("blank_count"),
        (missing_count - blank_count).alias("unreadable_count"),
        (missing_count / row_count).alias("missing_rate"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    )


def estimate_cardinality(packed: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Estimate distinct values and distinct users with a value by ``keys`` and ``position``, using HyperLogLog."""

    def estimate_distinct(column: Column) -> Column:
        return F.hll_sketch_estimate(F.hll_sketch_agg(column, _SKETCH_BITS))

    estimates = (
        explode_features(packed, [*keys, "user_id"])
        .groupBy(*keys, "position")
        .agg(
            F.count("value").alias("value_count"),
            F.min("value").eqNullSafe(F.max("value")).alias("is_constant"),
            estimate_distinct(F.col("value")).alias("distinct_values"),
            estimate_distinct(F.when(F.isnotnull("value"), F.col("user_id"))).alias(
                "distinct_users"
            ),
        )
    )
    with sort_fallback_threshold(packed.sparkSession, _SKETCHES_PER_TASK):
        return materialize(estimates)


def feature_auc_ks(samples: DataFrame, packed: DataFrame) -> DataFrame:
    """Compute AUC and KS per feature, matching each labelled sample to the user's features from the previous month.

    Both sides are aggregated per user and month before the join, so repeated IDs cause neither fan-out nor skew.
    """
    labelled_df = samples.filter(is_binary_label("label"))
    label_counts = labelled_df.groupBy(
        "user_id", shift_month_key("ds", -1).alias("ds")
    ).agg(*class_totals())
    values = explode_features(
        get_latest_rows(packed).join(label_counts, ["user_id", "ds"]),
        ["source", "pos", "neg"],
    )
    counts = merge_class_counts(values, ["source", "position"]).filter(
        F.isnotnull("value")
    )
    return auc_ks(counts, ["source", "position"])
