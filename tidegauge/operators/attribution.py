"""Attribute a tree model's score drift to the feature keys it splits on."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidegauge.cluster import materialize
from tidegauge.functions.sparse import KEY, TEXT
from tidegauge.operators.trees import count_node_visits

# Sentinel ``ds`` value for the baseline samples.
_BASE = 0


def _compute_node_contributions(trees_df: DataFrame) -> DataFrame:
    """Return each child node with its parent's split key and ``credit``, the weight change from parent to child."""
    child = F.explode(
        F.array(*[2 * F.col("node_no").cast("bigint") + side for side in (1, 2)])
    ).alias("node_no")
    edges_df = trees_df.filter(F.isnotnull(KEY)).select(
        "tree_no", child, KEY, F.col("weight").alias("before")
    )
    joined_df = edges_df.join(
        trees_df.select("tree_no", "node_no", "weight"), ["tree_no", "node_no"]
    )
    return joined_df.select(
        "tree_no", "node_no", KEY, (F.col("weight") - F.col("before")).alias("credit")
    )


def margin_shift_by_key(
    base_df: DataFrame, comparison_df: DataFrame, trees_df: DataFrame
) -> DataFrame:
    """Compute each model key's contribution to the mean log-odds shift for each month ``ds`` in ``comparison_df``.

    Each parent-to-child weight change is attributed to the parent's split key. ``base_mean`` and ``month_mean`` are a
    key's mean contributions per sample, and a month's ``mean_shift`` values sum to the shift in its mean margin.
    The means only require sample counts per node, so no per-sample data is persisted or shuffled.
    """
    df = base_df.select(F.lit(_BASE).cast("bigint").alias("ds"), TEXT).unionByName(
        comparison_df.select("ds", TEXT)
    )
    counts_df = materialize(df.groupBy("ds").count())
    visits_df = count_node_visits(df, trees_df, F.col("ds")).withColumnRenamed(
        "group", "ds"
    )
    joined_df = visits_df.join(
        _compute_node_contributions(trees_df), ["tree_no", "node_no"]
    ).join(counts_df, "ds")
    means_df = joined_df.groupBy(KEY, "ds").agg(
        F.sum(F.col("row_count") / F.col("count") * F.col("credit")).alias("mean")
    )
    monthly_df = means_df.groupBy(KEY).agg(
        F.map_from_entries(F.collect_list(F.struct("ds", "mean"))).alias("means")
    )

    months = counts_df.agg(F.collect_list("ds")).scalar()
    keys_df = (
        trees_df.select(KEY)
        .dropna()
        .distinct()
        .join(monthly_df, KEY, "left")
        .withColumn("months", months)
    )
    base_mean = F.when(
        F.array_contains("months", _BASE), F.zeroifnull(F.col("means")[_BASE])
    )
    month_mean = F.zeroifnull(F.col("means")[F.col("ds")])
    return keys_df.withColumn("ds", F.explode(F.array_remove("months", _BASE))).select(
        "ds",
        KEY,
        base_mean.alias("base_mean"),
        month_mean.alias("month_mean"),
        (month_mean - base_mean).alias("mean_shift"),
    )
