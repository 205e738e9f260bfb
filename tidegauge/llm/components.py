"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond", 2014. The number of edges never grows, and a node's
neighbours are processed only through an aggregation and a join, so no task has to hold a whole component in memory.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidegauge.cluster import write_staging_table


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if it has a smaller one."""
    # Spark splits the skewed partition of a high-degree parent only if both join sides come directly from a shuffle.
    min_neighbours_df = write_staging_table(
        _min_neighbours(edges).withColumnRenamed("node", "parent"), "lowest-neighbours"
    )
    return edges.join(min_neighbours_df, "parent", "left").select(
        "node", F.coalesce("lowest", "parent").alias("parent")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its other smaller neighbours to its minimum neighbour."""
    child = F.when(F.col("parent") == F.col("lowest"), F.col("node")).otherwise(
        F.col("parent")
    )
    return edges.join(_min_neighbours(edges), "node").select(
        child.alias("node"), F.col("lowest").alias("parent")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a parent has exactly one edge."""
    endpoints_df = edges.select(
        F.posexplode(F.array("parent", "node")).alias("is_child", "node")
    )
    degrees_df = endpoints_df.groupBy("node").agg(
        F.max("is_child").alias("is_child"), F.count("*").alias("edges")
    )
    return degrees_df.filter("is_child = 1 AND edges > 1").count() == 0


def connected_components(pairs: DataFrame) -> DataFrame:
    """Return ``node, component`` for the two-column edge list ``pairs``, labelling each component by its smallest id.

    The smallest node of each component is omitted from the output. Edges with a null endpoint are ignored.
    """
    oriented_df = pairs.select(
        F.greatest(*pairs.columns).alias("node"),
        F.least(*pairs.columns).alias("parent"),
    )
    edges = write_staging_table(
        oriented_df.filter("node != parent").distinct(), "edges"
    )
    while not _is_star_forest(edges):
        edges = write_staging_table(_small_star(_large_star(edges)).distinct(), "edges")
    return edges.withColumnRenamed("parent", "component")
