"""Train boosted trees on sparse samples: feature binning, early stopping and building the node table.

Every feature key is a split candidate, however rare. The table of keys and bins stays distributed; only the rows for
keys used by the trees are collected to the driver.
"""

import sys
from contextlib import closing
from dataclasses import dataclass
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidegauge.cluster import materialize, run_concurrently
from tidegauge.functions.common import is_binary_label
from tidegauge.functions.sparse import KEY, TEXT, entries
from tidegauge.operators.holdout import with_holdout
from tidegauge.operators.lookup import join_lookup
from tidegauge.operators.quantiles import accumulate_by_value, value_counts
from tidegauge.operators.sparse import build_dictionary
from tidegauge.operators.tree_growing import BoostingParameters, Tree, grow_trees
from tidegauge.operators.trees import auc_by_round

_NODES = f"tree_no int, node_no int, {KEY} string, threshold double, absent_left boolean, weight double"
_ROUNDS = "round_no int, auc double, is_best boolean"

# No value is below this threshold, so splitting on it only tests whether the key is present.
_ANY_VALUE = -sys.float_info.max


@dataclass(frozen=True)
class TrainingData:
    """Data reusable across fits. ``bins`` holds each key's ``edges``; ``matrix`` holds the training rows' ``cells``."""

    samples: DataFrame
    dictionary: DataFrame
    bins: DataFrame
    matrix: DataFrame
    max_bins: int
    seed: int


@dataclass(frozen=True)
class FittedModel:
    """A trained model: ``trees`` up to the best round, and the holdout AUC of every trained round in ``rounds``."""

    trees: DataFrame
    rounds: DataFrame
    dictionary: DataFrame
    parameters: BoostingParameters
    seed: int


def _compute_bin_edges(pairs_df: DataFrame, max_bins: int) -> DataFrame:
    """Compute the lower edge of each bin per key.

    Half the cut points are quantiles of the rows and half are quantiles of the distinct values. For low-cardinality
    keys, this gives a rare value next to a frequent one, such as an explicit zero, its own bin.
    """
    counts_df = value_counts(pairs_df.filter(F.isnotnull(KEY)), [KEY]).withColumn(
        "one", F.lit(1)
    )
    row_bucket, value_bucket = (
        F.expr(f"({n}_through - {n}) * {max_bins // 2} div {n}_total")
        for n in ("cnt", "one")
    )
    by_bin = accumulate_by_value(counts_df, [KEY], ["cnt", "one"]).groupBy(
        KEY, row_bucket + value_bucket
    )
    edges_df = by_bin.agg(F.min("value").alias("edge"))
    return edges_df.groupBy(KEY).agg(
        F.sort_array(F.collect_list("edge")).alias("edges")
    )


def _assign_cells(pairs_df: DataFrame, max_bins: int) -> DataFrame:
    """Return ``sample_id, label, cell`` for pairs joined to their bin edges. The first edge must not exceed the value.

    The binary search is unrolled into one codegen projection per step. The edges are dropped here because grouping by
    sample would otherwise sort a copy of them with every pair.
    """
    pairs_df = pairs_df.withColumn("bin_no", F.lit(0))
    bin_no = F.col("bin_no")
    for power in reversed(range((max_bins - 1).bit_length())):
        at_or_above_edge = F.get("edges", bin_no + 2**power) <= F.col("value")
        pairs_df = pairs_df.withColumn(
            "bin_no", bin_no + F.when(at_or_above_edge, 2**power).otherwise(0)
        )
    return pairs_df.select(
        "sample_id",
        "label",
        (F.col("feature_position") * max_bins + bin_no).alias("cell"),
    )


def prepare_training(
    samples: DataFrame,
    max_bins: int,
    seed: int = 0,
    allowed_keys: DataFrame | None = None,
) -> TrainingData:
    """Hold out 10% of the labelled samples, build the feature dictionary and bin the training values."""

    def split_and_bin() -> tuple[DataFrame, ...]:
        labelled_df = samples.filter(is_binary_label("label")).select(
            "sample_id", "label", TEXT
        )
        split_df = with_holdout(labelled_df, "sample_id", seed=seed)
        train_df = materialize(
            split_df.filter(~F.col("held_out")).select(
                "sample_id", "label", entries(TEXT).alias("pairs")
            )
        )
        pairs_df = train_df.select("sample_id", "label", F.inline_outer("pairs"))
        return split_df, pairs_df, _compute_bin_edges(pairs_df, max_bins)

    steps = [
        split_and_bin,
        lambda: materialize(build_dictionary(samples, allowed_keys)),
    ]
    (split_df, pairs_df, edges_df), dictionary_df = run_concurrently(
        samples.sparkSession, lambda step: step(), steps
    )
    bins_df = materialize(
        edges_df.join(dictionary_df.select(KEY, "feature_position"), KEY)
    )
    cells_df = _assign_cells(join_lookup(pairs_df, bins_df, [KEY]), max_bins)
    matrix_df = cells_df.groupBy("sample_id", "label").agg(
        F.collect_list("cell").alias("cells")
    )
    return TrainingData(
        split_df, dictionary_df, bins_df, materialize(matrix_df), max_bins, seed
    )


def fit_model(data: TrainingData, parameters: BoostingParameters) -> FittedModel:
    """Train for up to ``max_rounds``, stopping early if the holdout AUC does not improve for ``patience`` rounds.

    Trees are grown up to the earliest possible stopping round. The new rounds are then evaluated in one pass over the
    holdout set, and training continues if the best round changed. No tree is grown twice or past the stopping round.
    """
    if parameters.max_bins != data.max_bins:
        raise ValueError(
            f"the samples were prepared for {data.max_bins} bins, not {parameters.max_bins}"
        )
    trees, aucs, best_round = [], {}, 1
    with closing(grow_trees(data.matrix, parameters, data.seed)) as tree_iter:
        while len(trees) < (
            stop_round := min(best_round + parameters.patience, parameters.max_rounds)
        ):
            trees += islice(tree_iter, stop_round - len(trees))
            trees_df = build_node_table(data, trees)
            aucs |= dict(
                auc_by_round(
                    data.samples.filter("held_out"), trees_df, len(aucs)
                ).collect()
            )
            best_round = min(aucs, key=lambda n: (-aucs[n], n))
    rounds_df = _create_dataframe(
        data, [(n, aucs[n], n == best_round) for n in sorted(aucs)], _ROUNDS
    )
    return FittedModel(
        trees_df.filter(F.col("tree_no") < best_round),
        rounds_df,
        data.dictionary,
        parameters,
        data.seed,
    )


def build_node_table(data: TrainingData, trees: list[Tree]) -> DataFrame:
    """Convert trees to the node table used for scoring, decoding cells into feature keys and thresholds."""
    positions = {
        node.cell // data.max_bins
        for tree in trees
        for node in tree.values()
        if node.cell is not None
    }
    is_used = f"feature_position IN ({', '.join(map(str, positions)) or 'NULL'})"
    bins = {row.feature_position: row for row in data.bins.filter(is_used).collect()}

    def decode_split(cell: int | None) -> tuple[str | None, float]:
        if cell is None:
            return None, 0.0
        position, bin_no = divmod(cell, data.max_bins)
        return bins[position][KEY], (
            bins[position].edges[bin_no] if bin_no else _ANY_VALUE
        )

    nodes = [
        (tree_no, node_no, *decode_split(node.cell), node.absent_left, node.weight)
        for tree_no, tree in enumerate(trees)
        for node_no, node in tree.items()
    ]
    return _create_dataframe(data, nodes, _NODES)


def _create_dataframe(data: TrainingData, rows: list[tuple], schema: str) -> DataFrame:
    table = pa.table(
        [list(values) for values in zip(*rows)], StructType.fromDDL(schema).names
    )
    return data.samples.sparkSession.createDataFrame(table, schema)
