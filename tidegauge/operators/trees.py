"""Score sparse samples with a boosted-tree model stored as a table of nodes.

Each node has ``tree_no, node_no, feature_key, threshold, absent_left, weight``. From node n, a sample goes to
2n+1 if its value is below the threshold, or is missing and ``absent_left`` is true; otherwise it goes to 2n+2.
Traversal ends when the node has no feature key or the child does not exist. A sample's margin is the sum of its
terminal node weights. Spark parses the feature text, and tasks then run a vectorized traversal of all trees for
each batch, one level at a time.
"""

from collections.abc import Callable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidegauge.cluster import materialize
from tidegauge.functions.common import ColumnOrName, as_column, is_binary_label
from tidegauge.functions.sparse import KEY, TEXT, entries
from tidegauge.operators.lookup import get_broadcast_limit
from tidegauge.operators.staged_auc import staged_auc

EARLY_STOPPING_ROUNDS = 100

_BYTES_PER_NODE = 64
_CELLS_PER_STEP = 65_536


class _Forest:
    """Tree nodes stored as flat arrays. A missing child points back to its parent, so extra steps are no-ops."""

    def __init__(self, nodes: pa.Table):
        nodes = nodes.sort_by([("tree_no", "ascending"), ("node_no", "ascending")])
        node_ids = list(zip(nodes["tree_no"].to_pylist(), nodes["node_no"].to_pylist()))
        row_by_node = {node: row for row, node in enumerate(node_ids)}
        children = [
            row_by_node.get((tree_no, 2 * node_no + side), row) if is_split else row
            for row, ((tree_no, node_no), is_split) in enumerate(
                zip(node_ids, nodes[KEY].is_valid().to_pylist())
            )
            for side in (1, 2)
        ]
        self.names = nodes.select(["tree_no", "node_no"])
        self.children = np.array(children, dtype=np.intp)
        self.roots = np.flatnonzero(nodes["node_no"].to_numpy() == 0)
        self.depth = max((node_no + 1).bit_length() - 1 for _, node_no in node_ids)
        self.keys = nodes[KEY].unique()
        self.threshold = nodes["threshold"].to_numpy()
        self.weight = nodes["weight"].to_numpy()
        # Each feature has two columns, with missing values filled as +inf and -inf; absent_left selects between them.
        self.column = (
            2 * pc.index_in(nodes[KEY], self.keys).to_numpy()
            + nodes["absent_left"].to_numpy()
        )

    def _stops(self, samples: pa.ListArray) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield each sample's terminal node in every tree, in cache-sized chunks of samples."""
        pairs = samples.flatten()
        key_indices = pc.index_in(pairs.field(KEY), self.keys)
        in_model = key_indices.is_valid().to_numpy(zero_copy_only=False)
        rows = np.repeat(np.arange(len(samples)), samples.value_lengths().to_numpy())[
            in_model
        ]
        keys = key_indices.drop_null().to_numpy()
        values = pairs.field("value").to_numpy()[in_model]
        width = 2 * len(self.keys)
        chunk_size = max(1, _CELLS_PER_STEP // max(width, len(self.roots)))
        for start in range(0, len(samples), chunk_size):
            count = min(chunk_size, len(samples) - start)
            entry_slice = slice(*np.searchsorted(rows, [start, start + count]))
            matrix = np.tile([np.inf, -np.inf], (count, len(self.keys), 1))
            matrix[rows[entry_slice] - start, keys[entry_slice]] = values[
                entry_slice, None
            ]
            row_starts = np.arange(count)[:, None] * width
            node = np.tile(self.roots, (count, 1))
            for _ in range(self.depth):
                go_right = matrix.take(
                    row_starts + self.column.take(node)
                ) >= self.threshold.take(node)
                node = self.children.take(2 * node + go_right)
            yield slice(start, start + count), node

    def _running_margins(
        self, samples: pa.ListArray, base_margin: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield the cumulative margin after each tree, starting from ``base_margin``, for each chunk of samples."""
        for chunk, nodes in self._stops(samples):
            weights = self.weight.take(nodes)
            weights[:, 0] += base_margin[chunk]
            yield np.cumsum(weights, axis=1)

    def count_stops(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Count the samples in each batch by ``group`` and terminal node."""
        for batch in batches:
            for group in batch["group"].unique():
                counts = np.zeros(len(self.weight), np.int64)
                for _, nodes in self._stops(
                    batch["_entries"].filter(pc.equal(batch["group"], group))
                ):
                    np.add.at(counts, nodes.ravel(), 1)
                node_counts = self.names.append_column(
                    "row_count", pa.array(counts)
                ).filter(counts > 0)
                yield from node_counts.append_column(
                    "group", pa.repeat(group, len(node_counts))
                ).to_batches()

    def add_to_margin(self, samples: pa.ListArray, margin: pa.Array) -> pa.Array:
        """Add this forest's terminal node weights to each sample's ``margin``."""
        chunks = self._running_margins(samples, margin.to_numpy())
        return pa.array(np.concatenate([chunk[:, -1].copy() for chunk in chunks]))

    def extend_margins(
        self, samples: pa.ListArray, margins: pa.ListArray
    ) -> pa.ListArray:
        """Append the cumulative margin after each tree to each sample's ``margins``, which must be non-empty."""
        previous = margins.flatten().to_numpy().reshape(len(margins), -1)
        extended = np.hstack(
            [previous, np.vstack(list(self._running_margins(samples, previous[:, -1])))]
        )
        return pa.ListArray.from_arrays(
            np.arange(len(margins) + 1) * extended.shape[1], extended.ravel()
        )


_UpdateFn = Callable[[_Forest, pa.ListArray, pa.Array], pa.Array]


def _split_into_forests(trees: DataFrame) -> Iterator[_Forest]:
    """Yield the model as one forest if it fits the broadcast limit, otherwise in chunks of whole trees sized to it."""
    max_nodes = max(1, get_broadcast_limit(trees.sparkSession) // _BYTES_PER_NODE)
    remaining = trees
    while True:
        nodes = remaining.limit(max_nodes + 1).toArrow()
        is_last = nodes.num_rows <= max_nodes
        if not is_last:
            last_tree_no = (
                remaining.orderBy("tree_no")
                .limit(max_nodes)
                .agg(F.max("tree_no"))
                .first()[0]
            )
            nodes = remaining.filter(F.col("tree_no") <= last_tree_no).toArrow()
            remaining = trees.filter(F.col("tree_no") > last_tree_no)
        if 0 in nodes["node_no"].to_numpy():
            yield _Forest(nodes)
        if is_last:
            return


def _update_batches(
    forest: _Forest,
    name: str,
    update: _UpdateFn,
    keep: list[str],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            updated = update(forest, batch["_entries"], batch[name])
            yield batch.set_column(
                batch.schema.get_field_index(name), name, updated
            ).select(keep)


def _apply_trees(
    samples: DataFrame, trees: DataFrame, name: str, initial: Column, update: _UpdateFn
) -> DataFrame:
    """Replace the feature text with column ``name``, initialized to ``initial`` and updated by each forest in turn."""
    df = samples.withColumns({"_entries": entries(TEXT), name: initial}).drop(TEXT)
    intermediate_schema = df.schema.toNullable()
    result = df.drop("_entries")
    for forest_no, forest in enumerate(_split_into_forests(trees)):
        if forest_no and not df.isStreaming:
            df = materialize(df)
        apply_forest = partial(_update_batches, forest, name, update)
        # Tasks return the parsed entries only if another forest follows.
        result = df.mapInArrow(
            partial(apply_forest, result.columns), result.schema.toNullable()
        )
        df = df.mapInArrow(
            partial(apply_forest, intermediate_schema.names), intermediate_schema
        )
    return result


def with_margin(samples: DataFrame, trees: DataFrame) -> DataFrame:
    """Replace the feature text with ``margin``, the log-odds of label 1. Needs no shuffle and supports streaming."""
    return _apply_trees(samples, trees, "margin", F.lit(0.0), _Forest.add_to_margin)


def with_score(samples: DataFrame, trees: DataFrame) -> DataFrame:
    """Replace the feature text with ``score``, the probability of label 1."""
    return (
        with_margin(samples, trees)
        .withColumn("score", 1 / (1 + F.exp(-F.col("margin"))))
        .drop("margin")
    )


def count_node_visits(samples: DataFrame, trees: DataFrame, group: Column) -> DataFrame:
    """Count the samples that reach each node, as ``row_count`` by ``group``, ``tree_no`` and ``node_no``.

    ``group`` must be a non-null integer. Tasks emit only terminal node counts, which are then rolled up to ancestors.
    """
    df = samples.select(
        group.cast("bigint").alias("group"), entries(TEXT).alias("_entries")
    )
    schema = "tree_no int, node_no int, row_count bigint, group bigint"
    forest_counts = [
        df.mapInArrow(forest.count_stops, schema)
        for forest in _split_into_forests(trees)
    ]
    terminal_counts = reduce(
        DataFrame.union,
        forest_counts or [samples.sparkSession.createDataFrame([], schema)],
    )
    path = F.expr(
        "transform(sequence(0, length(bin(node_no + 1L)) - 1), up -> int(shiftright(node_no + 1L, up) - 1))"
    )
    visits = terminal_counts.withColumn("node_no", F.explode(path))
    return visits.groupBy("group", "tree_no", "node_no").agg(
        F.sum("row_count").alias("row_count")
    )


def comparable_margin(margin: ColumnOrName) -> Column:
    """Round the margin to nine decimal places, so sums that differ only by floating-point error compare equal."""
    margin = as_column(margin)
    return F.when(F.abs(margin) < 1e9, F.rint(margin * 1e9) / 1e9).otherwise(margin)


def auc_by_round(samples: DataFrame, trees: DataFrame, after: int = 0) -> DataFrame:
    """Compute ``auc`` on labelled samples using the first ``round_no`` trees, for each ``round_no > after``.

    All rounds are evaluated in one pass.
    """
    num_rounds = max(trees.filter(F.col("node_no") == 0).count() - after, 0)

    def score_rounds(df: DataFrame) -> DataFrame:
        staged = _apply_trees(
            df, trees, "margins", F.lit([0.0]), _Forest.extend_margins
        )
        scores = F.transform(
            F.slice("margins", after + 2, num_rounds), comparable_margin
        )
        return staged.select("label", scores.alias("scores"))

    aucs = staged_auc(
        samples.filter(is_binary_label("label")).select("label", TEXT),
        score_rounds,
        num_rounds,
    )
    return aucs.withColumn("round_no", F.col("round_no") + after)


def apply_early_stopping(
    rounds: DataFrame, patience: int = EARLY_STOPPING_ROUNDS
) -> DataFrame:
    """Keep rounds until ``auc`` has not improved for ``patience`` rounds, and flag the best one as ``is_best``.

    ``rounds`` has one row per tree, so the unpartitioned windows are bounded by the model size.
    """
    round_no = F.col("round_no")
    global_window = Window.partitionBy()
    best_round = F.min(F.struct(-F.col("auc"), "round_no")).over(
        Window.orderBy("round_no")
    )["round_no"]
    stop_round = F.min(F.when(round_no - F.col("best") >= patience, round_no)).over(
        global_window
    )
    return (
        rounds.withColumn("best", best_round)
        .withColumn("stop", stop_round)
        .filter(F.isnull("stop") | (round_no <= F.col("stop")))
        .select(
            "round_no",
            "auc",
            (round_no == F.max("best").over(global_window)).alias("is_best"),
        )
    )
