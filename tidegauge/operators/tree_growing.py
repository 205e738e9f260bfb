"""Level-wise, histogram-based training of gradient-boosted trees on binned sparse features.

Implements the sparsity-aware split finding of Chen and Guestrin (2016). Each row lists its *cells*, which encode a
feature and a bin as ``feature_index * max_bins + bin``. Only observed cells are aggregated. Statistics for rows missing
a feature are derived from the node totals and evaluated on both sides of every split. The cost therefore scales with
the number of entries, regardless of the number of features.

Large tables are sorted once into compact blocks cached on the executors, and each tree level runs as one Spark job.
While the per-task histograms fit the broadcast limit, they are collected to the driver and only the smaller of two
siblings is aggregated. Otherwise they are shuffled by feature and only each node's best split is collected. Datasets
whose estimated size fits the limit are trained on the driver, which avoids hundreds of tiny jobs. Gradients are
quantized so that their sums are exact, so all execution paths produce identical trees.
"""

import gc
import math
import pickle
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import ExitStack, closing
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidegauge.cluster import get_shared_folder
from tidegauge.operators.lookup import get_broadcast_limit
from tidegauge.operators.trees import EARLY_STOPPING_ROUNDS

_RESOLUTION = 2.0**20
_LARGEST_STEP = 4.0
_TREES_PER_CACHE = 5
_TREES_PER_CHECKPOINT = 50
_ROWS_PER_BLOCK = 65_535
_ENTRIES_PER_RUN = 65_536
_ENTRIES_PER_BLOCK = 1_000_000
_ENTRIES_PER_TASK = 16_000_000
_BYTES_PER_CELL = 32
_MOST_WALKED_OBJECTS = 20_000

# Sentinel cell assigned to every row, so the first entry of a histogram holds the node totals.
_ALL_ROWS = -1


@dataclass(frozen=True)
class BoostingParameters:
    """Hyperparameters for gradient boosting.

    ``subsample`` and ``column_share`` are the fractions of rows and features sampled for each tree. A split needs
    ``min_leaf_rows`` on both sides and must reduce the loss by more than ``min_gain``. Positive rows have weight
    ``positive_weight`` and negative rows have weight 1. ``l2_penalty`` shrinks the weights of small leaves.
    """

    max_depth: int = 3
    learning_rate: float = 0.3
    max_rounds: int = 200
    patience: int = EARLY_STOPPING_ROUNDS
    min_leaf_rows: int = 5
    max_bins: int = 64
    subsample: float = 1.0
    column_share: float = 1.0
    positive_weight: float = 1.0
    min_gain: float = 0.0
    l2_penalty: float = 1.0

    def __post_init__(self):
        if (
            min(self.max_rounds, self.patience, self.min_leaf_rows) < 1
            or not 1 <= self.max_depth <= 30
        ):
            raise ValueError(
                "max_rounds, patience and min_leaf_rows must be at least 1, and max_depth from 1 to 30"
            )
        if (
            not (0 < self.subsample <= 1 and 0 < self.column_share <= 1)
            or self.max_bins < 4
        ):
            raise ValueError(
                "subsample and column_share must lie above 0 and up to 1, and max_bins be at least 4"
            )
        if (
            min(self.learning_rate, self.positive_weight, self.l2_penalty) <= 0
            or self.min_gain < 0
        ):
            raise ValueError(
                "learning_rate, positive_weight and l2_penalty must be positive, and min_gain 0 or more"
            )


class Node(NamedTuple):
    """A tree node. A split sends rows with a lower cell of the same feature left. For leaves, ``cell`` is None."""

    weight: float
    cell: int | None = None
    absent_left: bool = False


# The children of node n are 2n+1 and 2n+2. Parents come before their children.
Tree = dict[int, Node]


def _subsample_mask(
    ids: np.ndarray, fraction: float, seed: int, tree_no: int
) -> np.ndarray:
    """Return a hash-based mask that samples ``fraction`` of the ids. It varies by tree but not by task."""
    hashes = ids.astype(np.uint64)
    for factor in np.random.SeedSequence([seed % 2**64, tree_no]).generate_state(
        3, np.uint64
    ) | np.uint64(1):
        hashes = (hashes ^ (hashes >> np.uint64(32)) ^ factor) * factor
    return hashes <= fraction * 2.0**64


def _at(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Return ``values[indices]`` for indices known to be in range. Skipping the bounds check halves the runtime."""
    return values.take(indices, mode="clip")


class _Histogram(NamedTuple):
    """A node's observed cells in ascending order, with three rows of ``sums``: gradients, hessians and counts."""

    cells: np.ndarray
    sums: np.ndarray

    def only(self, mask: np.ndarray) -> "_Histogram":
        indices = np.flatnonzero(mask)
        return _Histogram(self.cells.take(indices), self.sums.take(indices, axis=1))

    def minus(self, child: "_Histogram") -> "_Histogram":
        sums = self.sums.copy()
        sums[:, np.searchsorted(self.cells, child.cells)] -= child.sums
        return _Histogram(self.cells, sums).only(sums[2] > 0)


def _merge_histograms(*histograms: tuple) -> tuple:
    """Merge histograms by summing per cell, and return ``(cells, sums)``."""
    cells, sums = (np.concatenate(parts, axis=-1) for parts in zip(*histograms))
    order = np.argsort(cells, kind="stable")
    starts = np.flatnonzero(np.diff(cells.take(order), prepend=_ALL_ROWS - 1))
    return cells[order[starts]], np.add.reduceat(
        sums.take(order, axis=1), starts, axis=1
    )


def _merge_histograms_by_node(parts: Iterable[dict[int, tuple]]) -> dict[int, tuple]:
    by_node = defaultdict(list)
    for part in parts:
        for node, histogram in part.items():
            by_node[node].append(histogram)
    return {
        node: _merge_histograms(*histograms) for node, histograms in by_node.items()
    }


class _Split(NamedTuple):
    """A candidate split with its left-child sums and node totals. Better splits sort first."""

    loss_change: float
    cell: int
    absent_left: bool
    left: list[float]
    whole: list[float]


def _find_best_split(
    histogram: _Histogram, parameters: BoostingParameters, seed: int, tree_no: int
) -> _Split:
    """Return the highest-gain split in a histogram, which must hold all observed cells of each feature it covers.

    Ties are broken by the lowest cell, then by sending missing values right.
    """
    features = histogram.cells // parameters.max_bins
    totals = histogram.sums[:, :1]
    prefix = np.hstack([np.zeros((3, 1)), np.cumsum(histogram.sums, axis=1)])
    edges = np.flatnonzero(
        np.concatenate([[True], features[1:] != features[:-1], [True]])
    )
    start_sums, end_sums = (
        np.repeat(prefix[:, bound], np.diff(edges), axis=1)
        for bound in (edges[:-1], edges[1:])
    )
    left = np.stack(
        [prefix[:, :-1] - start_sums, totals - (end_sums - prefix[:, :-1])], axis=1
    )
    right = totals[:, None] - left

    def leaf_gain(sums: np.ndarray) -> np.ndarray:
        return sums[0] ** 2 / (sums[1] + parameters.l2_penalty) / 2

    gains = leaf_gain(left) + leaf_gain(right) - leaf_gain(totals)
    gains[np.minimum(left[2], right[2]) < parameters.min_leaf_rows] = 0
    if parameters.column_share < 1:
        gains[
            :, ~_subsample_mask(features, parameters.column_share, seed + 1, tree_no)
        ] = 0
    best_idx = gains.max(axis=0).argmax()
    missing_side = gains[:, best_idx].argmax()
    sums = left[:, missing_side, best_idx].tolist(), totals[:, 0].tolist()
    return _Split(
        -float(gains[missing_side, best_idx]),
        int(histogram.cells[best_idx]),
        bool(missing_side),
        *sums,
    )


class _Block:
    """An in-memory block of training rows with mixed dense and sparse storage.

    Features present in at least a quarter of the rows are stored as dense ``columns`` of 1-based bins, with 0 for
    missing values. The remaining ``cells`` are indexed both by cell (CSC) and by row (CSR). ``owners`` holds each
    cell's row indices, with offsets in ``starts``. ``places`` holds each row's indices into ``cells``, with offsets in
    ``row_starts``, so that aggregating a node reads only that node's rows.
    """

    def __init__(self, rows: pa.Table, parameters: BoostingParameters, seed: int):
        self.parameters, self.seed = parameters, seed
        self.ids = rows["sample_id"].to_numpy() if parameters.subsample < 1 else None
        self.labels = rows["label"].to_numpy().astype(np.int8)
        self.margins = np.zeros(len(rows))
        cell_lists = rows["cells"].combine_chunks()
        row_nos = np.arange(len(rows), dtype=np.min_scalar_type(len(rows)))
        cells = cell_lists.flatten().to_numpy()
        row_indices = np.repeat(row_nos, cell_lists.value_lengths().to_numpy())
        self._store_by_cell(cells, row_indices)
        features, inverse = np.unique(
            self.cells // parameters.max_bins, return_inverse=True
        )
        dense_features = features[
            4 * np.bincount(inverse, np.diff(self.starts)) >= len(rows)
        ]
        self.columns = {
            feature: self._column(feature) for feature in dense_features.tolist()
        }

        is_sparse = ~np.isin(cells // parameters.max_bins, dense_features)
        self._store_by_cell(cells[is_sparse], row_indices[is_sparse])
        self.places = self.cells.searchsorted(cells[is_sparse]).astype(
            np.min_scalar_type(len(self.cells))
        )
        row_starts = np.append(
            0, np.cumsum(np.bincount(row_indices[is_sparse], minlength=len(rows)))
        )
        self.row_starts = row_starts.astype(np.min_scalar_type(len(self.places)))

    def _store_by_cell(self, cells: np.ndarray, row_indices: np.ndarray) -> None:
        order = np.argsort(cells, kind="stable")
        starts = np.flatnonzero(np.diff(cells[order], prepend=_ALL_ROWS))
        self.cells, self.starts, self.owners = (
            cells[order[starts]],
            np.append(starts, len(cells)),
            row_indices[order],
        )
        self.runs = [
            *np.flatnonzero(np.diff(starts // _ENTRIES_PER_RUN, prepend=-1)).tolist(),
            len(starts),
        ]

    def fields(self) -> dict:
        return {
            name: value for name, value in vars(self).items() if name != "parameters"
        }

    @classmethod
    def from_fields(cls, fields: dict, parameters: BoostingParameters) -> "_Block":
        block = cls.__new__(cls)
        vars(block).update(fields, parameters=parameters)
        return block

    def _column(self, feature: int) -> np.ndarray:
        max_bins = self.parameters.max_bins
        first, end = self.cells.searchsorted(
            [feature * max_bins, (feature + 1) * max_bins]
        )
        column = np.zeros(len(self.labels), np.min_scalar_type(max_bins))
        starts = self.starts[first : end + 1]
        column[self.owners[starts[0] : starts[-1]]] = np.repeat(
            self.cells[first:end] % max_bins + 1, np.diff(starts)
        )
        return column

    def _look_up(self, tree: Tree, value: Callable[[int], float]) -> np.ndarray:
        """Route each row through the tree and return ``value(node_no)`` for the leaf it reaches."""
        indices = {node_no: idx for idx, node_no in enumerate(sorted(tree))}
        leaves = np.zeros(len(self.labels), np.min_scalar_type(len(tree)))
        for node_no, (_, cell, absent_left) in tree.items():
            if cell is not None:
                feature, bin_no = divmod(cell, self.parameters.max_bins)
                column = (
                    self.columns[feature]
                    if feature in self.columns
                    else self._column(feature)
                )
                go_right = (
                    column > bin_no
                    if absent_left
                    else (column > bin_no) | (column == 0)
                )
                # View the boolean masks as uint8, since casting them would take longer than the arithmetic.
                steps = np.add(
                    go_right.view(np.uint8),
                    indices[2 * node_no + 1] - indices[node_no],
                    dtype=leaves.dtype,
                )
                leaves += steps * (leaves == indices[node_no]).view(np.uint8)
        return _at(np.array([value(node_no) for node_no in indices]), leaves)

    def add_tree(self, tree: Tree) -> None:
        weights = {node_no: weight for node_no, (weight, _, _) in tree.items()}
        self.margins = self.margins + self._look_up(tree, weights.get)

    def _derivatives(self, rows: np.ndarray | slice) -> np.ndarray:
        """Return gradients and hessians as the real and imaginary parts of one array, so one pass handles both."""
        labels = self.labels[rows]
        scores = (1 + np.tanh(self.margins[rows] * 0.5)) * 0.5
        weights = _at(
            _RESOLUTION * np.array([1, self.parameters.positive_weight]), labels
        )
        grad_hess = np.empty(len(labels), complex)
        grad_hess.real = np.rint(weights * (scores - labels)) * (1 / _RESOLUTION)
        grad_hess.imag = np.rint(weights * scores * (1 - scores)) * (1 / _RESOLUTION)
        return grad_hess

    def _rare_sums_of_all(
        self, grad_hess: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Aggregate the sparse features of all rows into slot 0.

        Yields ``(cells, slots, sums, counts)`` in cache-sized chunks that never split a cell.
        """
        for first, end in zip(self.runs, self.runs[1:]):
            bounds = self.starts[first : end + 1]
            sums = np.add.reduceat(
                _at(grad_hess, self.owners[bounds[0] : bounds[-1]]),
                bounds[:-1] - bounds[0],
            )
            yield self.cells[first:end], np.zeros(end - first, np.intp), sums, np.diff(
                bounds
            )

    def _rare_sums(
        self,
        rows: np.ndarray,
        slots: np.ndarray,
        grad_hess: np.ndarray,
        slot_count: int,
    ) -> tuple:
        """Aggregate the sparse features of ``rows`` by slot and cell, and return ``(cells, slots, sums, counts)``.

        ``slots`` and ``grad_hess`` are aligned with ``rows``.
        """
        starts, ends = (
            _at(self.row_starts, bound).astype(np.intp) for bound in (rows, rows + 1)
        )
        row_idx = np.repeat(np.arange(len(rows)), ends - starts)
        width = len(self.cells)
        cell_idx = _at(
            self.places,
            np.arange(len(row_idx)) + _at(ends - np.cumsum(ends - starts), row_idx),
        )
        keys, sums, counts = _aggregate_by_key(
            _at(slots * width, row_idx) + cell_idx,
            _at(grad_hess, row_idx),
            slot_count * width,
        )
        return self.cells[keys % width], keys // width, sums, counts

    def histograms(
        self, tree: Tree, tree_no: int, nodes: Sequence[int]
    ) -> dict[int, _Histogram]:
        """Build a histogram for each leaf in ``nodes`` that has at least one row sampled for this tree."""
        if len(tree) == 1 and self.ids is None:
            rows = None
            slots = np.zeros(len(self.labels), np.intp)
            grad_hess = self._derivatives(slice(None))
            parts = list(self._rare_sums_of_all(grad_hess))
        else:
            slot_by_node = {node: slot for slot, node in enumerate(nodes)}
            slots = self._look_up(tree, lambda node_no: slot_by_node.get(node_no, -1))
            rows = np.flatnonzero(slots >= 0)
            if self.ids is not None:
                rows = rows[
                    _subsample_mask(
                        self.ids[rows], self.parameters.subsample, self.seed, tree_no
                    )
                ]
            slots = _at(slots, rows)
            grad_hess = self._derivatives(rows)
            parts = [self._rare_sums(rows, slots, grad_hess, len(nodes))]

        active, sums, counts = _aggregate_by_key(slots, grad_hess, len(nodes))
        parts.append((np.full(len(active), _ALL_ROWS), active, sums, counts))
        width = self.parameters.max_bins + 1
        slot_starts = slots * width
        for feature, column in self.columns.items():
            keys = (
                column.astype(np.intp)
                if rows is None
                else slot_starts + _at(column, rows)
            )
            keys, sums, counts = _aggregate_by_key(keys, grad_hess, len(nodes) * width)
            cells, present = (
                feature * self.parameters.max_bins + keys % width - 1,
                np.flatnonzero(keys % width),
            )
            parts.append(
                (cells[present], keys[present] // width, sums[present], counts[present])
            )

        cells, slots, sums, counts = map(np.concatenate, zip(*parts))
        order = np.lexsort((cells, slots))
        sums, by_slot = np.array([sums.real, sums.imag, counts]), np.split(
            order, slots[order].searchsorted(active)
        )
        return {
            nodes[slot]: _Histogram(cells[idx], sums.take(idx, axis=1))
            for slot, idx in zip(active, by_slot[1:])
        }


def _aggregate_by_key(
    keys: np.ndarray, values: np.ndarray, size: int
) -> tuple[np.ndarray, ...]:
    """Return the distinct ``keys`` with the sum and count of their ``values``. Keys must be less than ``size``."""
    group_keys, inverse = (
        (np.arange(size), keys)
        if size <= 16 * len(keys)
        else np.unique(keys, return_inverse=True)
    )
    sums = np.zeros(len(group_keys), values.dtype)
    counts = np.bincount(inverse, minlength=len(group_keys))
    np.add.at(sums, inverse, values)
    non_empty = np.flatnonzero(counts > 0)
    return group_keys[non_empty], sums[non_empty], counts[non_empty]


def _coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Concatenate consecutive batches into tables, up to the per-block row and entry limits."""
    buffer, row_count, entry_count = [], 0, 0
    for batch in batches:
        batch_entries = len(batch["cells"].flatten())
        if buffer and (
            row_count + len(batch) > _ROWS_PER_BLOCK
            or entry_count + batch_entries > _ENTRIES_PER_BLOCK
        ):
            yield pa.Table.from_batches(buffer)
            buffer, row_count, entry_count = [], 0, 0
        buffer.append(batch)
        row_count = row_count + len(batch)
        entry_count = entry_count + batch_entries
    if buffer:
        yield pa.Table.from_batches(buffer)


def _serialize_tree(tree: Tree) -> dict[int, tuple]:
    return {node_no: tuple(node) for node_no, node in tree.items()}


class _DistributedBlocks:
    """Training blocks cached on the executors. Using an RDD avoids query planning for each of hundreds of levels.

    Tasks apply the ``recent`` trees to the cached margins. Every few trees the updated blocks replace the cache. They
    are also periodically checkpointed to the shared folder, so losing an executor only requires reapplying the trees
    added since the last checkpoint.

    Task inputs and outputs are plain dicts and tuples, because pickling an instance of one of this library's classes
    would include its code. The block code is serialized once and reused for all levels, which is also why the task
    functions' type annotations are quoted.
    """

    def __init__(
        self, rows: DataFrame, entries: int, parameters: BoostingParameters, seed: int
    ):
        def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for table in _coalesce_batches(batches):
                yield pa.record_batch(
                    {"block": [pickle.dumps(_Block(table, parameters, seed).fields())]}
                )

        def count_cells(blocks: Iterator[_Block]) -> list[int]:
            return [
                len(
                    np.unique(
                        np.concatenate(
                            [[_ALL_ROWS], *(block.cells for block in blocks)]
                        )
                    )
                )
            ]

        spark = rows.sparkSession
        self.parameters = parameters
        self.seed = seed
        parallelism = spark.sparkContext.defaultParallelism
        num_partitions = parallelism * max(
            1, math.ceil(entries / (parallelism * _ENTRIES_PER_TASK))
        )
        blocks_df = rows.repartition(num_partitions, "sample_id").mapInArrow(
            build_blocks, "block binary"
        )
        self.cached: list[RDD] = []
        self.recent: list[Tree] = []
        self.tree_count = 0
        self.code = cloudpickle.dumps(
            partial(_Block.from_fields, parameters=parameters)
        )
        get_shared_folder(spark)
        self._cache(
            blocks_df.rdd.map(lambda row: pickle.loads(row.block)), durable=True
        )
        cell_count = self._blocks().mapPartitions(count_cells).sum()
        self.most_fetched_nodes = get_broadcast_limit(spark) // (
            _BYTES_PER_CELL * max(cell_count, 1)
        )

    def _cache(self, blocks: RDD, durable: bool) -> None:
        self.cached.append(blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER))
        self.recent = []
        if durable:
            blocks.checkpoint()

    def _release(self, keep: int) -> None:
        while len(self.cached) > keep:
            self.cached.pop(0).unpersist()

    def close(self) -> None:
        self._release(keep=0)

    def _blocks(self) -> RDD:
        pickled_factory = self.code
        recent_trees = [_serialize_tree(tree) for tree in self.recent]

        def apply_recent_trees(block_fields: Iterator[dict]) -> "Iterator[_Block]":
            # Workers run GC after each task, and scanning their imported modules takes as long as a tree level.
            if len(gc.get_objects()) > _MOST_WALKED_OBJECTS:
                gc.freeze()
            for block in map(pickle.loads(pickled_factory), block_fields):
                for tree in recent_trees:
                    block.add_tree(tree)
                yield block

        return self.cached[-1].mapPartitions(apply_recent_trees)

    def add_tree(self, tree: Tree) -> None:
        self.recent.append(tree)
        self.tree_count += 1
        durable = self.tree_count % _TREES_PER_CHECKPOINT == 0
        if durable or len(self.recent) == _TREES_PER_CACHE:
            self._cache(self._blocks().map(_Block.fields), durable)

    def histograms(
        self, tree: Tree, tree_no: int, nodes: Sequence[int]
    ) -> dict[int, _Histogram]:
        """Collect the histograms of up to ``most_fetched_nodes`` nodes in one job, without a shuffle."""
        tree = _serialize_tree(tree)

        def aggregate_partition(blocks: "Iterator[_Block]") -> list[dict[int, tuple]]:
            return [
                _merge_histograms_by_node(
                    block.histograms(tree, tree_no, nodes) for block in blocks
                )
            ]

        partition_histograms = (
            self._blocks().mapPartitions(aggregate_partition).collect()
        )
        self._release(keep=1)
        return {
            node: _Histogram(*merged)
            for node, merged in _merge_histograms_by_node(partition_histograms).items()
        }

    def best_splits(
        self, tree: Tree, tree_no: int, nodes: Sequence[int]
    ) -> dict[int, _Split]:
        """Find each node's best split on the executors, for any number of nodes.

        Histograms are partitioned by feature, and the node totals are replicated to every partition.
        """
        parameters = self.parameters
        seed = self.seed
        num_buckets = self.cached[-1].getNumPartitions()

        def partition_histograms(block: _Block) -> Iterator[tuple]:
            for node, histogram in block.histograms(tree, tree_no, nodes).items():
                buckets = histogram.cells // parameters.max_bins % num_buckets
                is_total = histogram.cells == _ALL_ROWS
                for bucket in range(num_buckets):
                    yield (node, bucket), tuple(
                        histogram.only((buckets == bucket) | is_total)
                    )

        def find_bucket_split(item: tuple) -> tuple:
            (node, _), merged = item
            return node, tuple(
                _find_best_split(_Histogram(*merged), parameters, seed, tree_no)
            )

        sums = (
            self._blocks()
            .flatMap(partition_histograms)
            .reduceByKey(_merge_histograms, num_buckets, lambda k: k[1])
        )
        best_by_node = sums.map(find_bucket_split).reduceByKeyLocally(min)
        self._release(keep=1)
        return {node: _Split(*split) for node, split in best_by_node.items()}


def grow_trees(
    rows: DataFrame, parameters: BoostingParameters, seed: int
) -> Iterator[Tree]:
    """Yield boosted trees indefinitely, trained on a materialized DataFrame of ``sample_id, label, cells``.

    The first tree includes the prior log-odds of the weighted labels and is not scaled by the learning rate. Closing
    the generator unpersists the blocks cached on the executors.
    """
    count_exprs = (
        F.count_if(F.col("label") == 1),
        F.count("*"),
        F.zeroifnull(F.sum(F.size("cells"))),
    )
    positive_count, row_count, entry_count = rows.agg(*count_exprs).first()
    prior = float(
        np.log(
            (parameters.positive_weight * positive_count + 0.5)
            / (row_count - positive_count + 0.5)
        )
    )
    with ExitStack() as stack:
        if 8 * entry_count + 32 * row_count <= get_broadcast_limit(rows.sparkSession):
            data = _Block(rows.toArrow(), parameters, seed)
        else:
            data = stack.enter_context(
                closing(
                    _DistributedBlocks(rows, entry_count + row_count, parameters, seed)
                )
            )
        data.add_tree({0: Node(prior)})

        for tree_no in range(2**31):
            tree = _grow_tree(data, tree_no, parameters, seed)
            data.add_tree(tree)
            yield (
                tree
                if tree_no
                else {
                    n: node._replace(weight=prior + node.weight)
                    for n, node in tree.items()
                }
            )


def _grow_tree(
    data: _Block | _DistributedBlocks,
    tree_no: int,
    parameters: BoostingParameters,
    seed: int,
) -> Tree:
    def make_leaf(sums: Sequence[float]) -> Node:
        step = np.clip(
            -sums[0] / (sums[1] + parameters.l2_penalty), -_LARGEST_STEP, _LARGEST_STEP
        )
        return Node(float(step) * (parameters.learning_rate if tree_no else 1))

    # Histogram subtraction: each histogram is either built from rows or derived as parent minus smaller sibling.
    tree, to_build, to_derive, histograms = {0: make_leaf(np.zeros(3))}, [0], {}, {}
    use_shuffle = False
    for _ in range(parameters.max_depth):
        use_shuffle |= (
            isinstance(data, _DistributedBlocks)
            and len(to_build) > data.most_fetched_nodes
        )
        if use_shuffle:
            splits = data.best_splits(tree, tree_no, [*to_build, *to_derive])
        else:
            parents, histograms = histograms, data.histograms(tree, tree_no, to_build)
            histograms |= {
                n: parents[(n - 1) // 2].minus(histograms[sibling])
                for n, sibling in to_derive.items()
            }
            splits = {
                n: _find_best_split(histogram, parameters, seed, tree_no)
                for n, histogram in histograms.items()
            }

        to_build, to_derive = [], {}
        for node_no, split in sorted(splits.items()):
            tree[node_no] = make_leaf(split.whole)
            if -split.loss_change > parameters.min_gain:
                tree[node_no] = Node(
                    tree[node_no].weight, split.cell, split.absent_left
                )
                children = {
                    2 * node_no + 1: split.left,
                    2 * node_no + 2: np.subtract(split.whole, split.left),
                }
                tree |= {child: make_leaf(sums) for child, sums in children.items()}
                smaller, larger = sorted(children, key=lambda child: children[child][2])
                to_build.append(smaller)
                to_derive[larger] = smaller
        if not to_build:
            break
    return tree
