"""Pack tokenized documents into training sequences with little padding and no unnecessary splits.

A document is split only if it exceeds the sequence length. Pieces are placed one at a time by the Sum-of-Squares rule
(Csirik et al., "On the Sum-of-Squares Algorithm for Bin Packing", 2006): with ``N[h]`` the number of open sequences
that hold ``h`` tokens, each placement minimises the sum of ``N[h] ** 2``. This keeps gaps of every size available, so
most pieces fill one exactly.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidegauge.cluster import write_staging_table
from tidegauge.llm.arrays import list_offsets, list_parent_indices, positions_in_list
from tidegauge.llm.batches import binary_column, map_texts, temp_column_name
from tidegauge.llm.tokens import ID_TYPE, TOKEN_SLICE_BYTES, Vocabulary, encode_batches

_UNAVAILABLE = 1 << 30


class SumOfSquaresPacker:
    """Online bin packer for one stream of pieces. Tracks open sequences by fill level."""

    def __init__(self, capacity: int):
        self.capacity, self.opened = capacity, 0
        self._at_level: list[list[int]] = [[] for _ in range(capacity)]
        # Change in the sum of squares when a sequence leaves or reaches a level. Empty and full sequences are excluded.
        self._leaving = np.full(capacity + 1, _UNAVAILABLE, np.int32)
        self._reaching = np.ones(capacity + 1, np.int32)
        self._leaving[0] = self._reaching[capacity] = 0

    def place(self, length: int) -> tuple[int, int]:
        """Place a piece and return its sequence index and offset. Ties go to the highest fill level."""
        if not 0 < length <= self.capacity:
            raise ValueError(
                f"a piece of {length} tokens does not suit sequences of {self.capacity}"
            )
        max_level = self.capacity - length
        level = max_level - int(
            (self._leaving[: max_level + 1] + self._reaching[length:])[::-1].argmin()
        )
        if level:
            sequence = self._at_level[level].pop()
            self._recount(level)
        else:
            sequence, self.opened = self.opened, self.opened + 1
        if level < max_level:
            self._at_level[level + length].append(sequence)
            self._recount(level + length)
        return sequence, level

    def _recount(self, level: int) -> None:
        count = len(self._at_level[level])
        self._leaving[level] = 1 - 2 * count if count else _UNAVAILABLE
        self._reaching[level] = 1 + 2 * count


def chunk_documents(
    docs: DataFrame, vocabulary: Vocabulary, capacity: int = 1024
) -> DataFrame:
    """Tokenize each full text, append the end token, and split the ids every ``capacity`` tokens.

    Returns one row per piece: ``doc_id``, ``start`` (token offset in the document), ``length``, ``doc_tokens`` and
    ``ids`` (little-endian 32-bit integers). A null or empty text yields one piece containing the end token. Duplicate
    rows are chunked independently, document ids may be null, and other columns are ignored.
    """
    if capacity < 1:
        raise ValueError("capacity must be 1 or more")

    def split_into_pieces(batches: Iterator[pa.RecordBatch]):
        for batch, ids, bounds in encode_batches(batches, vocabulary):
            doc_tokens = np.diff(bounds)
            piece_counts = -(-doc_tokens // capacity)
            doc_idx = list_parent_indices(piece_counts)
            starts = positions_in_list(piece_counts) * capacity
            lengths = np.minimum(doc_tokens[doc_idx] - starts, capacity)
            yield batch["doc_id"].take(doc_idx), starts, lengths, doc_tokens[
                doc_idx
            ], binary_column(ids, list_offsets(lengths))

    schema = "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary"
    return map_texts(
        docs.select("doc_id", "text"), split_into_pieces, schema, TOKEN_SLICE_BYTES
    )


def pack_pieces(
    pieces: DataFrame, capacity: int = 1024, shard_pieces: int = 25_000
) -> DataFrame:
    """Add or replace ``sequence_id`` and ``offset`` for pieces with a ``doc_id``, ``start`` and ``length``.

    Pieces are hash-partitioned into shards of about ``shard_pieces`` rows. Each shard is packed as one stream, longest
    piece first, so short pieces can fill the remaining gaps. The result is independent of input partitioning, except
    that pieces equal in those three columns may be swapped. Offsets within a sequence are contiguous from 0; sequence
    ids are unique but not necessarily consecutive. Other columns are carried through the shuffle, so drop any that
    are not needed. Empty input produces empty output.
    """
    pieces = write_staging_table(pieces.drop("sequence_id", "offset"), "pieces")
    n_shards = max(-(-pieces.count() // shard_pieces), 1)
    piece_hash = F.xxhash64("doc_id", "start", "length")
    shard_col = temp_column_name("shard")

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_shard = packer = None
        for batch in batches:
            placements = np.empty((len(batch), 2), np.int64)
            shard_ids = batch[shard_col].to_numpy()
            for row, (shard_id, length) in enumerate(
                zip(shard_ids.tolist(), batch["length"].to_numpy().tolist())
            ):
                if shard_id != current_shard:
                    current_shard = shard_id
                    packer = SumOfSquaresPacker(capacity)
                placements[row] = packer.place(length)
            sequence_ids = pa.array(placements[:, 0] * n_shards + shard_ids)
            offsets = pa.array(placements[:, 1])
            yield batch.drop_columns(shard_col).append_column(
                "sequence_id", sequence_ids
            ).append_column("offset", offsets)

    sharded = pieces.withColumn(
        shard_col, F.pmod(piece_hash, F.lit(n_shards))
    ).repartition(n_shards, shard_col)
    schema = pieces.withColumns(
        {"sequence_id": F.lit(0).cast("long"), "offset": F.lit(0).cast("long")}
    ).schema
    sorted_pieces = sharded.sortWithinPartitions(
        shard_col, F.desc("length"), piece_hash, "doc_id", "start"
    )
    return sorted_pieces.mapInArrow(pack_partition, schema.toNullable())


def assemble_sequences(
    packed_pieces: DataFrame, capacity: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence: ``sequence_id``, ``n_tokens``, ``ids`` and ``piece_offsets`` (for attention masks).

    ``ids`` holds little-endian 32-bit integers. It is padded to ``capacity``, unless ``n_tokens`` is a power of two.
    """
    pieces = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    grouped = packed_pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), pieces.alias("pieces")
    )
    concatenated = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    n_bytes = (
        F.when(F.bit_count("n_tokens") == 1, F.col("n_tokens")).otherwise(capacity)
        * ID_TYPE.itemsize
    )
    padded = F.rpad(
        concatenated, n_bytes.cast("int"), F.lit(np.array([pad_id], ID_TYPE).tobytes())
    )
    return grouped.select(
        "sequence_id",
        "n_tokens",
        padded.alias("ids"),
        F.col("pieces.offset").alias("piece_offsets"),
    )
