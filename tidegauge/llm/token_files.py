"""Read and write token ids as entropy-coded files whose blocks can be verified and decoded in parallel.

An output folder contains:

- ``frequencies.bin``: the corpus-wide frequency table, with one 32-bit integer per token id
- ``part-NNNNNN.rans``: blocks of whole documents, in ascending ``doc_id`` order within and across files
- ``checkpoints``: a Parquet index of each block's file, byte range, token offset and ``doc_id`` range, written last

A block consists of a header, document entries, the coder's lane states, the encoded words, and a CRC-32 of all of
these. The header also stores CRC-32s of the decoded ids and of the frequency table. All numbers are little-endian.
"""

import struct
import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidegauge.cluster import write_staging_table, get_shuffle_parallelism
from tidegauge.llm.arrays import list_offsets
from tidegauge.llm.batches import (
    binary_column,
    flatten_binary_column,
    map_batches,
    map_texts,
    slice_batches,
)
from tidegauge.llm.binary_files import (
    qualify_path,
    create_folder,
    open_random_access,
    publish,
    read_range,
)
from tidegauge.llm.rans import STATE_TYPE, WORD_TYPE, RansCoder, quantize
from tidegauge.llm.tokens import ID_TYPE, TOKEN_SLICE_BYTES, Vocabulary, encode_batches
from tidegauge.operators.running import with_running_sums

_MAGIC = b"TGR1"
# Magic bytes; document, lane and word counts; checksums of the frequency table and of the token ids.
_HEADER_FORMAT = "<4sIIIII"
_ENTRY_DTYPE = np.dtype([("doc_id", "<i8"), ("id_is_null", "?"), ("n_tokens", "<u4")])
_BLOCK_INDEX_SCHEMA = "part int, byte_offset bigint, byte_length bigint, n_tokens bigint, first_doc_id bigint, last_doc_id bigint"
_TOKENS_PER_TASK = 1 << 25


class _BlockFormat:
    def __init__(self, table: bytes):
        self._coder = RansCoder(np.frombuffer(table, "<u4"))
        self._table_checksum = zlib.crc32(table)

    def pack(self, doc_ids: pa.Array, ids: np.ndarray, offsets: np.ndarray) -> bytes:
        entries = np.zeros(len(doc_ids), _ENTRY_DTYPE)
        entries["doc_id"], entries["n_tokens"] = doc_ids.fill_null(0), np.diff(offsets)
        entries["id_is_null"] = doc_ids.is_null().to_numpy(zero_copy_only=False)
        states, words = self._coder.encode(ids)
        checksums = self._table_checksum, zlib.crc32(ids.astype(ID_TYPE))
        header = struct.pack(
            _HEADER_FORMAT, _MAGIC, len(entries), len(states), len(words), *checksums
        )
        body = b"".join([header, entries.tobytes(), states.tobytes(), words.tobytes()])
        return body + struct.pack("<I", zlib.crc32(body))

    def unpack(self, block: bytes) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        body, checksum = block[:-4], block[-4:]
        if not body.startswith(_MAGIC) or checksum != struct.pack(
            "<I", zlib.crc32(body)
        ):
            raise ValueError("the block fails its checksum")
        _, n_docs, n_lanes, n_words, table_checksum, ids_checksum = struct.unpack_from(
            _HEADER_FORMAT, body
        )
        if table_checksum != self._table_checksum:
            raise ValueError("the block was coded with another frequency table")
        payload = memoryview(body)[struct.calcsize(_HEADER_FORMAT) :]
        entries = np.frombuffer(payload, _ENTRY_DTYPE, n_docs)
        states = np.frombuffer(payload, STATE_TYPE, n_lanes, entries.nbytes)
        words = np.frombuffer(
            payload, WORD_TYPE, n_words, entries.nbytes + states.nbytes
        ).copy()
        offsets = list_offsets(entries["n_tokens"])
        ids = self._coder.decode(states, words, int(offsets[-1])).astype(ID_TYPE)
        if zlib.crc32(ids) != ids_checksum:
            raise ValueError("the decoded ids fail their checksum")
        return (
            pa.array(entries["doc_id"].copy(), mask=entries["id_is_null"].copy()),
            ids,
            offsets,
        )


def _part_path(folder: str, part: int) -> str:
    return f"{folder}/part-{part:06d}.rans"


def _tokenize(docs: DataFrame, vocabulary: Vocabulary, id_dtype: np.dtype) -> DataFrame:
    def tokenize_partition(batches: Iterator[pa.RecordBatch]):
        for batch, ids, offsets in encode_batches(batches, vocabulary):
            yield batch["doc_id"], binary_column(ids.astype(id_dtype), offsets)

    tokenized = map_texts(
        docs.select("doc_id", "text"),
        tokenize_partition,
        "doc_id bigint, ids binary",
        TOKEN_SLICE_BYTES,
    )
    # Tiebreakers give a total ordering, so that even a large group of duplicate rows can be split across files.
    tiebreakers = {
        "content": F.xxhash64("ids"),
        "row_no": F.monotonically_increasing_id(),
    }
    return write_staging_table(tokenized.withColumns(tiebreakers), "token-ids")


def _count_token_ids(
    tokenized: DataFrame, vocab_size: int, id_dtype: np.dtype
) -> np.ndarray:
    def count_partition(batches: Iterator[pa.RecordBatch]):
        counts = np.zeros(vocab_size, np.int64)
        for batch in slice_batches(batches, TOKEN_SLICE_BYTES, "ids"):
            counts += np.bincount(
                flatten_binary_column(batch["ids"], id_dtype)[0], minlength=vocab_size
            )
        yield np.flatnonzero(counts), counts[counts > 0]

    partial_counts = map_batches(
        tokenized.select("ids"), count_partition, "id bigint, uses bigint"
    )
    totals = partial_counts.groupBy("id").agg(F.sum("uses").alias("uses")).toArrow()
    counts = np.zeros(vocab_size, np.int64)
    counts[totals["id"].to_numpy()] = totals["uses"].to_numpy()
    return counts


def _blocks(batches: Iterator[pa.RecordBatch], block_bytes: int) -> Iterator[pa.Table]:
    """Group whole documents into blocks across batch boundaries, flushing once the token ids reach ``block_bytes``."""
    pending, pending_bytes = [], 0
    for batch in batches:
        offsets = flatten_binary_column(batch["ids"], np.uint8)[1]
        start = 0
        while start < len(batch):
            end = min(
                int(
                    np.searchsorted(
                        offsets, offsets[start] + block_bytes - pending_bytes
                    )
                ),
                len(batch),
            )
            pending.append(batch.slice(start, end - start))
            pending_bytes = pending_bytes + offsets[end] - offsets[start]
            start = end
            if pending_bytes >= block_bytes:
                yield pa.Table.from_batches(pending)
                pending, pending_bytes = [], 0
    if pending:
        yield pa.Table.from_batches(pending)


def write_token_files(
    docs: DataFrame, vocabulary: Vocabulary, folder: str, block_tokens: int = 1 << 20
) -> None:
    """Tokenize each full text, append the end token, and write the ids to ``folder``, which must not exist yet.

    A null or empty text is stored as just the end token, and a text longer than ``block_tokens`` produces a larger
    block. Null ``doc_id`` values sort first. Rows with duplicate ``doc_id`` values are all stored, ordered by content
    hash. Other columns are ignored, and empty input produces a folder with no blocks. Task retries are idempotent.
    """
    if block_tokens < 1:
        raise ValueError("block_tokens must be 1 or more")
    spark = docs.sparkSession
    id_dtype = np.min_scalar_type(vocabulary.size - 1)
    folder = create_folder(spark, folder)
    tokenized = _tokenize(docs, vocabulary, id_dtype)
    counts = _count_token_ids(tokenized, vocabulary.size, id_dtype)
    frequency_table = spark.sparkContext.broadcast(
        quantize(counts).astype("<u4").tobytes()
    )
    with publish(f"{folder}/frequencies.bin") as stream:
        stream.write(frequency_table.value)

    def write_partition(batches: Iterator[pa.RecordBatch]):
        blocks = _blocks(batches, block_tokens * id_dtype.itemsize)
        part = TaskContext.get().partitionId()
        index_rows = []
        if (first_block := next(blocks, None)) is None:
            return
        block_format = _BlockFormat(frequency_table.value)
        with publish(_part_path(folder, part)) as stream:
            for block in chain([first_block], blocks):
                doc_ids, (ids, offsets) = block[
                    "doc_id"
                ].combine_chunks(), flatten_binary_column(block["ids"], id_dtype)
                packed = block_format.pack(doc_ids, ids, offsets)
                index_rows.append(
                    (
                        part,
                        stream.tell(),
                        len(packed),
                        len(ids),
                        doc_ids[0].as_py(),
                        doc_ids[-1].as_py(),
                    )
                )
                stream.write(packed)
        yield list(zip(*index_rows))

    n_tokens = int(counts.sum())
    sort_keys = ["doc_id", "content", "row_no"]
    n_partitions = max(
        n_tokens // _TOKENS_PER_TASK,
        min(n_tokens // block_tokens, get_shuffle_parallelism(spark)),
        1,
    )
    sorted_docs = (
        tokenized.repartitionByRange(n_partitions, *sort_keys)
        .sortWithinPartitions(*sort_keys)
        .select("doc_id", "ids")
    )
    block_index = write_staging_table(
        map_batches(sorted_docs, write_partition, _BLOCK_INDEX_SCHEMA), "token-blocks"
    )
    running_totals = with_running_sums(
        block_index, [], ["part", "byte_offset"], ["n_tokens"], F.col("part")
    )
    start = (F.col("n_tokens_through") - F.col("n_tokens")).alias("start")
    running_totals.select(*block_index.columns, start).write.parquet(
        f"{folder}/checkpoints"
    )


def read_checkpoints(spark: SparkSession, folder: str) -> DataFrame:
    """Read the block index: one row per block, where ``start`` is the number of tokens in all preceding blocks."""
    return spark.read.schema(f"{_BLOCK_INDEX_SCHEMA}, start bigint").parquet(
        f"{folder}/checkpoints"
    )


def read_token_files(
    spark: SparkSession, folder: str, checkpoints: DataFrame | None = None
) -> DataFrame:
    """Read ``doc_id, start, n_tokens, ids`` for each stored document, with ``ids`` as little-endian 32-bit integers.

    ``start`` is the number of tokens in all preceding documents. To decode a subset of blocks, pass their rows from
    :func:`read_checkpoints`. A corrupt block fails the read with an error that includes its file and offset.
    """
    checkpoints = (
        read_checkpoints(spark, folder) if checkpoints is None else checkpoints
    )
    folder = qualify_path(spark, folder)
    with open_random_access(f"{folder}/frequencies.bin") as file:
        frequency_table = spark.sparkContext.broadcast(file.read())

    def decode_partition(batches: Iterator[pa.RecordBatch]):
        block_format = _BlockFormat(frequency_table.value)
        for block in chain.from_iterable(batch.to_pylist() for batch in batches):
            path = _part_path(folder, block["part"])
            byte_offset = block["byte_offset"]
            try:
                with open_random_access(path) as file:
                    doc_ids, ids, offsets = block_format.unpack(
                        read_range(file, byte_offset, block["byte_length"])
                    )
            except ValueError as error:
                raise ValueError(
                    f"{path}, block at byte {byte_offset}: {error}"
                ) from error
            yield doc_ids, block["start"] + offsets[:-1], np.diff(
                offsets
            ), binary_column(ids, offsets)

    n_blocks, n_tokens = checkpoints.agg(
        F.count("*"), F.zeroifnull(F.sum("n_tokens"))
    ).first()
    n_partitions = max(
        n_tokens // _TOKENS_PER_TASK, min(n_blocks, get_shuffle_parallelism(spark)), 1
    )
    schema = "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    return map_batches(checkpoints.repartition(n_partitions), decode_partition, schema)
