"""Removing lines that many documents share, such as footers and licence notices.

A once-seen and a twice-seen Bloom filter are built where the texts lie and merged segment by segment. Only lines in the
twice-seen filter are shuffled, as SHA-256 digests, to be counted exactly, so a false positive costs one shuffled row
and never a line. Texts are then rewritten by line number, with built-in functions.
"""

import hashlib
from collections.abc import Iterator
from typing import Literal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidegauge.cluster import write_staging_table
from tidegauge.functions.common import bind
from tidegauge.llm.arrays import list_parent_indices, positions_in_list, runs
from tidegauge.llm.batches import (
    binary_column,
    flatten_binary_column,
    map_texts,
    temp_column_name,
    text_or_empty,
)
from tidegauge.llm.bloom import RepeatFilter, may_repeat, build_sparse_filter
from tidegauge.llm.selective_join import selective_join
from tidegauge.llm.texts import WHITE_SPACE
from tidegauge.operators.lookup import get_broadcast_limit, join_lookup

_LINES_PER_WORD = 4
_SEGMENT_WORDS = 1 << 16
_LARGEST_FOLD, _ADDRESSABLE_WORDS = 256, 1 << 32
_HASHES_AT_ONCE = 1 << 19


def _line_keys(
    texts: pa.Array, min_length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The key, its hash, the text's number and the line's number, for each line whose key is long enough."""
    lines = pc.split_pattern(texts.fill_null(""), "\n")
    keys = pc.ascii_lower(pc.ascii_trim(lines.flatten(), WHITE_SPACE))
    counts = lines.value_lengths().to_numpy()
    long_enough = pc.utf8_length(keys).to_numpy() >= min_length
    keys = (
        keys.filter(long_enough).cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    )
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, keys), np.uint64, len(keys))
    return (
        keys,
        hashes,
        list_parent_indices(counts)[long_enough],
        positions_in_list(counts)[long_enough],
    )


def _line_count() -> Column:
    text = text_or_empty()
    return (
        F.octet_length(text) - F.octet_length(F.replace(text, F.lit("\n"))) + 1
    ).cast("long")


def _fold_factor(wanted: int, size: int) -> int:
    """A power of two that grows with the square of the overload, as chance collisions do."""
    needed = 1 << ((wanted**2 - 1) // size**2).bit_length()
    return max(min(needed, _LARGEST_FOLD, _ADDRESSABLE_WORDS >> size.bit_length()), 1)


def _build_filter_segments(hashes: np.ndarray, size: int) -> tuple:
    """One row per segment with only the words in use, so that a task's memory and output follow its own lines."""
    used, once, twice = build_sparse_filter(hashes, size)
    segments, words = np.divmod(used, _SEGMENT_WORDS)
    starts, _ = runs(segments)
    bounds = np.append(starts, len(used))
    return segments[starts], *(
        binary_column(part, bounds) for part in (words.astype(np.uint16), once, twice)
    )


def build_repeated_line_filter(docs: DataFrame, min_length: int) -> np.ndarray:
    """The twice-seen filter of all line keys: 16 bits a line, but never more than the broadcast limit.

    Where that limit binds, both filters are built up to 256 times as large, a segment at a time, and only the
    finished twice-seen one is folded to fit. It then fills with the keys that repeat rather than with all lines.
    A fuller filter only lets more lines through to the exact count.
    """
    wanted = max((docs.agg(F.sum(_line_count())).first()[0] or 0) // _LINES_PER_WORD, 1)
    size = max(min(wanted, get_broadcast_limit(docs.sparkSession) // 8), 1)
    fold = _fold_factor(wanted, size)

    def fill(batches: Iterator[pa.RecordBatch]):
        pending, count = [], 0
        for batch in batches:
            pending.append(_line_keys(batch["text"], min_length)[1])
            count += len(pending[-1])
            if count >= _HASHES_AT_ONCE:
                yield _build_filter_segments(np.concatenate(pending), size * fold)
                pending, count = [], 0
        if count:
            yield _build_filter_segments(np.concatenate(pending), size * fold)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merged = RepeatFilter(_SEGMENT_WORDS)
        for batch in batches:
            segment = batch["segment"][:1]
            (words, bounds), (once, _) = flatten_binary_column(
                batch["words"], np.uint16
            ), flatten_binary_column(batch["once"], np.uint64)
            twice, _ = flatten_binary_column(batch["twice"], np.uint64)
            for start, end in zip(bounds, bounds[1:]):
                merged.merge(words[start:end], once[start:end], twice[start:end])
        yield pa.record_batch(
            {"segment": segment, "twice": [merged.folded_twice(fold).tobytes()]}
        )

    by_task = map_texts(
        docs.select("text"),
        fill,
        "segment bigint, words binary, once binary, twice binary",
    )
    folded = np.zeros(
        (-(-size * fold // _SEGMENT_WORDS), _SEGMENT_WORDS // fold), np.uint64
    )
    for row in (
        by_task.groupBy("segment")
        .applyInArrow(merge, "segment bigint, twice binary")
        .collect()
    ):
        folded[row.segment] = np.frombuffer(row.twice, np.uint64)
    return folded.ravel()[:size]


def suspected_lines(docs: DataFrame, min_length: int) -> DataFrame:
    """``doc_id, text_hash, line_no, digest`` of every line whose key repeats, and of a few others."""
    twice = docs.sparkSession.sparkContext.broadcast(
        build_repeated_line_filter(docs, min_length)
    )

    def pick(batches: Iterator[pa.RecordBatch]):
        for batch in batches:
            keys, hashes, owners, line_numbers = _line_keys(batch["text"], min_length)
            suspect = may_repeat(twice.value, hashes)
            rows = owners[suspect]
            digests = [hashlib.sha256(key).digest() for key in keys[suspect]]
            yield batch["doc_id"].take(rows), batch["text_hash"].take(
                rows
            ), line_numbers[suspect], digests

    texts = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    return map_texts(
        texts, pick, "doc_id bigint, text_hash bigint, line_no int, digest binary"
    )


def drop_shared_lines(
    docs: DataFrame,
    min_length: int = 40,
    min_documents: int = 5,
    keep: Literal["first", "last"] = "first",
) -> DataFrame:
    """Rewrite ``text`` without its shared lines, and add ``n_lines`` (before dropping) and ``n_dropped``.

    Texts are split at line feeds. A line's key is the line without ASCII white space at its ends, with A-Z in lower
    case. A key of at least ``min_length`` code points that is found under at least ``min_documents`` distinct ids loses
    all its lines, except those of the document with the smallest (``first``) or largest (``last``) id.

    Every row stays. A null or empty text is one empty line and is left as it is. Rows that share an id count as one
    document. Rows with a null id are not counted and never keep a shared line. Columns named like the two new ones
    are replaced, all others stay, and an empty table gives an empty one.
    """
    if min_length < 1 or min_documents < 2 or keep not in ("first", "last"):
        raise ValueError(
            "min_length must be 1 or more, min_documents 2 or more, and keep 'first' or 'last'"
        )
    suspects = write_staging_table(suspected_lines(docs, min_length), "suspected-lines")
    keeper = F.min("doc_id") if keep == "first" else F.max("doc_id")
    holders = suspects.groupBy("digest").agg(
        F.count_distinct("doc_id").alias("documents"), keeper.alias("keeper")
    )
    shared = write_staging_table(
        holders.filter(F.col("documents") >= min_documents).drop("documents"),
        "shared-lines",
    )
    doomed = join_lookup(suspects, shared, ["digest"], "inner").filter(
        ~F.col("doc_id").eqNullSafe(F.col("keeper"))
    )

    row = temp_column_name("row")
    dropped = temp_column_name("dropped")
    by_row = doomed.groupBy(F.struct("doc_id", "text_hash").alias(row)).agg(
        F.collect_set("line_no").alias(dropped)
    )
    keyed = docs.withColumn(
        row, F.struct("doc_id", F.xxhash64("text")).cast(by_row.schema[row].dataType)
    )
    marked = selective_join(
        keyed, write_staging_table(by_row, "dropped-lines"), row, "left"
    )

    def remaining(lines: Column) -> Column:
        numbers = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), dropped)
        return F.array_join(F.transform(numbers, lambda number: lines[number]), "\n")

    rewritten = {
        "text": F.when(F.isnull(dropped), F.col("text")).otherwise(
            bind(F.split("text", "\n"), remaining)
        ),
        "n_lines": _line_count(),
        "n_dropped": F.zeroifnull(F.array_size(dropped)).cast("long"),
    }
    return marked.withColumns(rewritten).drop(row, dropped)
