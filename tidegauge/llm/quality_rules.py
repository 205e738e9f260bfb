"""Quality filtering using count-based heuristics and similarity to a trusted corpus.

Similarity is the log-likelihood ratio of two multinomials over hashed n-grams, one estimated from trusted texts and
one from the raw corpus (Xie et al., "Data Selection for Language Models via Importance Resampling", 2023). Here it is
normalised by text length and compared with a fixed threshold, so filtering is deterministic.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidegauge.cluster import write_staging_table
from tidegauge.llm.arrays import count_occurrences, runs, mix64
from tidegauge.llm.batches import map_texts, with_text_columns
from tidegauge.llm.selective_join import selective_join
from tidegauge.llm.texts import Hashed, TextBuffer
from tidegauge.operators.lookup import join_lookup

SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 8
MAX_BUCKETS = 1 << 22

_NGRAM_ORDERS = (1, 2)
_MARKS_PER_TEXT, _HASHES_PER_MARK = 6, 10
# Integer weights keep sums independent of task order. Each weight is summed as a high and a low digit in this base.
_WEIGHT_BASE = 1 << 24
_FULL_WEIGHT = _WEIGHT_BASE**2
_IS_SYMBOL = bytes(chr(byte) in SYMBOLS for byte in range(256))
_METRICS_SCHEMA = "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, log_ratio double"


def _minhash_signatures(texts: TextBuffer) -> tuple[np.ndarray, np.ndarray]:
    """Return signatures and their text indices. Each signature combines several MinHashes of a text's word shingles.

    Exact duplicates share all signatures and near-duplicates usually share at least one. Texts with only a passage in
    common rarely share any.
    """
    shingles = texts.words().ngrams(REPEAT_WINDOW)
    starts, _ = runs(shingles.owners)
    factors = mix64(np.arange(_MARKS_PER_TEXT * _HASHES_PER_MARK)) | np.uint64(1)
    minhashes = np.concatenate(
        [np.minimum.reduceat(shingles.hashes * factor, starts) for factor in factors]
    )
    signatures = (
        mix64(minhashes)
        .reshape(_HASHES_PER_MARK, _MARKS_PER_TEXT * len(starts))
        .sum(axis=0)
    )
    return signatures.view(np.int64), np.tile(shingles.owners[starts], _MARKS_PER_TEXT)


def _with_duplicate_counts(docs: DataFrame) -> DataFrame:
    """Return each ``text`` with ``copies``, the maximum number of rows (including itself) sharing any one signature."""

    def compute_signatures(batches: Iterator[pa.RecordBatch]):
        for batch in batches:
            signatures, text_idx = _minhash_signatures(TextBuffer(batch["text"]))
            yield batch["digest"].take(text_idx), signatures

    texts = docs.select("text", F.xxhash64("text").alias("digest"))
    text_signatures = write_staging_table(
        map_texts(texts, compute_signatures, "digest bigint, mark bigint"), "marks"
    )
    shared_signatures = write_staging_table(
        text_signatures.groupBy("mark").count().filter(F.col("count") > 1),
        "shared-marks",
    )
    duplicate_counts = (
        join_lookup(text_signatures, shared_signatures, ["mark"], "inner")
        .groupBy("digest")
        .agg(F.max("count").alias("copies"))
    )
    with_counts = selective_join(
        texts, write_staging_table(duplicate_counts, "copies"), "digest", "left"
    )
    return with_counts.select("text", F.coalesce("copies", F.lit(1)).alias("copies"))


def _weighted_hits(
    texts: TextBuffer, duplicate_counts: np.ndarray, buckets: int
) -> np.ndarray:
    """Sum hits per bucket as high and low digits, weighting each by ``_FULL_WEIGHT`` / its text's duplicate count."""
    bucket_ids, text_idx = texts.term_buckets(buckets, _NGRAM_ORDERS)
    digits = np.divmod(-(-_FULL_WEIGHT // duplicate_counts), _WEIGHT_BASE)
    return np.array(
        [np.bincount(bucket_ids, digit[text_idx], buckets) for digit in digits],
        np.int64,
    )


def _bucket_counts(docs: DataFrame, buckets: int) -> np.ndarray:
    """Count n-grams per bucket, weighting a duplicate cluster as one text. Tasks emit at most one row per bucket."""

    def count_partition(batches: Iterator[pa.RecordBatch]):
        counts = np.zeros((2, buckets), np.int64)
        for batch in batches:
            counts += _weighted_hits(
                TextBuffer(batch["text"]), batch["copies"].to_numpy(), buckets
            )
        nonzero_buckets = np.flatnonzero(counts.any(axis=0))
        yield nonzero_buckets, *counts[:, nonzero_buckets]

    partial_counts = map_texts(
        _with_duplicate_counts(docs),
        count_partition,
        "bucket bigint, high bigint, low bigint",
    )
    hits = F.sum(
        F.col("high").cast("decimal(20, 0)") * _WEIGHT_BASE + F.col("low")
    ).cast("double")
    totals = partial_counts.groupBy("bucket").agg(hits.alias("hits")).toArrow()
    counts = np.zeros(buckets)
    counts[totals["bucket"].to_numpy()] = totals["hits"].to_numpy()
    return counts / _FULL_WEIGHT


def fit_log_ratios(
    trusted: DataFrame,
    raw: DataFrame,
    buckets: int = 1 << 16,
    pseudo_count: float = 2.0,
) -> np.ndarray:
    """Estimate ``log p_trusted - log p_raw`` per unigram and bigram bucket from all texts in both DataFrames.

    Raw counts are scaled to the trusted total before both are smoothed with ``pseudo_count``, so an n-gram too rare to
    be expected in the trusted texts has little effect. A cluster of exact or near-duplicates shares the weight of one
    text; otherwise a good text would score poorly just for being duplicated. Clusters of any size are counted,
    separately per DataFrame. Texts under 8 words always get full weight. If either input has no words, all ratios are 0.
    """
    if not 0 < buckets <= MAX_BUCKETS or pseudo_count <= 0:
        raise ValueError(
            f"buckets must lie between 1 and {MAX_BUCKETS}, and pseudo_count be positive"
        )
    target = _bucket_counts(trusted, buckets)
    background = _bucket_counts(raw, buckets)
    if not background.any():
        return np.zeros(buckets)
    expected = background * (target.sum() / background.sum())
    return np.log(target + pseudo_count) - np.log(expected + pseudo_count)


def _in_repeated_window(words: Hashed) -> np.ndarray:
    """Return a mask of the words covered by a window that occurs more than once in the same text."""
    counts, _ = count_occurrences(words.ngrams(REPEAT_WINDOW).keyed())
    starts = words.window_starts(REPEAT_WINDOW)[counts > 1]
    covered = np.zeros(len(words.hashes), bool)
    for offset in range(REPEAT_WINDOW):
        covered[starts + offset] = True
    return covered


def _compute_metrics(texts: TextBuffer, log_ratios: np.ndarray) -> list[np.ndarray]:
    words, lines = texts.words(), texts.worded_lines()
    is_lead_byte = texts.data & 0xC0 != 0x80
    _, distinct_lines = count_occurrences(lines.keyed())
    buckets, text_idx = texts.term_buckets(len(log_ratios), _NGRAM_ORDERS)
    return [
        texts.tally(words.owners),
        texts.count_bytes(is_lead_byte & ~texts.is_space()),
        texts.count_bytes(texts.translated(_IS_SYMBOL)),
        texts.tally(lines.owners[~distinct_lines]),
        texts.tally(words.owners[_in_repeated_window(words)]),
        texts.tally(text_idx, log_ratios[buckets])
        / np.maximum(texts.tally(text_idx), 1),
    ]


def evaluate_quality(
    docs: DataFrame,
    log_ratios: np.ndarray,
    min_log_ratio: float = -0.35,
    min_words: int = 20,
    max_repeat_percent: int = 30,
) -> DataFrame:
    """Add quality metrics and filter flags computed over each full text. Words are delimited by ASCII whitespace.

    - ``n_words``; ``word_chars``, the code points in words; ``n_symbols``, the characters from :data:`SYMBOLS`
    - ``n_dup_lines``, the non-blank lines that duplicate an earlier line
    - ``n_repeat_words``, the words in 8-word windows that occur more than once, including first occurrences
    - ``base_failed``: fewer than ``min_words`` words, or more than ``max_repeat_percent`` of them repeated
    - ``log_ratio``, the mean of ``log_ratios`` over the text's n-grams, or 0 if it has none
    - ``kept``: not ``base_failed``, and ``log_ratio`` at or above ``min_log_ratio``

    Rows are evaluated independently, so duplicates get the same result and ids may be null. A null text is treated as
    empty and is not kept. Existing columns with these names are replaced and all others are preserved. Empty input
    produces empty output.
    """
    broadcast_ratios = docs.sparkSession.sparkContext.broadcast(log_ratios)

    def compute_batch_metrics(batches: Iterator[pa.RecordBatch]):
        return (
            _compute_metrics(TextBuffer(batch["text"]), broadcast_ratios.value)
            for batch in batches
        )

    failed = (F.col("n_words") < min_words) | (
        100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words")
    )
    flag_columns = {
        "base_failed": failed,
        "kept": ~failed & (F.col("log_ratio") >= min_log_ratio),
    }
    return with_text_columns(docs, compute_batch_metrics, _METRICS_SCHEMA).withColumns(
        flag_columns
    )
