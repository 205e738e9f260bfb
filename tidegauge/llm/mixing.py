"""Temperature-based source mixing: a source's weight is its token share raised to an exponent, then normalised.

An exponent of 1 preserves the corpus distribution, and 0 weights all sources equally. :func:`plan_mixture` finds the
exponent by bisection, and :func:`build_sampling_schedule` samples documents according to the weights.
"""

import math
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidegauge.cluster import write_staging_table
from tidegauge.llm.batches import temp_column_name
from tidegauge.llm.selective_join import selective_join
from tidegauge.operators.lookup import join_lookup
from tidegauge.operators.running import with_running_sums

_BISECTION_STEPS = 60
_SLICE_BITS = 16


class Mixture(NamedTuple):
    """``documents`` has ``doc_id, source, n_tokens``; ``sources`` has ``source, source_tokens, weight, quota``."""

    documents: DataFrame
    sources: DataFrame
    exponent: float
    entropy_bits: float
    budget: int


class _SourceSizeHistogram:
    """Histogram of source sizes in ascending order. T total tokens give fewer than ``sqrt(2 * T)`` distinct sizes."""

    def __init__(self, sizes: np.ndarray, counts: np.ndarray):
        self.sizes = sizes.astype(float)
        self.counts = counts
        self.total = int(sizes @ counts)

    def normaliser(self, exponent: float) -> float:
        return float(self.sizes**exponent @ self.counts)

    def weights(self, exponent: float) -> np.ndarray:
        return self.sizes**exponent / self.normaliser(exponent)

    def entropy(self, exponent: float) -> float:
        return self.entropy_of(self.weights(exponent))

    def entropy_of(self, weights: np.ndarray) -> float:
        return float(-(weights * np.log2(weights)) @ self.counts)

    def scale(self, exponent: float, max_weight_per_token: float) -> float:
        """Return the factor that makes ``min(factor * size ** exponent, max_weight_per_token * size)`` sum to 1.

        The smallest sources reach their cap first. Capping too few or too many of them underestimates the factor.
        """
        caps = max_weight_per_token * self.sizes * self.counts
        tempered = self.sizes**exponent * self.counts
        return float(
            ((1 - (np.cumsum(caps) - caps)) / np.cumsum(tempered[::-1])[::-1]).max()
        )

    def most_epochs(self, exponent: float, budget: float) -> float:
        return float(budget * (self.weights(exponent) / self.sizes).max())


def _find_min_exponent(predicate: Callable[[float], bool]) -> float:
    """Return the smallest exponent in [0, 1] that satisfies ``predicate``, or 1 if none does."""
    low, high = 0.0, 0.0 if predicate(0.0) else 1.0
    for _ in range(_BISECTION_STEPS):
        middle = (low + high) / 2
        low, high = (low, middle) if predicate(middle) else (middle, high)
    return high


def plan_mixture(
    token_counts: DataFrame,
    entropy_bits: float | None = None,
    max_epochs: float = 4.0,
    budget: int | None = None,
    min_share: float = 1.0,
) -> Mixture:
    """Compute per-source weights and token quotas from ``token_counts`` (``doc_id, source, n_tokens``).

    The weights target an entropy of ``entropy_bits``, by default halfway between the corpus and uniform entropies.
    No source is read more than ``max_epochs`` times. Given a token ``budget``, the exponent is raised as needed to meet
    that cap. Otherwise the budget starts at the corpus size and shrinks to preserve the weights, but not below
    ``min_share`` of the corpus. A source still over the limit is capped, and its unmet quota is redistributed by
    weight. ``weight`` and the returned entropy reflect this capping. An infeasible budget raises ``ValueError``.

    Null is treated as a regular source. Rows with the same id and source, including null ids, form one document. Rows
    with null or non-positive ``n_tokens`` are excluded, other columns are ignored, and empty input gives an empty plan.
    """
    if max_epochs <= 0 or (budget is not None and budget < 0):
        raise ValueError("max_epochs must be positive, and the budget not negative")
    if not 0 <= min_share <= 1:
        raise ValueError("min_share must lie between 0 and 1")
    doc_sizes = (
        token_counts.filter(F.col("n_tokens") > 0)
        .groupBy("doc_id", "source")
        .agg(F.sum("n_tokens").alias("n_tokens"))
    )
    documents = write_staging_table(doc_sizes, "document-sizes")
    sources = write_staging_table(
        documents.groupBy("source").agg(F.sum("n_tokens").alias("source_tokens")),
        "source-sizes",
    )
    size_counts = sorted(sources.groupBy("source_tokens").count().collect())
    if not size_counts:
        empty_plan = sources.withColumns(
            {"weight": F.lit(0.0), "quota": F.col("source_tokens")}
        )
        return Mixture(documents, empty_plan, exponent=1.0, entropy_bits=0.0, budget=0)

    histogram = _SourceSizeHistogram(*np.array(size_counts, np.int64).T)
    if entropy_bits is None:
        entropy_bits = (histogram.entropy(0.0) + histogram.entropy(1.0)) / 2
    exponent = _find_min_exponent(
        lambda value: histogram.entropy(value) <= entropy_bits
    )
    if budget is None:
        feasible_budget = min(
            histogram.total, math.ceil(max_epochs / histogram.most_epochs(exponent, 1))
        )
        budget = max(
            min(feasible_budget, int(max_epochs * histogram.total)),
            int(min_share * histogram.total),
        )
    else:
        exponent = max(
            exponent,
            _find_min_exponent(
                lambda value: histogram.most_epochs(value, budget) <= max_epochs
            ),
        )
    if budget > max_epochs * histogram.total:
        raise ValueError(
            f"{max_epochs} epochs of {histogram.total} tokens cannot fill a budget of {budget}"
        )

    max_weight_per_token = max_epochs / budget if budget else 1.0
    scale = histogram.scale(exponent, max_weight_per_token)
    weight = F.least(
        F.pow("source_tokens", exponent) * scale,
        F.col("source_tokens") * max_weight_per_token,
    )
    quota = F.least(
        F.round(weight * budget).cast("long"),
        F.floor(F.col("source_tokens") * float(max_epochs)),
    )
    source_plan = sources.withColumns({"weight": weight, "quota": quota})
    entropy = histogram.entropy_of(
        np.minimum(
            histogram.sizes**exponent * scale, histogram.sizes * max_weight_per_token
        )
    )
    return Mixture(documents, source_plan, exponent, entropy, budget)


def build_sampling_schedule(
    mixture: Mixture, block_tokens: int = 65_536, seed: int = 0
) -> DataFrame:
    """Return one row per sample: ``doc_id, source, n_tokens, weight, epoch, block, source_offset, progress``.

    Each source is hashed into blocks of about ``block_tokens``, which are permuted every epoch. A document is sampled
    if it starts within the quota, so a source exceeds its quota by less than one document, and its documents' sample
    counts differ by at most 1. ``source_offset`` is the number of tokens already sampled from the source.
    Reading by ascending ``progress``, which runs from 0 to 1, preserves the weights throughout the schedule.

    Offsets are computed over ranges of the permutation, so no task sorts an entire source.
    """
    join_key = F.struct("source")
    sources = mixture.sources.withColumn("key", join_key).drop("source")
    docs_with_quota = join_lookup(
        mixture.documents.withColumn("key", join_key),
        sources.filter("quota > 0"),
        ["key"],
        "inner",
    )
    epochs = F.sequence(F.lit(0), F.expr("(quota - 1) div source_tokens").cast("int"))
    block = F.pmod(
        F.xxhash64(F.lit(seed), "doc_id"), F.ceil(F.col("source_tokens") / block_tokens)
    )
    doc_epochs = docs_with_quota.withColumn("block", block).withColumn(
        "epoch", F.explode(epochs)
    )
    ranks = {
        "block_rank": F.xxhash64(F.lit(seed), "source", "epoch", "block"),
        "rank": F.xxhash64(F.lit(seed), "epoch", "doc_id"),
    }
    sort_keys = ["block_rank", "rank", "doc_id"]
    range_id = F.shiftright("block_rank", 64 - _SLICE_BITS)
    running_totals = with_running_sums(
        doc_epochs.withColumns(ranks),
        ["source", "epoch"],
        sort_keys,
        ["n_tokens"],
        range_id,
    )

    offset = (
        F.col("epoch") * F.col("source_tokens")
        + F.col("n_tokens_through")
        - F.col("n_tokens")
    )
    sampled = running_totals.withColumn("source_offset", offset).filter(
        "source_offset < quota"
    )
    progress = (F.col("source_offset") / F.col("quota")).alias("progress")
    return sampled.select(
        "doc_id",
        "source",
        "n_tokens",
        "weight",
        "epoch",
        "block",
        "source_offset",
        progress,
    )


def apply_sampling_schedule(docs: DataFrame, schedule: DataFrame) -> DataFrame:
    """Return each row of ``docs`` once per occurrence of its id and source in ``schedule``, preserving all columns.

    The join lookup holds only documents not sampled exactly once, so the other texts need not be shuffled.
    """
    join_key = temp_column_name("key")
    count_col = temp_column_name("uses")
    doc_key = F.struct("doc_id", "source")
    occurrences = schedule.select(
        doc_key.alias(join_key), F.lit(1).alias(count_col)
    ).union(docs.select(doc_key, F.lit(0)))
    count_overrides = write_staging_table(
        occurrences.groupBy(join_key)
        .agg(F.sum(count_col).alias(count_col))
        .filter(F.col(count_col) != 1),
        "uses",
    )
    joined = selective_join(
        docs.withColumn(join_key, doc_key), count_overrides, join_key, "left"
    )
    copies = F.array_repeat(F.lit(0), F.coalesce(count_col, F.lit(1)).cast("int"))
    return joined.withColumn(count_col, F.explode(copies)).drop(join_key, count_col)
