"""A document quality classifier trained on ordinal ratings, such as 0 (junk) to 5 (excellent).

Texts are represented as hashed bag-of-words features. An ordinal regression model (see :mod:`.ordinal`) predicts each
document's expected grade, for ranking, and its probability of reaching a given grade, for filtering.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidegauge.functions.common import is_finite
from tidegauge.llm.arrays import list_offsets, runs
from tidegauge.llm.batches import (
    binary_column,
    flatten_binary_column,
    map_texts,
    with_text_columns,
)
from tidegauge.llm.ordinal import fit_cumulative_link, sigmoid
from tidegauge.llm.sampling import sample_by_lowest_hash
from tidegauge.llm.texts import TextBuffer

_BUCKET_BITS = 20
_REPEAT_BUCKET = 0
_PRIOR_DOCUMENTS = 10


class GradeModel(NamedTuple):
    """``thresholds[i]`` separates ``grades[i]`` from ``grades[i + 1]``; ``weights`` has one entry per hash bucket."""

    grades: np.ndarray
    thresholds: np.ndarray
    weights: np.ndarray


def _extract_features(texts: TextBuffer) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each feature's document index, hash bucket and value (log term frequency, damped by text length)."""
    buckets, doc_indices = texts.term_buckets(1 << _BUCKET_BITS, (1,))
    # Repetition is a signal regardless of the word, so all consecutive duplicate terms share one bucket.
    buckets[1:][
        (buckets[1:] == buckets[:-1]) & (doc_indices[1:] == doc_indices[:-1])
    ] = _REPEAT_BUCKET
    keys = np.sort(doc_indices << _BUCKET_BITS | buckets)
    starts, counts = runs(keys)
    doc_indices = keys[starts] >> _BUCKET_BITS
    values = 1 + np.log(counts.astype(np.float32))
    length_norms = texts.tally(doc_indices, values * values).astype(np.float32) ** 0.25
    return (
        doc_indices,
        keys[starts] & ((1 << _BUCKET_BITS) - 1),
        values / length_norms[doc_indices],
    )


def _sample_training_rows(
    docs: DataFrame, ratings: DataFrame, max_ratings: int, max_features: int
) -> pa.Table:
    def featurize(batches: Iterator[pa.RecordBatch]):
        for batch in batches:
            texts = TextBuffer(batch["text"])
            doc_indices, buckets, values = _extract_features(texts)
            sizes = texts.tally(doc_indices)
            packed = (
                binary_column(column, list_offsets(sizes))
                for column in (buckets.astype(np.uint32), values)
            )
            yield batch["draw"], batch["grade"], sizes, *packed

    valid_ratings = ratings.select("doc_id", F.col("grade").cast("double")).filter(
        F.isnotnull("doc_id") & is_finite("grade")
    )
    sampled_ratings = sample_by_lowest_hash(
        valid_ratings.withColumn("draw", F.xxhash64("doc_id", "grade")),
        F.col("draw"),
        max_ratings,
    )
    texts = docs.select("doc_id", "text").join(
        F.broadcast(sampled_ratings.distinct()), "doc_id"
    )
    features = map_texts(
        texts,
        featurize,
        "draw bigint, grade double, size bigint, buckets binary, amounts binary",
    )
    sample = features.filter("size > 0").orderBy("draw", "buckets").limit(max_ratings)
    feature_offset = F.sum("size").over(
        Window.orderBy("draw", "buckets").rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        sample.withColumn("before", F.zeroifnull(feature_offset))
        .filter(F.col("before") < max_features)
        .toArrow()
    )


def fit_grades(
    docs: DataFrame,
    ratings: DataFrame,
    max_ratings: int = 10_000,
    max_features: int = 4_000_000,
    penalty: float = 0.01,
    steps: int = 60,
) -> GradeModel:
    """Fit a model on ``ratings`` (``doc_id, grade``). Grades can be any numbers; only their order affects the fit.

    Training uses a hash-based sample of at most ``max_ratings`` full texts, or fewer if their distinct term counts
    would sum to over ``max_features``. Ratings with a null id, a null or non-finite grade, or a blank text are ignored.
    Identical ratings are deduplicated, but different grades for one document all count. If the sample has only one
    grade, the model predicts it for every document. If the sample is empty, the model predicts null.
    """
    if max_ratings < 1 or max_features < 1 or penalty <= 0:
        raise ValueError("max_ratings, max_features and penalty must be positive")
    training_rows = _sample_training_rows(docs, ratings, max_ratings, max_features)
    grades, levels = np.unique(training_rows["grade"].to_numpy(), return_inverse=True)
    weights = np.zeros(1 << _BUCKET_BITS, np.float32)
    if len(grades) < 2:
        return GradeModel(grades, np.empty(0), weights)

    sizes, (buckets, _) = training_rows["size"].to_numpy(), flatten_binary_column(
        training_rows["buckets"], np.uint32
    )
    doc_freq = np.bincount(buckets, minlength=len(weights))
    columns = (np.cumsum(doc_freq > 0) - 1)[buckets]
    active_buckets = np.flatnonzero(doc_freq)
    # Scale each term by how far its documents' grades deviate from the mean, so predictive terms are regularised less.
    z_score_sums = np.bincount(
        columns, np.repeat((levels - levels.mean()) / levels.std(), sizes)
    )
    scale = (z_score_sums / (doc_freq[active_buckets] + _PRIOR_DOCUMENTS)) ** 2
    values = (
        flatten_binary_column(training_rows["amounts"], np.float32)[0]
        * scale.astype(np.float32)[columns]
    )
    coefficients, thresholds = fit_cumulative_link(
        columns, values, sizes, levels, penalty, steps
    )
    weights[active_buckets] = coefficients * scale
    return GradeModel(grades, thresholds, weights)


def grade_documents(
    docs: DataFrame, model: GradeModel, min_grade: float, min_probability: float = 0.5
) -> DataFrame:
    """Add ``expected_grade``, ``tail_probability`` (the probability of at least ``min_grade``) and ``kept``.

    A document is kept if that probability is at least ``min_probability``. Null or blank texts get null scores and
    are not kept. A model trained on no ratings also returns null scores, but keeps every non-blank text.
    Each row is scored independently on its full text. Existing output columns are overwritten; others are preserved.
    """
    broadcast_weights = docs.sparkSession.sparkContext.broadcast(model.weights)
    grades = model.grades
    cutpoints = np.concatenate([[-np.inf], model.thresholds, [np.inf]])
    min_grade_index = np.searchsorted(grades, min_grade)

    def score_batches(batches: Iterator[pa.RecordBatch]):
        for batch in batches:
            texts = TextBuffer(batch["text"])
            doc_indices, buckets, values = _extract_features(texts)
            is_blank = texts.tally(doc_indices) == 0
            if not len(grades):
                yield pa.nulls(len(texts)), pa.nulls(len(texts)), ~is_blank
                continue
            tail_probs = sigmoid(
                texts.tally(doc_indices, broadcast_weights.value[buckets] * values)[
                    :, None
                ]
                - cutpoints
            )
            expected = (-np.diff(tail_probs, axis=1) * grades).sum(axis=1)
            tail_prob = tail_probs[:, min_grade_index]
            yield pa.array(expected, mask=is_blank), pa.array(
                tail_prob, mask=is_blank
            ), ~is_blank & (tail_prob >= min_probability)

    return with_text_columns(
        docs,
        score_batches,
        "expected_grade double, tail_probability double, kept boolean",
    )
