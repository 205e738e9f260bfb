"""Join a corpus to a lookup table covering some of its documents, minimizing the shuffle of unmatched documents."""

from functools import reduce
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidegauge.operators.lookup import get_broadcast_limit, size_in_bytes

# The false positive rate is about 1% at 4 keys per 64-bit word, and about 50% at 32.
_KEYS_PER_WORD, _MOST_KEYS_PER_WORD = 4, 32
_BITS_PER_KEY = 3


def build_bloom_predicate(lookup: DataFrame, key: str, words: int) -> Column:
    """Build a predicate on ``key`` that is false only for nulls and for values definitely absent from ``lookup``.

    It probes a Bloom filter of ``words`` 64-bit words. Only the filter is collected and broadcast.
    """
    key_hash = F.xxhash64(F.col(key).cast(lookup.schema[key].dataType))
    word_index = F.pmod(F.shiftright(key_hash, 6 * _BITS_PER_KEY), F.lit(words))
    shifts = (
        F.shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
        for i in range(_BITS_PER_KEY)
    )
    mask = reduce(
        lambda a, b: a.bitwiseOR(b),
        (F.call_function("shiftleft", F.lit(1).cast("long"), s) for s in shifts),
    )

    nonzero_words = (
        lookup.groupBy(word_index.alias("word"))
        .agg(F.bit_or(mask).alias("bits"))
        .toArrow()
    )
    bits = np.zeros(words, np.int64)
    bits[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    broadcast_bits = lookup.sparkSession.sparkContext.broadcast(bits)

    @F.arrow_udf("bigint")
    def get_filter_words(indices: pa.Array) -> pa.Array:
        return pa.array(broadcast_bits.value[indices.to_numpy()])

    return F.isnotnull(key) & (get_filter_words(word_index).bitwiseAND(mask) == mask)


def selective_join(
    docs: DataFrame,
    lookup: DataFrame,
    key: str,
    how: Literal["inner", "left", "left_semi", "left_anti"],
) -> DataFrame:
    """Compute ``docs.join(lookup, key, how)`` for a materialized ``lookup`` that matches a minority of the documents.

    If ``lookup`` fits within the broadcast limit, it is broadcast. Otherwise a Bloom filter of its join keys is
    broadcast, and only documents that pass the filter are shuffled. If a filter within the limit would be saturated,
    all documents are shuffled. Every strategy returns the same result.
    """
    size_bytes, n_rows = lookup.agg(size_in_bytes(lookup), F.count("*")).first()
    broadcast_limit = get_broadcast_limit(docs.sparkSession)
    if size_bytes <= broadcast_limit:
        return docs.join(F.broadcast(lookup), key, how)
    n_words = min(n_rows // _KEYS_PER_WORD + 1, broadcast_limit // 8)
    if n_rows > n_words * _MOST_KEYS_PER_WORD:
        return docs.join(lookup.hint("merge"), key, how)

    might_match = build_bloom_predicate(lookup, key, n_words)
    joined = docs.filter(might_match).join(lookup.hint("merge"), key, how)
    if how in ("inner", "left_semi"):
        return joined
    return joined.unionByName(docs.filter(~might_match), allowMissingColumns=True)
