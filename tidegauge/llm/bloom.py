"""A pair of blocked Bloom filters that distinguishes duplicate hashes from hashes seen only once.

All bits of a hash lie in one 64-bit word. A bit of ``once`` is set by the first hash that maps to it, and the same bit
of ``twice`` by the second, so a duplicate hash always has all its bits set in ``twice``. Filters built on separate
partitions can be merged in any order, giving exactly the filter of the full dataset.
"""

import numpy as np

from tidegauge.llm.arrays import hash_to_bucket

_BITS_PER_HASH = 4


def _bits(hashes: np.ndarray) -> np.ndarray:
    masks = np.zeros(len(hashes), np.uint64)
    for i in range(_BITS_PER_HASH):
        masks |= np.uint64(1) << ((hashes >> np.uint64(6 * i)) & np.uint64(63))
    return masks


def may_repeat(twice: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Flag hashes that may have been added more than once. False positives are possible; false negatives are not."""
    masks = _bits(hashes)
    return twice[hash_to_bucket(hashes, len(twice))] & masks == masks


def build_sparse_filter(
    hashes: np.ndarray, num_words: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted word indices that ``hashes`` map to, with the ``once`` and ``twice`` masks of those words."""
    unique_hashes, counts = np.unique(hashes, return_counts=True)
    word_indices = hash_to_bucket(unique_hashes, num_words)
    once = _bits(unique_hashes)
    twice = np.where(counts > 1, once, np.uint64(0))
    # Hashes that share a word are adjacent. A segmented prefix scan accumulates each run into its last element.
    stride = 1
    while len(
        targets := np.flatnonzero(word_indices[stride:] == word_indices[:-stride])
        + stride
    ):
        twice[targets] |= twice[targets - stride] | (
            once[targets] & once[targets - stride]
        )
        once[targets] |= once[targets - stride]
        stride *= 2
    is_run_end = np.diff(word_indices, append=-1) != 0
    return word_indices[is_run_end], once[is_run_end], twice[is_run_end]


class RepeatFilter:
    def __init__(self, words: int):
        self.once = np.zeros(words, np.uint64)
        self.twice = np.zeros(words, np.uint64)

    def add(self, hashes: np.ndarray) -> None:
        self.merge(*build_sparse_filter(hashes, len(self.once)))

    def folded_twice(self, fold_factor: int) -> np.ndarray:
        """Return ``twice`` shrunk by ORing each group of ``fold_factor`` adjacent words. Adds no false negatives."""
        return np.bitwise_or.reduce(self.twice.reshape(-1, fold_factor), axis=1)

    def merge(self, words: np.ndarray, once: np.ndarray, twice: np.ndarray) -> None:
        """Merge another filter's masks into this one at the indices ``words``, which must be distinct."""
        self.twice[words] |= twice | (self.once[words] & once)
        self.once[words] |= once
