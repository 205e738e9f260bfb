"""NumPy helpers for hashing and for ragged arrays (many short lists stored in one flat array)."""

import numpy as np

# The increment and multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 mixer, a bijection on 64-bit integers in which every input bit affects every output bit."""
    mixed = values.astype(np.uint64, copy=False) + GOLDEN_GAMMA
    for shift, multiplier in zip((30, 27), _MULTIPLIERS):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= multiplier
    return mixed ^ (mixed >> np.uint64(31))


def hash_to_bucket(hashes: np.ndarray, num_buckets) -> np.ndarray:
    """Map 64-bit hashes uniformly to ``range(num_buckets)`` without division. ``num_buckets`` must be below 2**32."""
    scaled = (hashes >> np.uint64(32)) * np.asarray(num_buckets).astype(np.uint64)
    return (scaled >> np.uint64(32)).view(np.int64)


def list_offsets(sizes) -> np.ndarray:
    """Return the start offset of each list in the flat array, followed by the array's length."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def list_parent_indices(sizes: np.ndarray) -> np.ndarray:
    """Return the index of the list that each element belongs to."""
    return np.repeat(np.arange(len(sizes)), sizes)


def positions_in_list(sizes: np.ndarray) -> np.ndarray:
    """Return the position of each element within its list."""
    offsets = list_offsets(sizes)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], sizes)


def runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of consecutive equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=len(values))


def count_occurrences(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's occurrence count, and a mask selecting one element per distinct value."""
    order = np.argsort(values)
    starts, lengths = runs(values[order])
    counts = np.empty(len(values), np.int64)
    distinct_mask = np.zeros(len(values), bool)
    counts[order] = np.repeat(lengths, lengths)
    distinct_mask[order[starts]] = True
    return counts, distinct_mask
