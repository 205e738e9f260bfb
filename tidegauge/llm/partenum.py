"""Shingle sets and their PartEnum signatures (Arasu, Ganti and Kaushik, "Efficient Exact Set-Similarity Joins", 2006).

Set sizes are divided into bands narrow enough that similar sets fall in the same or adjacent bands. Each band
partitions the shingle domain into groups of three parts, and each pair of parts in a group yields a signature: a hash
of the set's shingles in those parts. A set gets signatures for its own band and the band below. One differing shingle
changes two of a group's signatures, and a second is needed to change the third. So if a band has more than k / 2
groups, two sets within Hamming distance k share a signature.

Bands have a few more groups than this minimum. A set therefore keeps only the signatures that cover the most shingles,
enough that k differences cannot change them all, and prunes the nearly empty ones that unrelated sets would share.
The shingle count is a property of the signature, so of two similar sets, the one with the lower cutoff also keeps
their shared signature.
"""

from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tidegauge.llm.arrays import (
    GOLDEN_GAMMA,
    list_offsets,
    hash_to_bucket,
    count_occurrences,
    list_parent_indices,
    positions_in_list,
    mix64,
)
from tidegauge.llm.texts import TextBuffer

_PARTS = 3
_SPARE_GROUP_SHARE, _SPARE_GROUPS = 0.15, 2
_FULLNESS_BITS, _TIE_BITS = 8, 24
_MAX_MATRIX_CELLS = 1 << 22


class ShingleSets(NamedTuple):
    """The distinct 64-bit shingle hashes of each text, concatenated into a flat array, and the size of each set."""

    hashes: np.ndarray
    sizes: np.ndarray

    def select(self, mask: np.ndarray) -> "ShingleSets":
        return ShingleSets(self.hashes[np.repeat(mask, self.sizes)], self.sizes[mask])

    def split(self) -> list[np.ndarray]:
        return np.split(self.hashes, list_offsets(self.sizes)[1:-1])

    def fingerprints(self, seed: int) -> np.ndarray:
        """Return an order-independent 64-bit hash of each set."""
        prefix_sums = np.zeros(len(self.hashes) + 1, np.uint64)
        np.cumsum(mix64(self.hashes + np.uint64(seed)), out=prefix_sums[1:])
        return np.diff(prefix_sums[list_offsets(self.sizes)]).view(np.int64)


def shingle_sets(column: pa.Array, width: int) -> ShingleSets:
    """Build ``width``-word shingle sets, lowercasing A-Z. Shorter texts yield one shingle, or none without words."""
    texts = TextBuffer(column, lower=True)
    words = texts.words()
    shingles = words.ngrams(width)
    _, distinct = count_occurrences(shingles.keyed())
    hashes = shingles.hashes[distinct]
    sizes = texts.tally(shingles.owners[distinct])

    word_counts = texts.tally(words.owners)
    short_idx = np.flatnonzero((word_counts > 0) & (word_counts < width))
    short_hashes = np.zeros(len(short_idx), np.uint64)
    starts = list_offsets(word_counts)[short_idx]
    for position in range(width - 1):
        has_word = word_counts[short_idx] > position
        short_hashes[has_word] = mix64(
            short_hashes[has_word] ^ words.hashes[starts[has_word] + position]
        )
    return ShingleSets(
        np.insert(hashes, list_offsets(sizes)[short_idx], short_hashes),
        np.maximum(sizes, word_counts > 0),
    )


def _band_upper_bounds(max_size: int, threshold: Fraction) -> np.ndarray:
    """Return each band's largest set size, from the empty band 0 up to the band containing ``max_size``."""
    upper_bounds = [0]
    while upper_bounds[-1] < max_size:
        upper_bounds.append(
            (upper_bounds[-1] + 1) * threshold.denominator // threshold.numerator
        )
    return np.array(upper_bounds)


def _max_hamming_distance(
    size: np.ndarray, other_size: np.ndarray, threshold: Fraction
) -> np.ndarray:
    ratio = (1 - threshold) / (1 + threshold)
    return (size + other_size) * ratio.numerator // ratio.denominator


def _band_signatures(
    sets: ShingleSets,
    upper_bounds: np.ndarray,
    max_distances: np.ndarray,
    threshold: Fraction,
) -> tuple[np.ndarray, np.ndarray]:
    """Compute set i's signatures for the band ending at ``upper_bounds[i]``, tolerating ``max_distances[i]``."""
    band_distances = _max_hamming_distance(
        upper_bounds,
        upper_bounds * threshold.denominator // threshold.numerator,
        threshold,
    )
    n_groups = (
        np.ceil((band_distances + 1) / 2 * (1 + _SPARE_GROUP_SHARE)).astype(np.int64)
        + _SPARE_GROUPS
    )
    n_parts = n_groups * _PARTS
    offsets = list_offsets(n_parts)
    part_idx = hash_to_bucket(sets.hashes, np.repeat(n_parts, sets.sizes)) + np.repeat(
        offsets[:-1], sets.sizes
    )
    hash_sums = np.zeros(offsets[-1], np.uint64)
    np.add.at(hash_sums, part_idx, sets.hashes)

    def sum_other_parts(by_part: np.ndarray) -> np.ndarray:
        return (
            np.repeat(sum(by_part[part::_PARTS] for part in range(_PARTS)), _PARTS)
            - by_part
        )

    set_idx = list_parent_indices(n_parts)
    salts = (
        mix64(upper_bounds)[set_idx]
        + positions_in_list(n_parts).view(np.uint64) * GOLDEN_GAMMA
    )
    signatures = mix64(sum_other_parts(hash_sums) + salts)
    shingle_counts = np.minimum(
        sum_other_parts(np.bincount(part_idx, minlength=len(hash_sums))),
        (1 << _FULLNESS_BITS) - 1,
    )
    ranks = (set_idx << _FULLNESS_BITS | shingle_counts) << _TIE_BITS | hash_to_bucket(
        signatures, 1 << _TIE_BITS
    )

    # Keeping a group's highest-ranked signature tolerates one more difference; keeping its lowest tolerates another.
    by_part = [ranks[part::_PARTS] for part in range(_PARTS)]
    candidate_cutoffs = np.sort(
        np.concatenate([np.maximum.reduce(by_part), np.minimum.reduce(by_part)])
    )
    cutoffs = candidate_cutoffs[2 * np.cumsum(n_groups) - 1 - max_distances]
    keep_mask = ranks >= cutoffs[set_idx]
    return signatures[keep_mask], set_idx[keep_mask]


def compute_signatures(
    sets: ShingleSets, threshold: Fraction, seed: int = 0
) -> tuple[np.ndarray, np.ndarray]:
    """Return the signatures and the index of the set each belongs to.

    Each ``seed`` partitions the domain differently. For any seed, sets that meet ``threshold`` share a signature.
    """
    if seed:
        sets = sets._replace(hashes=mix64(sets.hashes + np.uint64(seed)))
    upper_bounds = _band_upper_bounds(int(sets.sizes.max(initial=0)), threshold)
    bands = np.searchsorted(upper_bounds, sets.sizes)
    prev_bounds = upper_bounds[np.maximum(bands - 1, 0)]
    max_match_sizes = sets.sizes * threshold.denominator // threshold.numerator
    can_match_prev = (
        sets.sizes * threshold.numerator <= prev_bounds * threshold.denominator
    )

    results, non_empty = [], sets.sizes > 0
    for mask, bounds, match_sizes in (
        non_empty,
        upper_bounds[bands],
        max_match_sizes,
    ), (non_empty & can_match_prev, prev_bounds, prev_bounds):
        max_distances = _max_hamming_distance(sets.sizes, match_sizes, threshold)[mask]
        signatures, set_idx = _band_signatures(
            sets.select(mask), bounds[mask], max_distances, threshold
        )
        results.append((signatures, np.flatnonzero(mask)[set_idx]))
    return tuple(np.concatenate(column) for column in zip(*results))


def intersection_sizes(sets: list[np.ndarray]) -> np.ndarray:
    """Compute exact pairwise intersection sizes from products of the binary set-shingle incidence matrix."""
    sizes = np.array([len(shingles) for shingles in sets])
    _, columns, doc_freq = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    # Shingles that occur in only one set or in every set do not need a column.
    is_informative = (doc_freq > 1) & (doc_freq < len(sets))
    intersections = np.full(
        (len(sets), len(sets)), np.count_nonzero(doc_freq == len(sets)), np.int32
    )
    entry_mask = is_informative[columns]
    rows = list_parent_indices(sizes)[entry_mask]
    columns = (np.cumsum(is_informative) - 1)[columns[entry_mask]]
    n_columns = np.count_nonzero(is_informative)
    chunk_size = max(_MAX_MATRIX_CELLS // len(sets), 1)
    for start in range(0, n_columns, chunk_size):
        in_chunk = (columns >= start) & (columns < start + chunk_size)
        matrix = np.zeros((len(sets), min(chunk_size, n_columns - start)), np.float32)
        matrix[rows[in_chunk], columns[in_chunk] - start] = 1
        intersections += (matrix @ matrix.T).astype(np.int32)
    np.fill_diagonal(intersections, sizes)
    return intersections
