"""Cross-polytope hashing (Andoni et al., "Practical and Optimal LSH for Angular Distance", 2015).

A vector is rotated by three passes of random sign flips and a fast Hadamard transform, and hashed to the nearest signed
axis. Each table concatenates enough hashes to reach its bucket count; the last may use only a subset of the axes.
"""

import numpy as np

_PASSES = 3


def hadamard(columns: np.ndarray) -> np.ndarray:
    """Compute the orthonormal Hadamard transform of each column in O(n log n). The length n must be a power of two."""
    size, num_columns = columns.shape
    result = np.multiply(columns, size**-0.5, dtype=np.float32, order="C")
    stride = 1
    while stride < size:
        pairs = result.reshape(size // (2 * stride), 2, stride * num_columns)
        difference = pairs[:, 0] - pairs[:, 1]
        pairs[:, 0] += pairs[:, 1]
        pairs[:, 1] = difference
        stride *= 2
    return result


class CrossPolytopeLSH:
    """A set of ``tables`` hash functions, each with ``2 ** bits`` buckets or one per signed axis, whichever is more.

    Bucket ids are unique across tables.
    """

    def __init__(self, dimension: int, tables: int, bits: int, seed: int):
        self.dimension, self.tables = dimension, tables
        self._size = 1 << max(dimension - 1, 1).bit_length()
        bits_per_hash = self._size.bit_length()
        self.bits = max(bits, bits_per_hash)
        self._widths = [
            min(bits_per_hash, self.bits - offset)
            for offset in range(0, self.bits, bits_per_hash)
        ]
        shape = (tables, len(self._widths), _PASSES, self._size, 1)
        self._signs = np.random.default_rng(seed).choice(
            np.array([-1, 1], np.float32), shape
        )

    def _nearness(
        self, unit_columns: np.ndarray, table: int, hash_index: int
    ) -> np.ndarray:
        """Rotate each vector and return its projection onto each signed axis of one hash."""
        for signs in self._signs[table, hash_index]:
            unit_columns = hadamard(unit_columns * signs)
        projections = unit_columns[: 1 << (self._widths[hash_index] - 1)].T
        return np.concatenate([projections, -projections], axis=1)

    def probes(self, vectors: np.ndarray, num_probes: int) -> np.ndarray:
        """Return the top ``num_probes`` buckets per vector and table, best first. The first is the vector's own."""
        unit_columns = np.zeros((self._size, len(vectors)), np.float32)
        unit_columns[: self.dimension] = vectors.T / np.linalg.norm(vectors, axis=1)
        buckets_by_table = []
        for table in range(self.tables):
            scores = np.zeros((len(vectors), 1), np.float32)
            buckets = np.full((len(vectors), 1), table)
            for hash_index, width in enumerate(self._widths):
                axes, projections = _top_k(
                    self._nearness(unit_columns, table, hash_index), num_probes
                )
                # The i-th prefix with the j-th axis ranks behind i * j - 1 other combinations, so most can be pruned.
                ranks = np.outer(
                    np.arange(scores.shape[1]) + 1, np.arange(axes.shape[1]) + 1
                )
                prefix, axis = np.nonzero(ranks <= num_probes)
                top_indices, scores = _top_k(
                    scores[:, prefix] + projections[:, axis], num_probes
                )
                buckets = np.take_along_axis(
                    buckets[:, prefix] << width | axes[:, axis], top_indices, axis=1
                )
            buckets_by_table.append(buckets)
        return np.stack(buckets_by_table, axis=1)


def _top_k(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and values of each row's ``k`` highest scores, breaking ties by lowest index."""
    indices = (
        scores.argmax(axis=1)[:, None]
        if k == 1
        else np.argsort(-scores, axis=1, kind="stable")[:, :k]
    )
    return indices, np.take_along_axis(scores, indices, axis=1)
