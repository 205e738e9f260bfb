"""Extract and hash words, lines and n-grams from a batch of texts, working directly on their UTF-8 bytes.

Whitespace is U+0020 and U+0009 to U+000D. Hashes are 64-bit and deterministic across machines.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tidegauge.llm.arrays import (
    GOLDEN_GAMMA,
    hash_to_bucket,
    list_parent_indices,
    mix64,
)
from tidegauge.llm.batches import flatten_binary_column

WHITE_SPACE = " \t\n\x0b\x0c\r"

_SHORT_SPAN_BYTES = 32
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_SPACE, _LETTER, _MARK = 0, 1, 2
_BYTE_CLASSES = bytes(
    (
        _SPACE
        if chr(byte) in WHITE_SPACE
        else _LETTER if byte > 127 or chr(byte).isalnum() else _MARK
    )
    for byte in range(256)
)


class Hashed(NamedTuple):
    """Hashes in text order, with the index of each hash's source text in ``owners``."""

    hashes: np.ndarray
    owners: np.ndarray

    def keyed(self) -> np.ndarray:
        """Return the hashes salted by text index, so that they match only within the same text."""
        return self.hashes + self.owners.view(np.uint64) * GOLDEN_GAMMA

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start of every window of ``width`` consecutive hashes that stays within one text."""
        end_text_indices = self.owners[width - 1 :]
        return np.flatnonzero(self.owners[: len(end_text_indices)] == end_text_indices)

    def ngrams(self, width: int) -> "Hashed":
        """Return one n-gram hash for each position in :meth:`window_starts`."""
        count = max(len(self.hashes) - width + 1, 0)
        rolling_hashes = self.hashes[:count].copy()
        for shift in range(1, width):
            rolling_hashes *= GOLDEN_GAMMA
            rolling_hashes += self.hashes[shift : shift + count]
        starts = self.window_starts(width)
        return Hashed(mix64(rolling_hashes[starts]), self.owners[starts])


class TextBuffer:
    """Texts concatenated in the byte array ``data``. Text i and an added newline occupy ``bounds[i]:bounds[i + 1]``.

    Nulls are treated as empty strings. ``lower`` lowercases ASCII letters only.
    """

    def __init__(self, texts: pa.Array, lower: bool = False):
        texts = texts.cast(pa.string()).fill_null("")
        terminated = pc.binary_join_element_wise(
            pc.ascii_lower(texts) if lower else texts, "", "\n"
        )
        self.data, self.bounds = flatten_binary_column(terminated, np.uint8)

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def owners(self, positions: np.ndarray) -> np.ndarray:
        """Return the text index for each byte position. ``positions`` must be in ascending order."""
        return list_parent_indices(np.diff(np.searchsorted(positions, self.bounds)))

    def tally(
        self, text_indices: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        """Count each text's occurrences in ``text_indices``, or sum its ``weights`` if given."""
        return np.bincount(text_indices, weights, len(self))

    def count_bytes(self, mask: np.ndarray) -> np.ndarray:
        """Count the bytes in each text where ``mask`` is set."""
        return np.add.reduceat(mask, self.bounds[:-1], dtype=np.int64)

    def translated(self, table: bytes) -> np.ndarray:
        return np.frombuffer(self.data.tobytes().translate(table), np.uint8)

    def is_space(self) -> np.ndarray:
        return (self.data == 0x20) | (self.data - np.uint8(0x09) <= 0x0D - 0x09)

    def words(self) -> Hashed:
        """Hash each whitespace-delimited word."""
        boundaries = np.flatnonzero(np.diff(self.is_space(), prepend=True))
        return self._hashed(boundaries[0::2], boundaries[1::2])

    def terms(self) -> Hashed:
        """Hash each run of alphanumerics or of ASCII punctuation: ``Buy!!`` splits into ``Buy`` and ``!!``."""
        classes = self.translated(_BYTE_CLASSES)
        boundaries = np.flatnonzero(np.diff(classes, prepend=np.uint8(_SPACE)) != 0)
        is_term = classes[boundaries[:-1]] != _SPACE
        return self._hashed(boundaries[:-1][is_term], boundaries[1:][is_term])

    def worded_lines(self) -> Hashed:
        """Hash each non-blank line."""
        ends = np.flatnonzero(self.data == ord("\n"))
        starts = np.concatenate([[0], ends[:-1] + 1])
        is_nonblank = ~np.logical_and.reduceat(self.is_space(), starts)
        return self._hashed(starts[is_nonblank], ends[is_nonblank])

    def term_buckets(
        self, n_buckets: int, orders: tuple[int, ...]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash bucket and text index of every n-gram of :meth:`terms`, for each n in ``orders``."""
        terms = self.terms()
        hashes, text_indices = zip(*(terms.ngrams(order) for order in orders))
        return hash_to_bucket(np.concatenate(hashes), n_buckets), np.concatenate(
            text_indices
        )

    def _hashed(self, starts: np.ndarray, ends: np.ndarray) -> Hashed:
        """Hash byte spans: short spans in vectorized eight-byte steps, and long spans individually."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        u64_view = np.ndarray(len(self.data), "<u8", padded, strides=(1,))
        lengths = ends - starts
        prefixes = u64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        hashes = mix64(prefixes + lengths.view(np.uint64) * GOLDEN_GAMMA)
        active = np.flatnonzero(lengths > 8)
        for offset in range(8, _SHORT_SPAN_BYTES, 8):
            remaining = lengths[active] - offset
            hashes[active] = mix64(
                hashes[active]
                ^ (
                    u64_view[starts[active] + offset]
                    & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
                )
            )
            active = active[remaining > 8]
        view = memoryview(padded)
        spans = zip(starts[active].tolist(), ends[active].tolist())
        hashes[active] = np.fromiter(
            (xxhash.xxh3_64_intdigest(view[start:end]) for start, end in spans),
            np.uint64,
        )
        return Hashed(hashes, self.owners(starts))
