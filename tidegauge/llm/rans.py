"""Static range asymmetric numeral systems (rANS; Duda, 2013), interleaved for vectorized coding with numpy.

Symbol i belongs to lane ``i % n_lanes``. Each lane has a 64-bit state, and all lanes share one stream of 32-bit words
(Giesen, "Interleaved entropy coders", 2014). Decoding starts from the encoder's final states.
"""

import numpy as np

STATE_TYPE = np.dtype("<u8")
WORD_TYPE = np.dtype("<u4")

_WORD_BITS = np.uint64(32)
_MIN_STATE = np.uint64(1 << 31)
_SPARE_BITS = 4
_MOST_LANES, _SYMBOLS_PER_LANE = 2048, 512


def quantize(counts: np.ndarray) -> np.ndarray:
    """Scale ``counts`` to integer frequencies that sum to a power of two. Every observed symbol gets at least 1."""
    total = 1 << (len(counts).bit_length() + _SPARE_BITS)
    counts = counts if counts.any() else np.ones_like(counts)
    scaled = counts * ((total - np.count_nonzero(counts)) / counts.sum())
    frequencies = scaled.astype(np.int64) + (counts > 0)
    frequencies[
        np.argsort(-(scaled % 1), kind="stable")[: total - frequencies.sum()]
    ] += 1
    return frequencies


class RansCoder:
    """Encodes and decodes independent blocks with a shared frequency table."""

    def __init__(self, frequencies: np.ndarray):
        total = int(frequencies.sum())
        if total.bit_count() != 1 or total >= _MIN_STATE:
            raise ValueError("frequencies must sum to a power of two below 2**31")
        self._bits = np.uint64(total.bit_length() - 1)
        self._frequencies = frequencies.astype(np.uint64)
        self._starts = np.cumsum(self._frequencies) - self._frequencies
        symbols = np.arange(
            len(frequencies), dtype=np.min_scalar_type(len(frequencies))
        )
        self._symbol_at = np.repeat(symbols, frequencies)

    def encode(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the final lane states and the word stream. Symbols are encoded in reverse so they decode in order."""
        n_lanes = min(max(len(symbols) // _SYMBOLS_PER_LANE, 1), _MOST_LANES)
        states = np.full(n_lanes, _MIN_STATE, STATE_TYPE)
        words = [np.empty(0, WORD_TYPE)]
        frequencies = self._frequencies[symbols]
        starts = self._starts[symbols]
        if not frequencies.all():
            raise ValueError("a symbol has no frequency")
        renorm_shift = np.uint64(63) - self._bits
        for offset in reversed(range(0, len(symbols), n_lanes)):
            frequency = frequencies[offset : offset + n_lanes]
            state = states[: len(frequency)]
            renorm_lanes = np.flatnonzero(state >> renorm_shift >= frequency)
            words.append(state[renorm_lanes].astype(WORD_TYPE))
            state[renorm_lanes] >>= _WORD_BITS
            quotient, remainder = np.divmod(state, frequency)
            state[:] = (
                (quotient << self._bits) + remainder + starts[offset : offset + n_lanes]
            )
        return states, np.concatenate(words[::-1])

    def decode(self, states: np.ndarray, words: np.ndarray, count: int) -> np.ndarray:
        """Decode ``count`` symbols. Raise unless all words are consumed and every lane returns to its initial state."""
        states = states.astype(np.uint64)
        symbols = np.empty(count, self._symbol_at.dtype)
        mask = np.uint64(len(self._symbol_at) - 1)
        words_read = 0
        for offset in range(0, count, len(states)):
            state = states[: count - offset]
            slot = state & mask
            symbol = symbols[offset : offset + len(state)] = self._symbol_at.take(
                slot.view(np.int64)
            )
            state[:] = (
                self._frequencies.take(symbol) * (state >> self._bits)
                + slot
                - self._starts.take(symbol)
            )
            renorm_lanes = np.flatnonzero(state < _MIN_STATE)
            if words_read + len(renorm_lanes) > len(words):
                raise ValueError("the block ends early")
            state[renorm_lanes] = (state[renorm_lanes] << _WORD_BITS) | words[
                words_read : words_read + len(renorm_lanes)
            ]
            words_read += len(renorm_lanes)
        if words_read != len(words) or (states != _MIN_STATE).any():
            raise ValueError("the block does not match the frequency table")
        return symbols
