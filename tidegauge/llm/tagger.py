"""A character-level BiLSTM-CRF tagger (Huang, Xu and Yu, 2015) with sliding-window inference for long texts.

Tag 0 marks text outside any span and always scores 0; every other tag is a span kind. The gates use softsign, which
numpy computes about ten times as fast as tanh. Windows are batched on the last array axis, so each recurrent step
advances hundreds of windows in both directions at once.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from tidegauge.llm.arrays import (
    list_offsets,
    list_parent_indices,
    positions_in_list,
    runs,
)
from tidegauge.llm.texts import TextBuffer

# ASCII characters map to themselves, except that all digits map to "0". Two extra symbols cover non-ASCII and padding.
NON_ASCII, PADDING, SYMBOLS = 128, 129, 130
_BYTE_TO_SYMBOL = bytes(
    ord("0") if chr(byte) in "0123456789" else min(byte, NON_ASCII)
    for byte in range(256)
)
_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))

CORE, MARGIN = 336, 24
_INFERENCE_BATCH_SIZE = 640


class Tagger(NamedTuple):
    """Model parameters for H hidden units, embedding dimension E and K span kinds, with the forward direction first.

    ``embedding`` is (E, symbols). ``gates`` is (2, 4H, H + E + 1) and maps the hidden state, input and bias term to the
    input, forget and output gates and the cell candidate. ``output`` is (2, K, H) and ``bias`` is (K, 1).
    ``transitions`` is (K + 1, K + 1), indexed by (from tag, to tag).
    """

    kinds: tuple[str, ...]
    embedding: np.ndarray
    gates: np.ndarray
    output: np.ndarray
    bias: np.ndarray
    transitions: np.ndarray


def encode_symbols(utf8: bytes) -> np.ndarray:
    """Encode UTF-8 bytes as one symbol per code point."""
    return np.frombuffer(utf8.translate(_BYTE_TO_SYMBOL, _CONTINUATION_BYTES), np.uint8)


def compute_emissions(
    tagger: Tagger, windows: np.ndarray, cache: list | None = None, margin: int = 0
) -> np.ndarray:
    """Compute emission scores (position, kind, window) from symbols (position, window).

    Each step's activations are appended to ``cache``, if given. The ``margin`` positions at either end are context
    only and are not scored, so each direction stops before the opposite margin.
    """
    (length, n_windows), hidden_size, dtype = (
        windows.shape,
        tagger.output.shape[2],
        tagger.gates.dtype,
    )
    # Activations are (unit, direction, window), so each gate is a contiguous block, which numpy processes fastest.
    inputs = np.zeros((tagger.gates.shape[2], 2, n_windows), dtype)
    inputs[-1] = 1
    state, embedded, cell = (
        inputs[:hidden_size],
        inputs[hidden_size:-1],
        np.zeros_like(inputs[:hidden_size]),
    )
    gates, scratch = np.empty((2, 4 * hidden_size, 2, n_windows), dtype)
    (input_gate, forget_gate, output_gate, candidate), sigmoids = (
        np.split(gates, 4),
        gates[: 3 * hidden_size],
    )
    inputs_by_dir, gates_by_dir, state_by_dir = (
        array.swapaxes(0, 1) for array in (inputs, gates, state)
    )
    scores = np.zeros((length - 2 * margin, len(tagger.kinds), n_windows), dtype)
    one = np.array(1, dtype)
    half = np.array(0.5, dtype)

    for position, symbols in enumerate(
        np.stack([windows, windows[::-1]], axis=1)[: length - margin], -margin
    ):
        tagger.embedding.take(symbols, axis=1, out=embedded, mode="clip")
        np.matmul(tagger.gates, inputs_by_dir, out=gates_by_dir)
        np.abs(gates, out=scratch)
        scratch += one
        gates /= scratch
        sigmoids += one
        sigmoids *= half
        if cache is not None:
            cache.append(
                (inputs_by_dir.copy(), gates_by_dir.copy(), cell.swapaxes(0, 1).copy())
            )
        cell *= forget_gate
        candidate *= input_gate
        cell += candidate
        np.abs(cell, out=state)
        state += one
        np.divide(cell, state, out=state)
        state *= output_gate
        if position >= 0:
            scores_by_dir = tagger.output @ state_by_dir
            scores[position] += scores_by_dir[0]
            scores[-1 - position] += scores_by_dir[1]
    scores += tagger.bias
    return scores


def _iter_span_candidates(
    tagger: Tagger, symbols: np.ndarray, offsets: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Score all texts in overlapping windows and yield the positions and scores of characters that may be in spans.

    Each character is scored by the window whose core contains it, with a context margin on both sides. It is pruned if
    every span kind scores too low for any two transitions to compensate, since the Viterbi path must then tag it 0.
    """
    trans = tagger.transitions
    max_gain = (trans[:, 1:] - trans[:, :1]).max(axis=0) + (trans[1:] - trans[:1]).max(
        axis=1
    )
    window_counts = -(-(np.diff(offsets) - 1) // CORE)
    text_indices = list_parent_indices(window_counts)
    starts = offsets[text_indices]
    ends = offsets[text_indices + 1] - 1
    core_starts = starts + positions_in_list(window_counts) * CORE
    for batch in np.array_split(
        np.arange(len(core_starts)), len(core_starts) // _INFERENCE_BATCH_SIZE + 1
    ):
        positions = core_starts[batch] + np.arange(-MARGIN, CORE + MARGIN)[:, None]
        in_bounds = (positions >= starts[batch]) & (positions < ends[batch])
        windows = np.where(
            in_bounds, symbols.take(positions, mode="clip"), np.uint8(PADDING)
        )
        scores = compute_emissions(tagger, windows, margin=MARGIN)
        is_candidate = (scores > -max_gain[:, None]).any(axis=1) & in_bounds[
            MARGIN:-MARGIN
        ]
        window_indices, core_offsets = np.nonzero(is_candidate.T)
        yield core_starts[batch][window_indices] + core_offsets, scores[
            core_offsets, :, window_indices
        ]


def viterbi(
    scores: np.ndarray, lengths: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    """Return the highest-scoring tags for each segment of ``scores`` (position, kind), assuming tag 0 on either side.

    Segments are decoded as one batch, sorted by descending length so that the active segments always form a prefix.
    """
    order = np.argsort(-lengths, kind="stable")
    starts = list_offsets(lengths)[order]
    active_counts = np.searchsorted(
        -lengths[order], -np.arange(lengths.max(initial=0))
    ).tolist()
    emissions = np.pad(scores.T, ((1, 0), (0, 0)))
    trellis = []
    for step, count in enumerate(active_counts):
        incoming = (
            (trellis[-1][:, None, :count] + transitions[:, :, None]).max(axis=0)
            if step
            else transitions[:1].T
        )
        trellis.append(incoming + emissions[:, starts[:count] + step])

    tags = np.empty(len(scores), np.int64)
    next_tags = np.zeros(len(lengths), np.int64)
    for step, count in reversed(list(enumerate(active_counts))):
        next_tags[:count] = (trellis[step] + transitions[:, next_tags[:count]]).argmax(
            axis=0
        )
        tags[starts[:count] + step] = next_tags[:count]
    return tags


def tag_spans(tagger: Tagger, texts: TextBuffer) -> Iterator[tuple[int, int, int, str]]:
    """Yield ``(text index, start, end, kind)`` for the spans on each text's Viterbi path, with offsets in code points.

    Windows only supply emission scores. Decoding covers the whole text, so a span may cross any number of windows.
    """
    if not tagger.kinds:
        return
    offsets = list_offsets(texts.count_bytes(texts.data & 0xC0 != 0x80))
    positions, scores = map(
        np.concatenate,
        zip(
            *_iter_span_candidates(
                tagger, encode_symbols(texts.data.tobytes()), offsets
            )
        ),
    )
    segment_ids = positions - np.arange(len(positions))
    tags = viterbi(scores, runs(segment_ids)[1], tagger.transitions)

    run_starts, lengths = runs(segment_ids * len(tagger.transitions) + tags)
    run_starts, lengths = (
        run_starts[tags[run_starts] > 0],
        lengths[tags[run_starts] > 0],
    )
    text_indices = np.searchsorted(offsets, positions[run_starts], side="right") - 1
    starts = positions[run_starts] - offsets[text_indices]
    kinds = [tagger.kinds[tag - 1] for tag in tags[run_starts]]
    yield from zip(
        text_indices.tolist(), starts.tolist(), (starts + lengths).tolist(), kinds
    )
