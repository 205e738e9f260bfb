"""Train the character tagger on labelled spans: sample a bounded set of windows with Spark, then fit with numpy."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tidegauge.cluster import write_staging_table
from tidegauge.llm.batches import map_texts
from tidegauge.llm.sampling import sample_by_lowest_hash
from tidegauge.llm.tagger import (
    PADDING,
    SYMBOLS,
    Tagger,
    compute_emissions,
    encode_symbols,
)

SPANS_TYPE = "array<struct<start: bigint, end: bigint, kind: string>>"

_WINDOW, _STRIDE = 80, 64
_BATCH_SIZE = 32
_LEARNING_RATE, _LARGEST_GRADIENT = 0.03, 20.0
# Clip transition scores to this magnitude so that a strong emission score alone can determine a character's tag.
_MAX_TRANSITION_SCORE = 1.5


def _crf_loss_and_gradients(
    scores: np.ndarray, tags: np.ndarray, transitions: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the negative log-likelihood of ``tags`` and its gradients for ``scores`` and ``transitions``.

    ``scores`` has shape (position, tag, window).
    """
    max_scores = scores.max(axis=1, keepdims=True)
    exp_scores = np.exp(scores - max_scores)
    exp_transitions = np.exp(transitions)
    forward = np.empty_like(exp_scores)
    backward = np.ones_like(exp_scores)
    normalizers = np.empty_like(max_scores)
    for step in range(len(exp_scores)):
        unnormalized = (
            exp_scores[step] * (exp_transitions.T @ forward[step - 1])
            if step
            else exp_scores[0]
        )
        normalizers[step] = unnormalized.sum(axis=0)
        forward[step] = unnormalized / normalizers[step]
    exp_scores /= normalizers
    for step in reversed(range(1, len(exp_scores))):
        backward[step - 1] = exp_transitions @ (exp_scores[step] * backward[step])

    one_hot = (tags[:, None] == np.arange(len(exp_transitions))[:, None]).astype(
        scores.dtype
    )
    observed = (one_hot[:-1] @ one_hot[1:].swapaxes(1, 2)).sum(axis=0)
    expected = exp_transitions * (
        forward[:-1] @ (exp_scores * backward)[1:].swapaxes(1, 2)
    ).sum(axis=0)
    loss = (
        np.log(normalizers).sum()
        + max_scores.sum()
        - (scores * one_hot).sum()
        - (transitions * observed).sum()
    )
    return loss, forward * backward - one_hot, expected - observed


def loss_and_gradients(
    tagger: Tagger, windows: np.ndarray, tags: np.ndarray
) -> tuple[float, list[np.ndarray]]:
    """Return the loss for a batch (position, window) and its gradient with respect to each parameter array.

    The loss is the CRF loss plus per-character cross-entropy, which keeps emissions discriminative without transitions.
    """
    cache, hidden_size = [], tagger.output.shape[2]
    scores = np.pad(compute_emissions(tagger, windows, cache), ((0, 0), (1, 0), (0, 0)))
    crf_loss, d_scores, d_transitions = _crf_loss_and_gradients(
        scores, tags, tagger.transitions
    )
    char_loss, d_char_scores, _ = _crf_loss_and_gradients(
        np.hstack(scores)[None], tags.reshape(1, -1), tagger.transitions
    )
    d_scores = (d_scores + np.stack(np.hsplit(d_char_scores[0], len(scores))))[:, 1:]

    inputs, gates, prev_cell = map(np.stack, zip(*cache))
    input_gate, forget_gate, output_gate, candidate = np.split(gates, 4, axis=2)
    cell = forget_gate * prev_cell + input_gate * candidate
    cell_act = cell / (1 + np.abs(cell))
    d_scores_by_dir = np.stack([d_scores, d_scores[::-1]], axis=1)
    d_states = tagger.output.swapaxes(1, 2) @ d_scores_by_dir

    derivs = [
        (1 - np.abs(2 * gates[:, :, : 3 * hidden_size] - 1)) ** 2 / 2,
        (1 - np.abs(candidate)) ** 2,
    ]
    d_gates = np.concatenate(
        [candidate, prev_cell, cell_act, input_gate], axis=2
    ) * np.concatenate(derivs, axis=2)
    cell_deriv = output_gate * (1 - np.abs(cell_act)) ** 2
    recurrent = tagger.gates[:, :, :hidden_size].swapaxes(1, 2)
    d_state_next = d_cell_next = 0
    for step in reversed(range(len(windows))):
        d_state = d_states[step] + d_state_next
        d_cell = d_state * cell_deriv[step] + d_cell_next
        d_gates[step] *= np.concatenate([d_cell, d_cell, d_state, d_cell], axis=1)
        d_state_next = recurrent @ d_gates[step]
        d_cell_next = d_cell * forget_gate[step]

    d_inputs = tagger.gates[:, :, hidden_size:-1].swapaxes(1, 2) @ d_gates
    d_embedded = (d_inputs[:, 0] + d_inputs[::-1, 1]).swapaxes(0, 1)
    return crf_loss + char_loss, [
        np.array(
            [np.bincount(windows.ravel(), row.ravel(), SYMBOLS) for row in d_embedded],
            d_embedded.dtype,
        ),
        (d_gates @ inputs.swapaxes(2, 3)).sum(axis=0),
        (d_scores_by_dir @ (output_gate * cell_act).swapaxes(2, 3)).sum(axis=0),
        d_scores.sum(axis=(0, 2))[:, None],
        d_transitions,
    ]


def init_tagger(
    kinds: tuple[str, ...], hidden_size: int, embed_dim: int, rng: np.random.Generator
) -> Tagger:
    gates = rng.normal(
        0,
        1.5 / np.sqrt(hidden_size + embed_dim),
        (2, 4 * hidden_size, hidden_size + embed_dim + 1),
    )
    gates[:, :, -1] = 0
    gates[:, hidden_size : 2 * hidden_size, -1] = np.geomspace(0.5, 6, hidden_size)
    params = (
        rng.normal(0, 0.3, (embed_dim, SYMBOLS)),
        gates,
        rng.normal(0, 0.5, (2, len(kinds), hidden_size)),
        np.full((len(kinds), 1), -3.0),
        _MAX_TRANSITION_SCORE * (2 * np.eye(len(kinds) + 1) - 1),
    )
    return Tagger(kinds, *(param.astype(np.float32) for param in params))


def _fit(
    tagger: Tagger,
    windows: np.ndarray,
    tags: np.ndarray,
    steps: int,
    rng: np.random.Generator,
) -> None:
    """Fit the tagger in place with Adam, decaying the learning rate linearly to 0 over the last third of the steps."""
    params = tagger[1:]
    first_moments, second_moments = (
        [np.zeros_like(param) for param in params] for _ in range(2)
    )
    for step in range(1, steps + 1):
        batch = rng.integers(len(windows), size=_BATCH_SIZE)
        _, gradients = loss_and_gradients(tagger, windows[batch].T, tags[batch].T)
        grad_norm = np.sqrt(sum(np.square(gradient).sum() for gradient in gradients))
        grad_scale = 1 / max(_BATCH_SIZE, grad_norm / _LARGEST_GRADIENT)
        lr = (
            _LEARNING_RATE
            * min(1, 3 * (steps + 1 - step) / steps)
            * (1 - 0.98**step) ** 0.5
            / (1 - 0.9**step)
        )
        for param, gradient, first_moment, second_moment in zip(
            params, gradients, first_moments, second_moments
        ):
            first_moment += 0.1 * (gradient * grad_scale - first_moment)
            second_moment += 0.02 * (np.square(gradient * grad_scale) - second_moment)
            param -= lr * first_moment / (np.sqrt(second_moment) + 1e-8)
        np.clip(
            tagger.transitions,
            -_MAX_TRANSITION_SCORE,
            _MAX_TRANSITION_SCORE,
            out=tagger.transitions,
        )


def _split_into_windows(batches: Iterator[pa.RecordBatch]):
    """Split labelled texts into windows of symbols, tags and kinds. Tags are 1-based indices into a window's kinds."""
    left_pad = _WINDOW - _STRIDE
    for batch in batches:
        rows = []
        for text, spans in zip(batch["text"].to_pylist(), batch["spans"].to_pylist()):
            symbols = np.pad(
                encode_symbols(text.encode()),
                (left_pad, _WINDOW),
                constant_values=PADDING,
            ).tobytes()
            labels: list[str | None] = [None] * len(symbols)
            for span in spans or []:
                if span and None not in span.values():
                    for position in range(
                        max(span["start"], 0), min(span["end"], len(text))
                    ):
                        labels[left_pad + position] = span["kind"]
            for start in range(0, len(text), _STRIDE):
                window_labels = labels[start : start + _WINDOW]
                kinds = sorted(set(window_labels) - {None})
                tags = (
                    bytes(map([None, *kinds].index, window_labels))
                    if kinds
                    else bytes(_WINDOW)
                )
                rows.append((symbols[start : start + _WINDOW], tags, kinds))
        yield list(zip(*rows))


def _sample_windows(labelled_docs: DataFrame, max_windows: int, seed: int) -> list[Row]:
    nonempty_docs = labelled_docs.select("text", "spans").filter(F.length("text") > 0)
    windows = write_staging_table(
        map_texts(
            nonempty_docs,
            _split_into_windows,
            "symbols binary, tags binary, kinds array<string>",
        ),
        "windows",
    )
    hash_col = F.xxhash64(F.lit(seed), *windows.columns)
    n_per_class = -(-max_windows // 2)
    positives, negatives = (
        sample_by_lowest_hash(
            windows.filter(f"size(kinds) {op} 0"), hash_col, n_per_class
        )
        for op in (">", "=")
    )
    return sorted(positives.union(negatives).distinct().collect())


def train_tagger(
    labelled_docs: DataFrame,
    max_windows: int = 20_000,
    steps: int = 500,
    hidden_size: int = 12,
    embed_dim: int = 6,
    seed: int = 0,
) -> Tagger:
    """Train a tagger on rows of ``text`` and ``spans`` (:data:`SPANS_TYPE`: code point offsets, end exclusive).

    Training uses at most ``max_windows`` windows of 80 characters, sampled by hash from all texts, half of them with a
    span. Null and empty texts, incomplete spans and out-of-range positions are ignored. Null ``spans`` marks a negative
    example, later spans overwrite earlier ones where they overlap, and duplicate rows count once. If the data has no
    spans, the tagger predicts none.
    """
    rows = _sample_windows(labelled_docs, max_windows, seed)
    kinds = tuple(sorted({kind for row in rows for kind in row.kinds}))
    rng = np.random.default_rng(seed)
    tagger = init_tagger(kinds, hidden_size, embed_dim, rng)
    if kinds:
        windows = np.array([np.frombuffer(row.symbols, np.uint8) for row in rows])
        tags = [
            np.array([0, *(kinds.index(kind) + 1 for kind in row.kinds)], np.int16)[
                np.frombuffer(row.tags, np.uint8)
            ]
            for row in rows
        ]
        _fit(tagger, windows, np.array(tags), steps, rng)
    return tagger
