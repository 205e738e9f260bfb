"""All addresses, numbers and names in these tests are synthetic."""

import hashlib
import random
import re
import tracemalloc
from itertools import groupby, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import make_df, to_sorted_tuples
from tidegauge.llm.personal_data import (
    find_personal_data,
    mask_personal_data,
    find_pattern_spans,
    personal_data_report,
)
from tidegauge.llm.tagger import (
    CORE,
    MARGIN,
    PADDING,
    Tagger,
    compute_emissions,
    encode_symbols,
    tag_spans,
    viterbi,
)
from tidegauge.llm.tagger_training import (
    SPANS_TYPE,
    loss_and_gradients,
    init_tagger,
    train_tagger,
)
from tidegauge.llm.texts import TextBuffer

LABELLED_SCHEMA = f"text string, spans {SPANS_TYPE}"
FRAGMENTS = [
    *"@.-+_ (a1é",
    "255",
    "256",
    "1.2.",
    "b.c",
    "4111",
    "4111 1111-1111 1111",
    "+1 (23) 456-7",
    "0000",
]


def reference_spans(text: str) -> list[tuple]:
    def reversed_digits(match) -> list[int]:
        return [int(char) for char in reversed(match[0]) if char.isdigit()]

    def passes_luhn(match) -> bool:
        return (
            sum(
                int(char)
                for i, digit in enumerate(reversed_digits(match))
                for char in str(digit << i % 2)
            )
            % 10
            == 0
        )

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda match: max(map(int, match[0].split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda match: 12 <= len(reversed_digits(match)) <= 19
            and passes_luhn(match),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda match: 9 <= len(reversed_digits(match)) <= 15,
        ),
    }
    spans = [
        (*m.span(), kind)
        for kind, (pattern, is_valid) in rules.items()
        for m in re.finditer(pattern, text)
        if is_valid(m)
    ]
    return sorted(spans, key=lambda span: (span[0], list(rules).index(span[2])))


def make_phone_example(rng: random.Random, prefix: str) -> tuple[str, list[tuple]]:
    """Build a labelled text with a phone number that no regex matches and a year that is not PII."""
    number = f"({rng.randint(200, 999)}) 555-{rng.randint(1000, 9999)}"
    text = f"{prefix} {number} {generate_text(rng, 4)} {rng.randint(1900, 2030)} {generate_text(rng, 20)}"
    return text, [(len(prefix) + 1, len(prefix) + 1 + len(number), "phone")]


@pytest.fixture(scope="module")
def tagger(spark) -> Tagger:
    rng = random.Random(19)
    rows = [
        make_phone_example(rng, generate_text(rng, rng.randint(0, 9)).replace("e", "é"))
        for _ in range(300)
    ]
    rows += [
        (None, None),
        ("", []),
        ("clean", None),
        ("odd", [None, (None, 2, "phone"), (7, 90, "phone")]),
        rows[0],
    ]
    return train_tagger(
        with_conflicting_columns(make_df(spark, LABELLED_SCHEMA, rows), "tags kinds"),
        steps=120,
    )


@settings(max_examples=1500, deadline=None, database=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join))
def test_pattern_spans_match_reference(text):
    assert find_pattern_spans(text) == reference_spans(text)


@pytest.mark.parametrize(
    "text",
    ["1.2.3.4", "a10.0.0.1.5.6.7.8", "7 .1.2.3 007.1.2.3", "1234.5.6.7 1..2.3.4.5."],
)
def test_ip_match_starts_at_first_digit_of_run(text):
    assert find_pattern_spans(text) == reference_spans(text) != []


def test_long_runs_take_linear_time():
    assert find_pattern_spans("a" * 500_000 + " @ " + "7" * 500_000 + ".1.1.1") == []


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(20)
    model = Tagger(
        ("a", "b"),
        *(array.astype(float) for array in init_tagger(("a", "b"), 3, 2, rng)[1:]),
    )
    windows = rng.integers(4, size=(6, 2))
    tags = rng.integers(3, size=(6, 2))
    loss, gradients = loss_and_gradients(model, windows, tags)
    for name, gradient in zip(model._fields[1:], gradients):
        step = 1e-7 * rng.normal(size=gradient.shape)
        perturbed_loss, _ = loss_and_gradients(
            model._replace(**{name: getattr(model, name) + step}), windows, tags
        )
        assert perturbed_loss - loss == pytest.approx(
            (gradient * step).sum(), rel=1e-3
        ), name


def reference_scores(model: Tagger, symbols: np.ndarray, direction: int) -> np.ndarray:
    """Compute one LSTM direction's contribution to a window's emission scores, with shape (position, kind)."""
    hidden = cell = np.zeros(model.output.shape[2])
    scores = []
    for symbol in symbols:
        gates = model.gates[direction] @ np.concatenate(
            [hidden, model.embedding[:, symbol], [1]]
        )
        input_gate, forget_gate, output_gate, candidate = np.split(
            gates / (1 + np.abs(gates)), 4
        )
        cell = (forget_gate + 1) / 2 * cell + (input_gate + 1) / 2 * candidate
        hidden = (output_gate + 1) / 2 * cell / (1 + np.abs(cell))
        scores.append(model.output[direction] @ hidden)
    return np.array(scores)


@pytest.mark.parametrize("length", [7, 12, 13])
def test_each_direction_skips_trailing_margin_without_changing_scores(length):
    rng, steps = np.random.default_rng(24), []
    model = init_tagger(("a", "b"), 5, 3, rng)
    windows = rng.integers(PADDING + 1, size=(length, 4))
    scores = compute_emissions(model, windows, steps, margin=3)
    assert len(steps) == length - 3 and np.array_equal(
        scores, compute_emissions(model, windows)[3:-3]
    )
    for window_index, symbols in enumerate(windows.T):
        expected = (
            reference_scores(model, symbols, 0)
            + reference_scores(model, symbols[::-1], 1)[::-1]
            + model.bias.T
        )
        assert scores[:, :, window_index] == pytest.approx(expected[3:-3], abs=1e-5)


def test_emissions_peak_memory_stays_near_output_size():
    model = init_tagger(tuple("abcde"), 12, 6, np.random.default_rng(25))
    windows = np.full((CORE + 2 * MARGIN, 200), PADDING, np.uint8)
    tracemalloc.start()
    scores = compute_emissions(model, windows)
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak < 1.5 * scores.nbytes


def test_viterbi_matches_exhaustive_search():
    rng = np.random.default_rng(21)
    sizes = np.array([3, 1, 6, 4])
    scores = rng.normal(size=(14, 2))
    transitions = rng.normal(size=(3, 3))

    def find_best_path(emissions: np.ndarray) -> tuple:
        def score_path(path: tuple) -> float:
            return transitions[[0, *path], [*path, 0]].sum() + sum(
                emissions[i, tag - 1] for i, tag in enumerate(path) if tag
            )

        return max(product(range(3), repeat=len(emissions)), key=score_path)

    assert tuple(viterbi(scores, sizes, transitions)) == sum(
        map(find_best_path, np.split(scores, np.cumsum(sizes)[:-1])), ()
    )


def test_skipping_unambiguous_characters_matches_full_viterbi():
    model, text = (
        init_tagger(("a", "b"), 6, 4, np.random.default_rng(22)),
        generate_text(random.Random(22), 99)[:CORE],
    )
    model = model._replace(output=model.output * 150, embedding=model.embedding * 5)
    window = np.pad(encode_symbols(text.encode()), MARGIN, constant_values=PADDING)[
        :, None
    ]
    tags = viterbi(
        compute_emissions(model, window)[MARGIN:-MARGIN, :, 0],
        np.array([CORE]),
        model.transitions,
    )
    runs = [
        (tag, list(positions))
        for tag, positions in groupby(range(CORE), tags.__getitem__)
    ]
    expected = [
        (0, positions[0], positions[-1] + 1, model.kinds[tag - 1])
        for tag, positions in runs
        if tag
    ]
    assert (
        len(expected) > 3
        and list(tag_spans(model, TextBuffer(pa.array([text])))) == expected
    )


def test_finds_held_out_spans_across_window_boundaries(spark, tagger):
    rng = random.Random(23)
    lengths = [*range(CORE - 20, CORE + 5), 0, 2 * CORE - 7, 1_200_000]
    rows = [
        make_phone_example(rng, ("🙂 " + generate_text(rng, 300) * 900)[:length])
        for length in lengths
    ]
    actual = (
        find_personal_data(documents(spark, [text for text, _ in rows]), tagger)
        .select("doc_id", "spans")
        .collect()
    )
    assert [list(map(tuple, row.spans)) for row in sorted(actual)] == [
        spans for _, spans in rows
    ]


def test_report_preserves_base_spans_and_handles_edge_cases(spark, tagger):
    text = "é 10.0.0.1@b.example and 4111 1111 1111 1111 or call (212) 555-0142 today"
    base_spans = "email:2:20,ip:2:10,card:25:44"
    docs = documents(
        spark,
        [*enumerate(EDGE_CASE_TEXTS[:8]), (None, text), (None, text)],
        "spans base_spans n_ip",
    )
    expected = [
        (n, 0, 0, 0, 0, hashlib.sha256(b"").hexdigest(), "", 0) for n in range(8)
    ]
    expected += [
        (
            None,
            1,
            1,
            1,
            0,
            hashlib.sha256(base_spans.encode()).hexdigest(),
            f"{base_spans},phone:53:67",
            1,
        )
    ] * 2
    assert to_sorted_tuples(personal_data_report(docs, tagger)) == to_sorted_tuples(
        expected
    )
    masked = [
        *enumerate(EDGE_CASE_TEXTS[:8]),
        *[(None, "é [EMAIL] and [CARD] or call [PHONE] today")] * 2,
    ]
    assert to_sorted_tuples(mask_personal_data(docs, tagger)) == to_sorted_tuples(
        [(*row, "mine", "mine", "mine") for row in masked]
    )


def make_character_tagger(characters: str, kind: str) -> Tagger:
    """Build a stateless tagger that labels each run of ``characters`` as a span."""
    model = Tagger(
        (kind,),
        *map(np.zeros_like, init_tagger((kind,), 1, 1, np.random.default_rng(0))[1:]),
    )
    model.embedding[0, encode_symbols(characters.encode())] = 1
    model.gates[:, :3, -1], model.gates[:, 3, 1] = [1000, -1000, 1000], 1000
    model.output[:], model.bias[:] = 10, -5
    return model


def test_minimum_span_length_depends_on_kind(spark):
    docs = documents(spark, ["password=471 or call 555-1234"])
    masked = [
        mask_personal_data(docs, make_character_tagger("0-", kind)).first().text
        for kind in ("secret", "phone")
    ]
    assert masked == [
        "password=[SECRET] or call [SECRET]",
        "password=471 or call [PHONE]",
    ]


def test_tagged_span_is_split_around_base_spans(spark):
    docs = documents(spark, ["é password=XY!10.0.0.1!X end"])
    model = make_character_tagger("XY!0.", "secret")
    assert (
        personal_data_report(docs, model).first().spans
        == "secret:11:14,ip:14:22,secret:22:24"
    )
    assert (
        mask_personal_data(docs, model).first().text
        == "é password=[SECRET][IP][SECRET] end"
    )


def test_tags_first_and_last_characters_with_edge_case_and_duplicate_rows(spark):
    full_window = "X" + "é" * (CORE - 2) + "X"
    rows = [
        (1, None),
        (2, ""),
        (None, "X"),
        (3, full_window),
        (3, full_window),
        (4, full_window + "X"),
    ]
    report = personal_data_report(
        documents(spark, rows), make_character_tagger("X", "key")
    ).select("doc_id", "spans")
    spans = [f"key:0:1,key:{CORE - 1}:{end}" for end in (CORE, CORE + 1)]
    assert to_sorted_tuples(report) == to_sorted_tuples(
        [
            (1, ""),
            (2, ""),
            (None, "key:0:1"),
            (3, spans[0]),
            (3, spans[0]),
            (4, spans[1]),
        ]
    )


def test_tagger_trained_on_empty_table_adds_no_spans(spark):
    noop_tagger = train_tagger(make_df(spark, LABELLED_SCHEMA, []))
    assert (
        personal_data_report(
            documents(spark, ["a@b.example (212) 555-0142"]), noop_tagger
        )
        .first()
        .spans
        == "email:0:11"
    )
    assert personal_data_report(documents(spark, []), noop_tagger).collect() == []
