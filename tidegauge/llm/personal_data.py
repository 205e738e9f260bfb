"""Detect and mask personal data (PII) using regexes for well-formed values and a trained tagger for the rest."""

from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidegauge.llm.batches import with_text_columns
from tidegauge.llm.tagger import Tagger, tag_spans
from tidegauge.llm.tagger_training import SPANS_TYPE
from tidegauge.llm.texts import TextBuffer

# Patterns for well-formed PII, in tie-breaking order. (*SKIP) keeps long runs linear-time without affecting matches.
PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]++(*SKIP)@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
    # Matching the first digit separately lets the regex engine skip between digits instead of trying every character.
    "ip": r"[0-9][0-9]*+(*SKIP)\.[0-9]+\.[0-9]+\.[0-9]+",
    "card": r"[0-9](?:[ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
# Minimum span length per kind, e.g. a@b.c, ::1 or a local number. Other kinds, such as secrets, have no minimum.
MIN_LENGTHS = {"email": 5, "ip": 3, "card": 12, "phone": 5}


class Span(NamedTuple):
    start: int
    end: int
    kind: str


def passes_luhn(digits: str) -> bool:
    return (
        sum(map(int, digits[::-2]))
        + sum(sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    ) % 10 == 0


def _is_valid(kind: str, matched_text: str) -> bool:
    digits = "".join(filter(str.isdigit, matched_text))
    if kind == "ip":
        return all(
            int(octet.lstrip("0")[:4] or 0) <= 255 for octet in matched_text.split(".")
        )
    if kind == "card":
        return 12 <= len(digits) <= 19 and passes_luhn(digits)
    return kind != "phone" or 9 <= len(digits) <= 15


def find_pattern_spans(text: str) -> list[Span]:
    """Return each pattern's leftmost non-overlapping matches that pass validation, by start and then pattern order."""
    matches = (
        (kind, match)
        for kind, pattern in PATTERNS.items()
        for match in regex.finditer(pattern, text)
    )
    spans = [
        Span(*match.span(), kind)
        for kind, match in matches
        if _is_valid(kind, match[0])
    ]
    return sorted(spans, key=lambda span: span.start)


def _uncovered_spans(span: Span, covered: np.ndarray) -> list[Span]:
    """Return the segments of ``span`` that are not set in the ``covered`` mask."""
    boundaries = span.start + np.flatnonzero(
        np.diff(covered[span.start : span.end], prepend=True, append=True)
    )
    return [
        Span(start, end, span.kind) for start, end in boundaries.reshape(-1, 2).tolist()
    ]


def _detect_spans(
    column: pa.Array, tagger: Tagger | None, min_lengths: Mapping[str, int]
) -> tuple[list[list[Span]], list[list[Span]]]:
    """Return the regex spans and the combined regex and tagger spans for each text."""
    texts = TextBuffer(column)
    base_spans: list[list[Span]] = [[] for _ in range(len(texts))]
    # A text never has more code points than bytes, so its flags fit within its byte range in this array.
    covered = np.zeros(len(texts.data), bool)
    needs_patterns = texts.count_bytes(
        (texts.data == ord("@")) | (texts.data - np.uint8(ord("0")) < 10)
    )
    for row in np.flatnonzero(needs_patterns).tolist():
        base_spans[row] = find_pattern_spans(column[row].as_py())
        for start, end, _ in base_spans[row]:
            covered[texts.bounds[row] :][start:end] = True

    combined = [list(spans) for spans in base_spans]
    for row, start, end, kind in tag_spans(tagger, texts) if tagger else ():
        if end - start >= min_lengths.get(kind, 1):
            combined[row] += _uncovered_spans(
                Span(start, end, kind), covered[texts.bounds[row] :]
            )
    return base_spans, [
        sorted(spans, key=lambda span: span.start) for spans in combined
    ]


def find_personal_data(
    docs: DataFrame,
    tagger: Tagger | None = None,
    min_lengths: Mapping[str, int] = MIN_LENGTHS,
) -> DataFrame:
    """Add ``base_spans`` (matches of :data:`PATTERNS`) and ``spans`` (those plus any found only by ``tagger``).

    A span has ``start`` and ``end`` (code points, end exclusive) and ``kind``. IP octets must be at most 255, card
    numbers need 12 to 19 digits that pass the Luhn check, and phone numbers need 9 to 15 digits. The tagger scans every
    text in full; its spans are dropped if shorter than the ``min_lengths`` entry for their kind. If a tagger span
    overlaps base spans, only the uncovered segments are added. Without a tagger, the output can be used as training
    labels for one.

    Rows are processed independently, so ids may be null or duplicated. A null or empty text has no spans. Existing
    columns with these two names are replaced and all others are preserved. Empty input produces empty output.
    """

    def detect_batches(batches: Iterator[pa.RecordBatch]):
        return (_detect_spans(batch["text"], tagger, min_lengths) for batch in batches)

    return with_text_columns(
        docs, detect_batches, f"base_spans {SPANS_TYPE}, spans {SPANS_TYPE}"
    )


def _mask_spans(text: str | None, spans: list[Span]) -> str | None:
    parts, cursor = [], 0
    for start, end, kind in spans:
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return text and "".join(parts) + text[cursor:]


def mask_personal_data(
    docs: DataFrame,
    tagger: Tagger | None = None,
    min_lengths: Mapping[str, int] = MIN_LENGTHS,
) -> DataFrame:
    """Replace each :func:`find_personal_data` span in ``text`` with a placeholder for its kind, such as ``[EMAIL]``.

    Overlapping spans are merged into one placeholder. Null texts stay null, and all other columns are unchanged.
    """

    def mask_batches(batches: Iterator[pa.RecordBatch]):
        for batch in batches:
            yield [
                list(
                    map(
                        _mask_spans,
                        batch["text"].to_pylist(),
                        _detect_spans(batch["text"], tagger, min_lengths)[1],
                    )
                )
            ]

    return with_text_columns(docs, mask_batches, "text string")


def _format_spans(spans: str) -> Column:
    return F.array_join(
        F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        ),
        ",",
    )


def personal_data_report(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Return one audit row per document without exposing the detected values.

    Each row has ``doc_id``, the base span count per kind, ``base_sha256`` (a hash of the base span list), ``spans`` as
    comma-separated ``kind:start:end`` entries, and ``n_added``, the number of spans found only by the tagger.
    """

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter("base_spans", lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return find_personal_data(docs, tagger).select(
        "doc_id",
        *map(count_spans, PATTERNS),
        F.sha2(_format_spans("base_spans"), 256).alias("base_sha256"),
        _format_spans("spans").alias("spans"),
        (F.size("spans") - F.size("base_spans")).cast("long").alias("n_added"),
    )
