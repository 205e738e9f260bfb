"""Tokenize text with a saved ``tokenizers`` file, encoding each distinct word only once per task."""

import os
import re
import string
from array import array
from collections.abc import Iterator
from itertools import islice
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import tokenizers
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession

from tidegauge.llm.batches import (
    binary_column,
    flatten_binary_column,
    with_text_columns,
)
from tidegauge.llm.texts import TextBuffer

TOKEN_SLICE_BYTES = 2 << 20
ID_TYPE = np.dtype("<u4")

_CACHE_BYTES, _CACHE_ENTRY_BYTES = 40 << 20, 120
_LATIN_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x130)))
)
_LARGEST_DEFINITION = 128 << 20
_PROBES = [
    "It's 12,345.60 (or so)... isn't it?  Yes,\tno.\n\nNew line \n  indented, x.y.z",
    " ".join(f"{letter}ab{letter}" for letter in _LATIN_LETTERS),
    " Élan déjà vu, naïve. ΟΔΟΣ é ́a  b　 日本語 🙂 a!, b?. 'll end ",
]


class Vocabulary(NamedTuple):
    """A broadcast tokenizer definition and its end-of-document token ID."""

    definition: Broadcast
    size: int
    end_id: int
    wordwise: bool


def load_vocabulary(
    spark: SparkSession, file_name: str, end_id: int, folder: str | None = None
) -> Vocabulary:
    """Load and broadcast a tokenizer from ``folder`` (default ``$TOKENIZER_DIR``). Only the driver needs the file.

    Word-by-word encoding is enabled only if it matches full-text encoding on a set of edge-case strings, and no added
    token could occur inside a word or span a word boundary.
    """
    definition = Path(folder or os.environ["TOKENIZER_DIR"], file_name).read_text(
        "utf-8"
    )
    if len(definition) > _LARGEST_DEFINITION:
        raise ValueError(f"{file_name} is too large to send to every executor")
    tokenizer = _tokenizer(definition)
    expected_ids = [
        [*tokenizer.encode(probe, add_special_tokens=False).ids, end_id]
        for probe in _PROBES
    ]
    ids, _ = _Encoder(tokenizer, end_id, wordwise=True).encode(pa.array(_PROBES))
    added = [token.content for token in tokenizer.get_added_tokens_decoder().values()]
    wordwise = ids.tolist() == sum(expected_ids, []) and not any(
        re.search(r"^\w+$|[\s.,]", token) for token in added
    )
    vocab_size = max(*tokenizer.get_vocab().values(), end_id) + 1
    return Vocabulary(
        spark.sparkContext.broadcast(definition), vocab_size, end_id, wordwise
    )


def _tokenizer(definition: str) -> tokenizers.Tokenizer:
    tokenizer = tokenizers.Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _find_word_starts(data: np.ndarray) -> np.ndarray:
    """Flag safe token boundaries: a space or newline after a visible character, or a period or comma after a letter."""
    is_visible = data - np.uint8(0x21) <= 0x7E - 0x21
    is_letter = (data | np.uint8(0x20)) - np.uint8(ord("a")) < 26
    # Two-byte UTF-8 characters from U+00C0 onward are never whitespace.
    is_visible[1:] |= data[:-1] - np.uint8(0xC3) <= 0xDF - 0xC3
    is_space = (data == ord(" ")) | (data == ord("\n"))
    is_punct = (data == ord(".")) | (data == ord(","))
    return np.concatenate(
        [[False], (is_visible[:-1] & is_space[1:]) | (is_letter[:-1] & is_punct[1:])]
    )


class _Encoder:
    """Per-task batch encoder with a size-bounded cache of token IDs by word."""

    def __init__(self, tokenizer: tokenizers.Tokenizer, end_id: int, wordwise: bool):
        self._tokenizer = tokenizer
        self._wordwise = wordwise
        self._end = np.array([end_id], ID_TYPE).tobytes()
        self._known: dict[str, bytes] = {}
        self._known_bytes = 0
        self._is_plain = re.compile(f" ?[{_LATIN_LETTERS}]+").fullmatch
        self._spelling = [chr(code) for code in range(ord(max(_LATIN_LETTERS)) + 1)]
        for letter in _LATIN_LETTERS:
            self._spelling[ord(letter)] = self._as_the_model_sees(letter)
        self._spelling[ord(" ")] = self._as_the_model_sees(" a").removesuffix(
            self._spelling[ord("a")]
        )

    def _as_the_model_sees(self, text: str) -> str:
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        text = text if normalizer is None else normalizer.normalize_str(text)
        return (
            text
            if pre_tokenizer is None
            else "".join(piece for piece, _ in pre_tokenizer.pre_tokenize_str(text))
        )

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        texts = TextBuffer(column)
        is_word_start = (
            _find_word_starts(texts.data)
            if self._wordwise
            else np.zeros(len(texts.data), bool)
        )
        is_word_start[texts.bounds[:-1]] = is_word_start[texts.bounds[1:] - 1] = True
        word_offsets = np.append(np.flatnonzero(is_word_start), len(is_word_start))
        words = binary_column(texts.data, word_offsets).dictionary_encode()

        word_ids = self._ids_of(
            words.dictionary.cast(pa.large_string())
            .to_numpy(zero_copy_only=False)
            .tolist()
        )
        # The newline appended to each text is a separate word; map it to the end-of-document ID.
        indices = words.indices.to_numpy().copy()
        doc_starts = np.searchsorted(word_offsets, texts.bounds)
        indices[doc_starts[1:] - 1] = len(word_ids)
        ids, offsets = flatten_binary_column(
            pa.array([*word_ids, self._end], pa.large_binary()).take(indices), ID_TYPE
        )
        return ids, offsets[doc_starts]

    def _ids_of(self, words: list[str]) -> list[bytes]:
        if self._known_bytes > _CACHE_BYTES:
            # Evict the newer half of the cache, since frequent words tend to be cached first.
            self._known = dict(islice(self._known.items(), len(self._known) // 2))
            self._known_bytes = sum(
                len(word) + len(ids) + _CACHE_ENTRY_BYTES
                for word, ids in self._known.items()
            )
        cache = self._known
        model_tokenize = self._tokenizer.model.tokenize
        full_encode = self._tokenizer.encode
        encoded_words = list(map(cache.get, words))
        for index in [index for index, ids in enumerate(encoded_words) if ids is None]:
            word = words[index]
            # Plain Latin words are never pre-split, so skip normalization and pre-tokenization, which dominate runtime.
            if self._wordwise and self._is_plain(word):
                ids = [
                    token.id for token in model_tokenize(word.translate(self._spelling))
                ]
            else:
                ids = full_encode(word, add_special_tokens=False).ids
            encoded_words[index] = cache[word] = array("I", ids).tobytes()
            self._known_bytes += (
                len(word) + ID_TYPE.itemsize * len(ids) + _CACHE_ENTRY_BYTES
            )
        return encoded_words


def encode_batches(
    batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Yield each batch with its flattened token IDs and document offsets. Each document ends with ``end_id``."""
    encoder = None
    for batch in batches:
        encoder = encoder or _Encoder(
            _tokenizer(vocabulary.definition.value),
            vocabulary.end_id,
            vocabulary.wordwise,
        )
        yield batch, *encoder.encode(batch["text"])


def with_token_counts(docs_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add or replace ``n_tokens``. It includes the end-of-document token, so null or empty text counts as 1."""

    def count_tokens(batches: Iterator[pa.RecordBatch]):
        return (
            [np.diff(offsets)] for _, _, offsets in encode_batches(batches, vocabulary)
        )

    return with_text_columns(
        docs_df, count_tokens, "n_tokens bigint", TOKEN_SLICE_BYTES
    )
