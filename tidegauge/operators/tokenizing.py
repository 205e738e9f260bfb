"""Tokenizers: functions that replace a DataFrame's ``text`` column with array columns such as ``input_ids``."""

import re
from collections.abc import Callable, Iterator, Mapping, Sequence
from itertools import groupby
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidegauge.cluster import materialize
from tidegauge.operators.lookup import get_broadcast_limit, join_lookup, size_in_bytes

UNKNOWN_TOKEN = 0
START_TOKEN = 1

Tokenizer = Callable[[DataFrame], DataFrame]
BatchEncoder = Callable[[list[str]], Mapping[str, Sequence[Sequence[int]]]]

_TOKEN_LIST_TYPE = pa.list_(pa.int32())

# Limit nesting because Python compiles regexes recursively.
_MAX_NESTING_DEPTH = 50


def piece_tokenizer(pieces: DataFrame) -> Tokenizer:
    """Build a greedy longest-match tokenizer from a vocabulary of ``piece, token_code``.

    Each line is encoded as the start token followed, left to right, by the ID of the longest matching piece, or the
    unknown token for an unmatched character. The text is not normalised, split into words or truncated. A vocabulary
    within the broadcast limit is sent to the tasks as a single regex; a larger one is joined.
    """
    vocab_df = pieces.filter(F.col("piece") != "").select("piece", "token_code")
    vocab_bytes, max_piece_len = vocab_df.agg(
        size_in_bytes(vocab_df), F.max(F.length("piece"))
    ).first()
    piece_to_id = (
        dict(vocab_df.collect())
        if vocab_bytes <= get_broadcast_limit(pieces.sparkSession)
        else None
    )

    def tokenize(df: DataFrame) -> DataFrame:
        df = df.fillna("", ["text"])
        tokenized_df = (
            _tokenize_by_join(df, vocab_df, max_piece_len or 1, vocab_bytes)
            if piece_to_id is None
            else _tokenize_by_regex(df, piece_to_id)
        )
        return tokenized_df.drop("text").withColumn(
            "attention_mask", F.array_repeat(F.lit(1), F.size("input_ids"))
        )

    return tokenize


def _build_trie_patterns(pieces: list[str], depth: int = 0) -> list[str]:
    """Build trie-structured regex patterns from sorted pieces, matching the longest piece in a single traversal."""
    if depth == _MAX_NESTING_DEPTH:
        return [re.escape(piece) for piece in sorted(pieces, key=len, reverse=True)]
    patterns = []
    for _, group in groupby(pieces, key=lambda piece: piece[0]):
        group_pieces = list(group)
        prefix = commonprefix(group_pieces)
        suffixes = _build_trie_patterns(
            [piece[len(prefix) :] for piece in group_pieces if piece != prefix],
            depth + 1,
        )
        quantifier = "?" if group_pieces[0] == prefix else ""
        patterns.append(
            re.escape(prefix)
            + (f"(?:{'|'.join(suffixes)}){quantifier}" if suffixes else "")
        )
    return patterns


def _tokenize_by_regex(df: DataFrame, piece_to_id: dict[str, int]) -> DataFrame:
    pattern = "|".join([*_build_trie_patterns(sorted(piece_to_id)), "."])

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        split = re.compile(pattern, re.DOTALL).findall
        get_id = piece_to_id.get
        ids = [
            [START_TOKEN] + [get_id(piece, UNKNOWN_TOKEN) for piece in split(text)]
            for text in texts.to_pylist()
        ]
        return pa.array(ids, _TOKEN_LIST_TYPE)

    return df.withColumn("input_ids", encode("text"))


def _tokenize_by_join(
    df: DataFrame, vocab_df: DataFrame, max_piece_len: int, vocab_bytes: int
) -> DataFrame:
    """Join to find the longest piece at each offset of each distinct text, then select matches left to right."""
    digest = F.sha2("text", 256)
    texts = df.select("text").distinct().filter(F.col("text") != "")
    chars_df = texts.select(
        digest.alias("_digest"),
        F.regexp_extract_all("text", F.lit("(?s)."), 0).alias("letters"),
    )
    max_width = F.least(F.lit(max_piece_len), F.size("letters") - F.col("at") + 1)
    candidates = (
        chars_df.withColumn("at", F.explode(F.sequence(F.lit(1), F.size("letters"))))
        .withColumn("width", F.explode(F.sequence(F.lit(1), max_width)))
        .select(
            "_digest",
            "at",
            "width",
            F.array_join(F.slice("letters", "at", "width"), "").alias("piece"),
        )
    )
    matches = (
        join_lookup(candidates, vocab_df, ["piece"], "left", vocab_bytes)
        .filter(F.isnotnull("token_code") | (F.col("width") == 1))
        .fillna(UNKNOWN_TOKEN, ["token_code"])
        .groupBy("_digest", "at")
        .agg(
            F.max("width").alias("width"), F.max_by("token_code", "width").alias("code")
        )
        .groupBy("_digest")
        .agg(
            F.sort_array(F.collect_list(F.struct("at", "width", "code"))).alias(
                "matches"
            )
        )
    )

    @F.arrow_udf("array<int>")
    def select_tokens(width_lists: pa.Array, id_lists: pa.Array) -> pa.Array:
        token_lists = []
        for widths, ids in zip(width_lists.to_pylist(), id_lists.to_pylist()):
            offset, tokens = 0, [START_TOKEN]
            while offset < len(widths):
                tokens.append(ids[offset])
                offset += widths[offset]
            token_lists.append(tokens)
        return pa.array(token_lists, _TOKEN_LIST_TYPE)

    tokenized_df = materialize(
        matches.select(
            "_digest", select_tokens("matches.width", "matches.code").alias("input_ids")
        )
    )
    joined_df = join_lookup(
        df.withColumn("_digest", digest), tokenized_df, ["_digest"]
    ).drop("_digest")
    return joined_df.withColumn(
        "input_ids", F.coalesce("input_ids", F.lit([START_TOKEN]))
    )


def pretrained_tokenizer(load_encoder: Callable[[], BatchEncoder]) -> Tokenizer:
    """Build a tokenizer from a user-supplied model, keeping every array column that it returns.

    ``load_encoder`` runs once on the driver to infer the columns, then once per task. It returns a callable that maps
    a list of texts to named lists of token lists, matching the Hugging Face tokenizer interface.
    """
    names = list(load_encoder()([""]))

    @F.arrow_udf(", ".join(f"`{name}` array<int>" for name in names))
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = load_encoder()
        for texts in batches:
            encoded = encoder(texts.fill_null("").to_pylist())
            yield pa.StructArray.from_arrays(
                [pa.array(encoded[name], _TOKEN_LIST_TYPE) for name in names], names
            )

    def tokenize(df: DataFrame) -> DataFrame:
        return (
            df.withColumn("_tokens", encode("text"))
            .select("*", "_tokens.*")
            .drop("text", "_tokens")
        )

    return tokenize


def encoder_from_json(definition: str) -> BatchEncoder:
    """An encoder from the text of a ``tokenizer.json`` file, without truncation or padding.

    It needs the optional ``tokenizers`` package.
    """
    import tokenizers

    model = tokenizers.Tokenizer.from_str(definition)
    model.no_truncation()
    model.no_padding()

    def encode(texts: list[str]) -> dict[str, list[list[int]]]:
        encoded = model.encode_batch_fast(texts)
        return {
            "input_ids": [e.ids for e in encoded],
            "attention_mask": [e.attention_mask for e in encoded],
        }

    return encode
