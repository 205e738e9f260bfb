"""Parse sparse feature strings: space-delimited ``key:value`` tokens with arbitrary string keys.

A token with exactly one colon is a pair. Pairs whose value is not a finite decimal are skipped, and the rest
are deduplicated by key, keeping the last occurrence. Sparse vectors omit zeros, so an explicit zero is stored as
a small sentinel value to distinguish it from a missing key. All expressions are row-level and need no shuffle.
"""

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidegauge.functions.common import ColumnOrName, as_column, bind, is_finite

TEXT = "libsvm_feature"
KEY = "feature_key"

# Literals recognized as an explicit zero, and their sentinel value. Other forms of zero are treated as missing.
ZERO_SPELLINGS = ("0", "0.0")
EXPLICIT_ZERO = 0.000001

_NUMBER = r"[+-]?+(?:[0-9]++(?:\.[0-9]*+)?+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+"
_ANY_PAIR = r"(?<![^ ])([^ :]*+):[^ :]*+(?![^ ])"
_NUMERIC_PAIR = rf"(?<![^ ])[^ :]*+:{_NUMBER}(?![^ ])"


def _text_or_empty(text: ColumnOrName) -> Column:
    return F.coalesce(text, F.lit(""))


def _parse_key(pair: Column) -> Column:
    return F.substring_index(pair, ":", 1)


def _parse_value(pair: Column) -> Column:
    raw_value = F.substring_index(pair, ":", -1)
    return F.when(raw_value.isin(*ZERO_SPELLINGS), EXPLICIT_ZERO).otherwise(
        raw_value.try_cast("double")
    )


def _is_last_of_key(sorted_pairs: Column, index: Column) -> Column:
    return ~F.get(sorted_pairs, index + 1)[KEY].eqNullSafe(
        F.get(sorted_pairs, index)[KEY]
    )


def _has_duplicate_keys(pairs: Column) -> Column:
    return F.size(F.array_distinct(pairs[KEY])) < F.size(pairs)


def distinct_keys(text: ColumnOrName) -> Column:
    """Return the distinct keys of all pairs, including pairs with invalid values."""
    return F.array_distinct(
        F.regexp_extract_all(_text_or_empty(text), F.lit(_ANY_PAIR), 1)
    )


def entries(text: ColumnOrName) -> Column:
    """Parse non-missing features into ``(feature_key, value)`` structs. Only rows with duplicate keys are sorted."""

    def make_entry(key: Column, value: Column) -> Column:
        return F.struct(key.alias(KEY), value.alias("value"))

    def deduplicate_by_key(pairs: Column) -> Column:
        finite_pairs = F.filter(pairs, lambda pair: is_finite(pair["value"]))
        indexed_pairs = F.transform(
            finite_pairs,
            lambda pair, index: F.struct(
                pair[KEY].alias(KEY), index, pair.alias("pair")
            ),
        )
        return bind(
            F.sort_array(indexed_pairs),
            lambda arr: F.filter(arr, lambda _, i: _is_last_of_key(arr, i)),
        )["pair"]

    def filter_valid_pairs(pairs: Column) -> Column:
        deduplicated = F.when(
            _has_duplicate_keys(pairs), deduplicate_by_key(pairs)
        ).otherwise(pairs)
        return F.filter(
            deduplicated, lambda pair: (pair["value"] != 0) & is_finite(pair["value"])
        )

    tokens = F.regexp_extract_all(_text_or_empty(text), F.lit(_NUMERIC_PAIR), 0)
    return bind(
        F.transform(
            tokens, lambda token: make_entry(_parse_key(token), _parse_value(token))
        ),
        filter_valid_pairs,
    )


def rejected_tokens(text: ColumnOrName) -> Column:
    """Return the non-empty tokens rejected by :func:`entries`, as ``(token_no, token, reason)`` structs.

    The reasons are ``no_colon``, ``many_colons``, ``bad_value`` and ``overwritten``.
    """

    def parse_token(token: Column, index: Column) -> Column:
        is_valid = token.rlike(rf"^[^:]*+:{_NUMBER}\z") & is_finite(_parse_value(token))
        return F.struct(
            F.when(is_valid, _parse_key(token)).alias(KEY),
            index.alias("token_no"),
            token.alias("token"),
        )

    def find_rejected(items: Column) -> Column:
        malformed = F.filter(
            items, lambda item: item[KEY].isNull() & (item["token"] != "")
        )
        sorted_pairs = F.sort_array(F.filter(items, lambda item: item[KEY].isNotNull()))
        overwritten = bind(
            sorted_pairs,
            lambda arr: F.filter(arr, lambda _, i: ~_is_last_of_key(arr, i)),
        )
        return F.when(
            _has_duplicate_keys(items), F.concat(malformed, overwritten)
        ).otherwise(malformed)

    def add_reason(item: Column) -> Column:
        reason = (
            F.when(item[KEY].isNotNull(), "overwritten")
            .when(~item["token"].contains(":"), "no_colon")
            .when(item["token"].rlike(":[^:]*+:"), "many_colons")
            .otherwise("bad_value")
        )
        return F.struct(
            item["token_no"].alias("token_no"),
            item["token"].alias("token"),
            reason.alias("reason"),
        )

    return F.transform(
        bind(
            F.transform(F.split(_text_or_empty(text), " "), parse_token), find_rejected
        ),
        add_reason,
    )


def ml_vector(
    size: Column | int, indices: ColumnOrName, values: ColumnOrName
) -> Column:
    """Build a Spark ML sparse vector from ascending ``indices`` and their ``values``.

    Spark cannot cast a struct to a vector but can parse one from JSON, which avoids a Python UDF.
    """
    vector_struct = F.struct(
        F.lit(0).alias("type"),
        F.lit(size).alias("size"),
        as_column(indices).alias("indices"),
        as_column(values).alias("values"),
    )
    return F.from_json(
        F.to_json(F.struct(vector_struct.alias("vector"))),
        StructType().add("vector", VectorUDT()),
    )["vector"]
