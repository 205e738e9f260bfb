"""Parse packed feature strings: ``_``-delimited numbers, where field i holds the feature ``num{i}``."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidegauge.functions.common import ColumnOrName, as_column

SEPARATOR = "_"
NAME_PREFIX = "num"

_WITH_INTEGER_PART = r"^\s*+[+-]?+[0-9]++(?:\.[0-9]*+)?+\s*+\z"
_FRACTION_ONLY = r"^\s*+[+-]?+\.[0-9]*+\s*+\z"


def split_fields(features: ColumnOrName) -> Column:
    """Split a packed string into fields, keeping blank and trailing ones."""
    return F.split(features, SEPARATOR)


def field_count(features: ColumnOrName) -> Column:
    """Count fields without splitting. An empty string has one field; null input returns null."""
    return (
        F.octet_length(features)
        - F.octet_length(F.replace(features, F.lit(SEPARATOR)))
        + 1
    )


def parse_int(field: ColumnOrName) -> Column:
    """Parse a plain decimal as a 32-bit integer, truncating toward zero.

    Blanks, non-numeric text, scientific notation and overflows return null regardless of ANSI mode. Regexes and failed
    casts are slow, so blanks and short digit strings, which make up nearly all fields, take a fast path avoiding both.
    """
    text = as_column(field)
    num_bytes = F.octet_length(text)
    integer_part = F.substring_index(text, ".", 1)
    is_all_digits = F.octet_length(F.ltrim(text, F.lit(string.digits))) == 0
    may_fit_int32 = (num_bytes <= 9) | (
        F.abs(integer_part.try_cast("double")) <= 2.0**31
    )
    return (
        F.when(
            num_bytes <= 1,
            F.when((text >= "0") & (text <= "9"), text.try_cast("int")).when(
                text == ".", 0
            ),
        )
        .when((num_bytes <= 9) & is_all_digits, text.try_cast("int"))
        .when(
            text.rlike(_WITH_INTEGER_PART) & may_fit_int32, integer_part.try_cast("int")
        )
        .when(text.rlike(_FRACTION_ONLY), 0)
    )


def is_blank(field: ColumnOrName) -> Column:
    """Return true if the field is empty or contains only ASCII whitespace."""
    text = as_column(field)
    return (text == "") | ((text < "!") & text.rlike(r"^\s+\z"))


def feature_values(features: ColumnOrName) -> Column:
    """Parse a packed string into an integer array, with null for each unparseable field."""
    return F.transform(split_fields(features), parse_int)


def feature_name(position: ColumnOrName = "position") -> Column:
    """Return the feature name for a field position, aliased to ``feature_index``."""
    return F.concat(F.lit(NAME_PREFIX), as_column(position).cast("string")).alias(
        "feature_index"
    )


def feature_position(name: ColumnOrName = "feature_index") -> Column:
    """Extract the ``position`` column from a name built by :func:`feature_name`; null for any other name."""
    digits = F.regexp_extract(name, rf"^{NAME_PREFIX}(0|[1-9][0-9]*)\z", 1)
    return digits.try_cast("int").alias("position")
