"""Resolve the months that a drift run compares against its base month.

A window is a start month plus a number of additional months; only months after the base are compared. The logic
is implemented twice: in Python for a single job's arguments, and as column expressions for a table of requests.
"""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidegauge.functions.common import ColumnOrName, as_column
from tidegauge.functions.dates import month_from_number, month_index

# Default window for requests that do not specify one.
DEFAULT_START = "202304"
DEFAULT_FURTHER_MONTHS = 24

_VALID_MONTH_PATTERN = "^(?!0000)[0-9]{4}(?:0[1-9]|1[0-2])"
_DECEMBER_9999 = 9999 * 12 + 11


def _parse_month_index(month: int | str) -> int:
    month_str = str(month)
    if not re.match(_VALID_MONTH_PATTERN, month_str):
        raise ValueError(f"{month!r} does not start with a real yyyyMM month")
    return int(month_str[:4]) * 12 + int(month_str[4:6]) - 1


def list_compare_months(
    base_month: int,
    start_month: int | str = DEFAULT_START,
    additional_months: int = DEFAULT_FURTHER_MONTHS,
) -> list[int]:
    """List the window's months after ``base_month``, in order. Only the yyyyMM prefix of ``start_month`` is used."""
    first_index = max(
        _parse_month_index(start_month), _parse_month_index(base_month) + 1
    )
    last_index = min(
        _parse_month_index(start_month) + additional_months, _DECEMBER_9999
    )
    return [
        index // 12 * 100 + index % 12 + 1
        for index in range(first_index, last_index + 1)
    ]


def compare_months(
    base_month: ColumnOrName, start_month: ColumnOrName, additional_months: ColumnOrName
) -> Column:
    """Return an array of the window's months after ``base_month``, or null if ``start_month`` is invalid.

    A null ``start_month`` or ``additional_months`` falls back to its default.
    """
    start_str = F.coalesce(as_column(start_month).cast("string"), F.lit(DEFAULT_START))
    start_index = month_index(start_str.substr(1, 6).try_cast("bigint"))
    first_index = F.greatest(start_index, month_index(base_month) + 1)
    last_index = F.least(
        start_index + F.coalesce(additional_months, F.lit(DEFAULT_FURTHER_MONTHS)),
        F.lit(_DECEMBER_9999),
    )
    months = F.when(
        first_index <= last_index,
        F.transform(F.sequence(first_index, last_index), month_from_number),
    )
    return F.when(start_str.rlike(_VALID_MONTH_PATTERN), months.otherwise(F.array()))


def comparison_name(base_month: Column, compare_month: Column) -> Column:
    """Build the name a comparison is stored under, such as ``psi_202305_202306``."""
    return F.concat_ws(
        "_", F.lit("psi"), base_month.cast("string"), compare_month.cast("string")
    )
