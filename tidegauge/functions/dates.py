"""Date arithmetic on string or numeric month keys (yyyyMM) and day keys (yyyyMMdd).

Parsing is strict: keys must be unpadded ASCII digits forming a valid month or date in the year 1000 or later.
Invalid keys return null, as do results outside the years 1000 to 9999. ``pattern`` is a Spark datetime pattern;
pass ``None`` to return a date instead of a string.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidegauge.functions.common import ColumnOrName, as_column

DAY_KEY = "yyyyMMdd"
MONTH_KEY = "yyyyMM"
ISO_DAY = "yyyy-MM-dd"

_MONTH_PATTERN = "^[1-9][0-9]{3}(?:0[1-9]|1[0-2])"
_FIRST_DAY, _LAST_DAY = "1000-01-01", "9999-12-31"


def month_start(key: ColumnOrName) -> Column:
    """Return the first day of the month in the key's yyyyMM prefix, ignoring any trailing characters."""
    key_str = as_column(key).cast("string")
    iso_month = F.concat_ws("-", key_str.substr(1, 4), key_str.substr(5, 2))
    return F.when(key_str.rlike(_MONTH_PATTERN), iso_month.try_cast("date"))


def parse_day_key(key: ColumnOrName) -> Column:
    """Parse a day key as a date. Month keys return null."""
    key_str = as_column(key).cast("string")
    iso_date = F.concat_ws(
        "-", key_str.substr(1, 4), key_str.substr(5, 2), key_str.substr(7, 2)
    )
    return F.when(
        key_str.rlike(_MONTH_PATTERN + r"[0-9]{2}\z"), iso_date.try_cast("date")
    )


def parse_date_key(key: ColumnOrName) -> Column:
    """Parse a day or month key as a date. Month keys resolve to the first day of the month."""
    return F.when(
        F.length(as_column(key).cast("string")) == 6, month_start(key)
    ).otherwise(parse_day_key(key))


def format_day(date: Column, pattern: str | None = DAY_KEY) -> Column:
    """Format a date as a string. Month and day keys are computed arithmetically to avoid time zone conversion."""
    month_key = F.year(date) * 100 + F.month(date)
    expr_by_pattern = {
        ISO_DAY: date,
        MONTH_KEY: month_key,
        DAY_KEY: month_key * 100 + F.dayofmonth(date),
    }
    if pattern is None:
        result = date
    else:
        result = (
            expr_by_pattern[pattern].cast("string")
            if pattern in expr_by_pattern
            else F.date_format(date, pattern)
        )
    # Keep both references to the date outside any branch so subexpression elimination evaluates it only once.
    in_range = (
        F.least(F.datediff(date, F.lit(_FIRST_DAY)), F.datediff(F.lit(_LAST_DAY), date))
        >= 0
    )
    return F.when(in_range, result)


def shift_days(
    key: ColumnOrName, days: Column | int = 0, pattern: str | None = DAY_KEY
) -> Column:
    """Add ``days`` to a day key. Negative values shift backward."""
    return format_day(F.date_add(parse_day_key(key), days), pattern)


def shift_months(
    key: ColumnOrName, months: Column | int = 0, pattern: str | None = MONTH_KEY
) -> Column:
    """Truncate a month or day key to its month and add ``months``. Negative values shift backward."""
    return format_day(F.add_months(month_start(key), months), pattern)


def month_of(key: ColumnOrName) -> Column:
    """Extract the month key from a month or day key."""
    return F.when(
        parse_date_key(key).isNotNull(), as_column(key).cast("string").substr(1, 6)
    )


def in_month_range(key: ColumnOrName, start_month: int, end_month: int) -> Column:
    """Match string keys from ``start_month`` to ``end_month`` inclusive, using a range that allows predicate pushdown."""
    return (as_column(key) >= str(start_month)) & (as_column(key) < str(end_month + 1))


def month_end(key: ColumnOrName, pattern: str | None = DAY_KEY) -> Column:
    """Return the last day of the month for a month or day key."""
    return format_day(F.last_day(parse_date_key(key)), pattern)


def last_weekday(
    key: ColumnOrName, day_of_week: Column | int = 0, pattern: str | None = DAY_KEY
) -> Column:
    """Return the last occurrence of ``day_of_week`` in the month (1 = Monday, 6 = Saturday, 0 or 7 = Sunday)."""
    last_day = F.last_day(parse_date_key(key))
    return format_day(
        F.date_sub(
            last_day, F.pmod(F.dayofweek(last_day) - 1 - day_of_week, 7).cast("int")
        ),
        pattern,
    )


def days_after_month_end(key: ColumnOrName, timestamp: ColumnOrName) -> Column:
    """Count calendar days from the end of the key's month to ``timestamp``; negative if ``timestamp`` is earlier."""
    return F.datediff(as_column(timestamp).cast("date"), F.last_day(month_start(key)))


def month_index(month_key: ColumnOrName) -> Column:
    """Convert a numeric month key to months since year 0, for use in month arithmetic."""
    return F.floor(as_column(month_key) / 100) * 12 + as_column(month_key) % 100 - 1


def month_from_number(number: Column) -> Column:
    """Convert a month index to a numeric month key. Inverse of :func:`month_index`."""
    return F.floor(number / 12) * 100 + number % 12 + 1


def shift_month_key(month_key: ColumnOrName, months: Column | int) -> Column:
    """Add ``months`` to a numeric month key that is known to be valid, such as a partition value."""
    return month_from_number(month_index(month_key) + months)
