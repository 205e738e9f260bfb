"""Tests for month and day keys and drift comparison windows."""

import calendar
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from tests.support import evaluate
from tidegauge.functions import dates
from tidegauge.functions.month_windows import compare_months, list_compare_months

BAD_KEYS = [
    None,
    "",
    "202313",
    "202300",
    "099912",
    " 202301",
    "2023-01",
    "２０２３０１",
    "abcdef",
]


def test_shift_days_uses_proleptic_gregorian_calendar(spark):
    days = [
        start + timedelta(n)
        for start in (date(1582, 9, 1), date(2023, 12, 1))
        for n in range(100)
    ]
    shifted = evaluate(
        spark,
        "key string",
        [f"{day:%Y%m%d}" for day in days],
        dates.shift_days("key", -31),
    )
    assert shifted == [f"{day - timedelta(31):%Y%m%d}" for day in days]


@pytest.mark.parametrize(
    ("pattern", "expected"),
    [
        ("yyyyMMdd", "20240229"),
        ("yyyy-MM-dd", "2024-02-29"),
        ("dd/MM/yy", "29/02/24"),
        (None, date(2024, 2, 29)),
    ],
)
def test_numeric_keys_and_output_patterns(spark, pattern, expected):
    assert evaluate(
        spark, "key bigint", [20240301], dates.shift_days("key", -1, pattern)
    ) == [expected]


def test_shift_months_parses_yyyymm_prefix_and_crosses_years(spark):
    rows = [
        ("202412", 0),
        ("202412", 1),
        ("202401", -13),
        ("20230229", 0),
        ("999912", 1),
        ("100001", -1),
    ]
    shifted = evaluate(
        spark,
        "key string, months int",
        rows,
        dates.shift_months("key", F.col("months")),
    )
    assert shifted == ["202412", "202501", "202212", "202302", None, None]


def test_month_end_accepts_only_valid_month_and_day_keys(spark):
    keys = [
        "202402",
        "202302",
        "20230215",
        "19000201",
        "20230229",
        "2023021",
        "202302\n",
    ]
    expected = ["20240229", "20230228", "20230228", "19000228", None, None, None]
    assert evaluate(spark, "key string", keys, dates.month_end("key")) == expected


def test_last_weekday_of_every_month_in_a_year(spark):
    def find_last_weekday(month: int, day_of_week: int) -> str:
        days = (
            date(2024, month, day)
            for day in range(calendar.monthrange(2024, month)[1], 0, -1)
        )
        return next(
            f"{day:%Y%m%d}" for day in days if day.isoweekday() % 7 == day_of_week % 7
        )

    rows = [
        (202400 + month, day_of_week)
        for month in range(1, 13)
        for day_of_week in range(8)
    ]
    actual = evaluate(
        spark, "key int, day int", rows, dates.last_weekday("key", F.col("day"))
    )
    assert actual == [
        find_last_weekday(key % 100, day_of_week) for key, day_of_week in rows
    ]


@pytest.mark.parametrize(
    "function",
    [
        dates.shift_days,
        dates.shift_months,
        dates.month_of,
        dates.month_end,
        dates.last_weekday,
    ],
)
def test_invalid_keys_return_null(spark, function):
    assert evaluate(spark, "key string", BAD_KEYS, function("key")) == [None] * len(
        BAD_KEYS
    )


def test_window_includes_only_months_after_base_month(spark):
    expected_by_window = {
        (202305, "202304", 3): [202306, 202307],
        (202305, "20231115", 2): [202311, 202312, 202401],
        (202305, "202306", 0): [202306],
        (202305, "202306", -1): [],
        (202305, "202301", 4): [],
        (202305, "999911", 2**31 - 1): [999911, 999912],
    }
    months_col = compare_months("base", "start", "further")
    assert evaluate(
        spark,
        "base bigint, start string, further int",
        list(expected_by_window),
        months_col,
    ) == [*expected_by_window.values()]
    assert [list_compare_months(*window) for window in expected_by_window] == [
        *expected_by_window.values()
    ]


def test_list_compare_months_rejects_invalid_start_month():
    with pytest.raises(ValueError, match="real yyyyMM"):
        list_compare_months(202305, "2023-06")
