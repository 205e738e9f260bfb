"""Reference DuckDB SQL for the calendar queries."""

from tidegauge.plans.shared_sql import (
    DATE_OR_MONTH,
    PARSED_DATE,
    LOAD_DELAY_DAYS,
    MONTH_START,
    parse_date_sql,
)


def _format_date_sql(date_expr: str, pattern: str) -> str:
    return f"CASE WHEN year({date_expr}) BETWEEN 1000 AND 9999 THEN strftime({date_expr}, '{pattern}') END"


SHIFT_DAY_KEYS = f"""
SELECT score_id, date_key, {_format_date_sql("d - 7", "%Y%m%d")} AS week_before,
       {_format_date_sql("d + 90", "%Y-%m-%d")} AS outcome_day
FROM (SELECT *, {PARSED_DATE} AS d FROM model_scores)
"""

_MONTH = parse_date_sql("(left(date_key, 6) || '01')")

SHIFT_MONTH_KEYS = f"""
SELECT score_id, date_key, {_format_date_sql("d", "%Y%m")} AS this_month,
       {_format_date_sql("d + to_months(1)", "%Y%m")} AS next_month,
       {_format_date_sql("d - to_months(13)", "%Y%m")} AS earlier_month
FROM (SELECT *, {_MONTH} AS d FROM model_scores)
"""

DATE_KEY_MONTH_END = f"""
SELECT score_id, date_key, strftime(last_day({DATE_OR_MONTH}), '%Y%m%d') AS month_end FROM model_scores
"""

MONTH_LAST_DAY = f"""
SELECT source, ds, strftime(last_day({MONTH_START}), '%Y%m%d') AS last_day_key,
       last_day({MONTH_START}) AS last_day_date, count(*) AS row_count,
       count(*) FILTER ({LOAD_DELAY_DAYS} > 5) AS late_rows, max({LOAD_DELAY_DAYS})::INTEGER AS max_delay_days
FROM packed_features GROUP BY source, ds
"""

MONTH_LAST_WEEKDAY = f"""
WITH last_week AS (
    SELECT closing - unnest([0, 1, 2, 3, 4, 5, 6]) AS d
    FROM (SELECT DISTINCT last_day({DATE_OR_MONTH}) AS closing FROM model_scores) WHERE closing IS NOT NULL
),
days AS (
    SELECT strftime(d, '%Y%m') AS month_key, strftime(d, '%Y%m%d') AS day_key,
           unnest(list_distinct([dayofweek(d), isodow(d)]))::INTEGER AS day_of_week
    FROM last_week
)
SELECT month_key, day_of_week, day_key, count(date_key) AS score_rows
FROM days LEFT JOIN model_scores ON date_key = day_key GROUP BY ALL
"""
