"""DuckDB SQL fragments shared by the reference queries.

They implement each rule directly, using full-partition windows and sorted lists, and are meant for small data only.
"""


def parse_int_sql(field: str) -> str:
    """Build SQL that parses a packed field as a 32-bit integer, or null if it is invalid."""
    trimmed = rf"regexp_replace({field}, '^[ \t\n\v\f\r]+|[ \t\n\v\f\r]+$', '', 'g')"
    return rf"""CASE WHEN regexp_full_match({trimmed}, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]*)')
        THEN try_cast(regexp_replace({trimmed}, '^([+-]?)([0-9]*).*$', '\10\2') AS INTEGER) END"""


def explode_fields_sql(relation: str) -> str:
    """Build SQL that explodes packed features into rows with ``i``, ``feature_index``, ``field`` and ``value``."""
    return f"""(
    SELECT * EXCLUDE (features), 'num' || i AS feature_index, {parse_int_sql("field")} AS value
    FROM (
        SELECT *, unnest(string_split(features, '_')) AS field,
               generate_subscripts(string_split(features, '_'), 1) - 1 AS i
        FROM {relation}
    ))"""


EXPLODED_FIELDS = explode_fields_sql("packed_features")

FIELD_COUNT = "len(string_split(features, '_'))::INTEGER"


def bin_index_sql(value: str, boundaries: str) -> str:
    """Build SQL for the bin index: the number of boundaries <= ``value``."""
    return (
        f"len(list_filter({boundaries}, lambda edge: edge::DOUBLE <= {value}::DOUBLE))"
    )


def bin_label_sql(value: str, boundaries: str) -> str:
    return f"""CASE WHEN {value} IS NULL OR {boundaries} IS NULL THEN 'Missing'
        ELSE 'bin_' || {bin_index_sql(value, boundaries)} END"""


def deciles_sql(relation: str, group_keys: str, value: str = "value") -> str:
    """Build SQL that computes ``value_count`` and exact ``deciles`` per group."""
    return f"""(
    SELECT {group_keys}, n AS value_count,
           CASE WHEN n = 0 THEN [] ELSE list_transform(range(1, 10), lambda j: ordered[(j * n + 9) // 10]) END
               AS deciles
    FROM (
        SELECT {group_keys}, count({value}) AS n, list({value} ORDER BY {value} NULLS LAST) AS ordered
        FROM {relation} GROUP BY {group_keys}
    ))"""


def bin_ratios_sql(relation: str, group_keys: str) -> str:
    """Build SQL that computes ``cnt``, ``all_cnt`` and ``ratio`` per group and ``bin``."""
    return f"""(
    SELECT {group_keys}, bin, count(*) AS cnt, (sum(count(*)) OVER (PARTITION BY {group_keys}))::BIGINT AS all_cnt,
           cnt / all_cnt AS ratio
    FROM {relation} GROUP BY {group_keys}, bin)"""


PSI_TERM = "(b.ratio - m.ratio) * ln(b.ratio / m.ratio)"


def auc_ks_sql(relation: str, group_keys: str, score: str = "score") -> str:
    """Build SQL for ``positives``, ``negatives``, rank-sum ``auc``, ``ks`` and ``ks_threshold`` per group."""
    return f"""(
    SELECT {group_keys}, p::BIGINT AS positives, n::BIGINT AS negatives,
           p > 0 AND n > 0 AND min(s) < max(s) AS judged,
           CASE WHEN judged THEN (sum(label * mid_rank) - p * (p + 1) / 2) / (p * n) ELSE 0 END AS auc,
           CASE WHEN judged THEN max(tp * n - fp * p) / (p * n) ELSE -1 END AS ks,
           CASE WHEN judged THEN first(s ORDER BY tp * n - fp * p DESC, s DESC) END AS ks_threshold
    FROM (
        SELECT {group_keys}, label, {score} AS s,
               sum(label) OVER whole AS p, sum(1 - label) OVER whole AS n,
               (rank() OVER upward + count(*) OVER upward) / 2 AS mid_rank,
               sum(label) OVER downward AS tp, sum(1 - label) OVER downward AS fp
        FROM {relation} WHERE label IN (0, 1) AND isfinite({score}::DOUBLE)
        WINDOW whole AS (PARTITION BY {group_keys}),
               upward AS (PARTITION BY {group_keys} ORDER BY {score}),
               downward AS (PARTITION BY {group_keys} ORDER BY {score} DESC)
    ) GROUP BY {group_keys}, p, n)"""


def parse_date_sql(date_expr: str) -> str:
    """Build SQL that parses a ``yyyyMMdd`` string as a date, or null if it is invalid."""
    return f"""CASE WHEN regexp_full_match({date_expr}, '[1-9][0-9]{{7}}')
        THEN try_strptime({date_expr}, '%Y%m%d')::DATE END"""


PARSED_DATE = parse_date_sql("date_key")
DATE_OR_MONTH = parse_date_sql(
    "(CASE WHEN length(date_key) = 6 THEN date_key || '01' ELSE date_key END)"
)
MONTH_START = "make_date(ds // 100, ds % 100, 1)"
LOAD_DELAY_DAYS = f"date_diff('day', last_day({MONTH_START}), loaded_at::DATE)"


UNPIVOTED_SCORES = """(
    SELECT *, CASE WHEN isfinite(cell) THEN cell END AS value
    FROM (
        SELECT score_id, date_key, unnest(['score', 'challenger_score']) AS feature,
               unnest([score, challenger_score]) AS cell
        FROM model_scores
    ))"""


def add_months_sql(months: str) -> str:
    """Build SQL that adds ``months`` months to ``ds``."""
    return f"strftime({MONTH_START} + to_months(({months})::INTEGER), '%Y%m')::BIGINT"


def sparse_tokens_sql(samples: str) -> str:
    """Build SQL that explodes sparse features into one row per token.

    Each row includes the colon count (``colons``), ``feature_key``, the raw value string (``spelled``) and the
    parsed value (``number``), which is null unless it is valid and finite.
    """
    return rf"""(
    SELECT *, len(string_split(token, ':')) - 1 AS colons,
           split_part(token, ':', 1) AS feature_key, split_part(token, ':', 2) AS spelled,
           CASE WHEN colons = 1 AND isfinite(try_cast(spelled AS DOUBLE))
                 AND regexp_full_match(spelled, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                THEN try_cast(spelled AS DOUBLE) END AS number
    FROM (
        SELECT sample_id, unnest(string_split(libsvm_feature, ' ')) AS token,
               generate_subscripts(string_split(libsvm_feature, ' '), 1) - 1 AS token_no
        FROM {samples}
    ))"""


def sparse_entries_sql(samples: str) -> str:
    """Build SQL that selects ``sample_id``, ``feature_key`` and ``value`` for each feature present in a sample."""
    return f"""(
    SELECT sample_id, feature_key,
           arg_max(CASE WHEN spelled IN ('0', '0.0') THEN 1e-6 ELSE number END, token_no) AS value
    FROM {sparse_tokens_sql(samples)} WHERE number IS NOT NULL GROUP BY sample_id, feature_key HAVING value <> 0)"""
