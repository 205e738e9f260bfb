"""DuckDB SQL equivalents of the drift queries."""

from tidegauge.plans.features_sql import LATEST_ROWS
from tidegauge.plans.quantiles_sql import SCORE_QUANTILES_JOB, STORED_DECILES
from tidegauge.plans.shared_sql import (
    DATE_OR_MONTH,
    PARSED_DATE,
    LOAD_DELAY_DAYS,
    FIELD_COUNT,
    EXPLODED_FIELDS,
    PSI_TERM,
    UNPIVOTED_SCORES,
    bin_label_sql,
    deciles_sql,
    explode_fields_sql,
    add_months_sql,
    bin_ratios_sql,
)


def _binned_fields_sql(
    base: int, fields: str = EXPLODED_FIELDS, edges: str = "bin_edges"
) -> str:
    return f"""(
    SELECT f.*, {bin_label_sql("f.value", "e.quantiles")} AS bin
    FROM {fields} AS f
    LEFT JOIN {edges} AS e ON e.ds = {base} AND e.source_name = f.source AND e.feature_index = f.feature_index)"""


def _feature_bin_ratios_sql(
    base: int, fields: str = EXPLODED_FIELDS, edges: str = "bin_edges"
) -> str:
    return bin_ratios_sql(
        _binned_fields_sql(base, fields, edges), "source, ds, feature_index"
    )


def drift_history_sql(
    base: int, fields: str = EXPLODED_FIELDS, edges: str = "bin_edges"
) -> str:
    """Build a subquery for ``value_count`` and ``psi_score`` by source, feature and month after ``base``."""
    return f"""(
    WITH shares AS {_feature_bin_ratios_sql(base, fields, edges)}
    SELECT source, m.ds, feature_index, max(m.all_cnt) AS value_count, sum({PSI_TERM}) AS psi_score
    FROM shares AS m LEFT JOIN (FROM shares WHERE ds = {base}) AS b USING (source, feature_index, bin)
    WHERE m.ds > {base} GROUP BY ALL)"""


def _month_range_sql(first_month: int, last_month: int) -> str:
    return f"(SELECT range AS ds FROM range({first_month}, {last_month + 1}) WHERE range % 100 BETWEEN 1 AND 12)"


def _job_scores_sql(base: int, edges: str) -> str:
    return f"""(
    SELECT feature_index, 'psi_{base}_' || wanted.ds AS psi_between, psi_score
    FROM (
        SELECT source, feature_index, unnest((SELECT list(ds) FROM {_month_range_sql(base + 1, 202504)})) AS ds
        FROM (
            SELECT DISTINCT source, feature_index FROM {EXPLODED_FIELDS}
            WHERE source = 'app_usage' AND ds BETWEEN {base} AND 202504
        )
    ) AS wanted
    LEFT JOIN {drift_history_sql(base, edges=edges)} USING (source, feature_index, ds))"""


MONTHLY_PSI_JOB = f"SELECT *, 202305::BIGINT AS ds, 'app_usage' AS source FROM {_job_scores_sql(202305, 'bin_edges')}"

QUANTILES_THEN_PSI_JOB = f"""
WITH learned AS (FROM {STORED_DECILES} WHERE ds = 202401 AND source_name = 'app_usage')
SELECT feature_index, psi_between, quantiles, psi_score
FROM {_job_scores_sql(202401, "learned")} JOIN learned USING (feature_index)
"""

_REQUESTED_MONTHS = """(
    SELECT run_id, ds, source_name AS source, nth // 12 * 100 + nth % 12 + 1 AS compare_ds
    FROM (
        SELECT *, unnest(range(opening, least(opening + coalesce(ds_len, 24) + 1, 120000))) AS nth
        FROM (
            SELECT *, left(coalesce(ds_start, '202304'), 6) AS digits,
                   try_cast(digits[1:4] AS BIGINT) * 12 + try_cast(digits[5:6] AS BIGINT) - 1 AS opening
            FROM monitor_runs
        ) WHERE regexp_full_match(digits, '[0-9]{4}(0[1-9]|1[0-2])') AND opening >= 12
    ) WHERE compare_ds > ds)"""

PSI_COMPARE_MONTHS = f"""
SELECT run_id, compare_ds, 'psi_' || ds || '_' || compare_ds AS psi_between,
       (SELECT count(*) FROM packed_features AS p WHERE p.source = r.source AND p.ds = r.compare_ds) AS row_count
FROM {_REQUESTED_MONTHS} AS r
"""

PSI_SCHEDULED_RUNS = f"""
WITH months AS {_REQUESTED_MONTHS},
lengths AS (SELECT DISTINCT source, ds, {FIELD_COUNT} AS fields FROM packed_features),
owners AS (
    SELECT run_id, m.ds AS base, m.source, max(fields) AS dimension
    FROM months AS m JOIN lengths AS l ON l.source = m.source AND l.ds IN (m.ds, m.compare_ds)
    GROUP BY run_id, m.ds, m.source HAVING count(DISTINCT fields) = 1
    QUALIFY run_id = max(run_id) OVER (PARTITION BY m.ds, m.source)
),
binned AS (
    SELECT run_id, base, f.ds, f.feature_index, {bin_label_sql("f.value", "e.quantiles")} AS bin
    FROM owners JOIN {EXPLODED_FIELDS} AS f USING (source)
    LEFT JOIN bin_edges AS e ON e.ds = base AND e.source_name = f.source AND e.feature_index = f.feature_index
),
shares AS {bin_ratios_sql("binned", "run_id, base, ds, feature_index")},
scores AS (
    SELECT run_id, m.ds AS compare_ds, feature_index, sum({PSI_TERM}) AS psi_score
    FROM shares AS m JOIN (FROM shares WHERE ds = base) AS b USING (run_id, feature_index, bin) GROUP BY ALL
)
SELECT ds, source, feature_index, 'psi_' || ds || '_' || compare_ds AS psi_between, psi_score
FROM months
JOIN (SELECT run_id, 'num' || unnest(range(dimension)) AS feature_index FROM owners) USING (run_id)
LEFT JOIN scores USING (run_id, compare_ds, feature_index)
"""

PSI_LATE_ROWS_REFRESH = f"""
SELECT source, ds, feature_index, early.psi_score AS psi_on_time, whole.psi_score AS psi_final,
       whole.value_count - coalesce(early.value_count, 0) AS late_values
FROM {drift_history_sql(202305)} AS whole
LEFT JOIN {drift_history_sql(202305, explode_fields_sql(f"(FROM packed_features WHERE {LOAD_DELAY_DAYS} <= 5)"))} AS early
    USING (source, ds, feature_index)
"""

FEATURE_BIN_RATIOS = f"SELECT * FROM {_feature_bin_ratios_sql(202305)}"

BIN_EDGES_COVERAGE = f"""
SELECT source, feature_index,
       CASE WHEN filled IS NULL THEN 'unused' WHEN ds IS NULL THEN 'no_edges'
            WHEN quantiles IS NULL THEN 'null_edges' WHEN len(quantiles) = 0 THEN 'empty_edges'
            ELSE 'ok' END AS status,
       coalesce(filled, 0) AS value_count, CASE WHEN status = 'ok' THEN bins::INTEGER END AS bins_used
FROM (
    SELECT source, feature_index, count(value) AS filled, count(DISTINCT bin) FILTER (value IS NOT NULL) AS bins
    FROM {_binned_fields_sql(202305)} GROUP BY ALL
)
FULL JOIN (
    SELECT source_name AS source, feature_index, ds, quantiles FROM bin_edges
    WHERE ds = 202305 AND source_name <> 'model_scores'
) USING (source, feature_index)
"""

PSI_WIDE_BY_MONTH = f"""
SELECT source, feature_index AS feature,
       max(psi_score) FILTER (ds = 202402) AS psi_202401_202402,
       max(psi_score) FILTER (ds = 202403) AS psi_202401_202403,
       max(psi_score) FILTER (ds = 202404) AS psi_202401_202404
FROM (SELECT DISTINCT source, feature_index FROM {EXPLODED_FIELDS} WHERE ds BETWEEN 202401 AND 202404)
LEFT JOIN {drift_history_sql(202401)} USING (source, feature_index) GROUP BY ALL
"""

PSI_BIN_CONTRIBUTIONS = f"""
WITH shares AS {_feature_bin_ratios_sql(202305)},
later AS (FROM shares WHERE ds > 202305),
base AS (
    SELECT source, months.ds, feature_index, bin, ratio
    FROM (SELECT DISTINCT source, ds, feature_index FROM later) AS months
    JOIN (FROM shares WHERE ds = 202305) USING (source, feature_index)
)
SELECT source, ds, feature_index, bin, b.ratio AS base_ratio, m.ratio AS month_ratio, {PSI_TERM} AS psi_term
FROM later AS m FULL JOIN base AS b USING (source, ds, feature_index, bin)
"""

PSI_TOP_DRIFTING_FEATURES = f"""
SELECT source, ds,
       (row_number() OVER (
           PARTITION BY source, ds ORDER BY round(psi_score, 9) DESC, feature_index[4:]::INTEGER
       ))::INTEGER AS drift_rank,
       feature_index, psi_score
FROM {drift_history_sql(202305)} WHERE psi_score IS NOT NULL QUALIFY drift_rank <= 5
"""

PSI_STABILITY_SUMMARY = f"""
SELECT source, feature_index, count(psi_score)::INTEGER AS months_scored, avg(psi_score) AS mean_psi,
       max(psi_score) AS max_psi, min(ds) FILTER (psi_score > 0.25) AS first_unstable_ds
FROM (SELECT DISTINCT source, feature_index FROM {EXPLODED_FIELDS} WHERE ds = 202305)
LEFT JOIN {drift_history_sql(202305)} USING (source, feature_index) GROUP BY ALL
"""

PSI_MONTH_OVER_MONTH = f"""
WITH fields AS {EXPLODED_FIELDS},
pairs AS (
    SELECT d.source, d.feature_index, d.ds AS base_ds, later.ds AS later_ds, deciles
    FROM {deciles_sql("fields", "source, ds, feature_index")} AS d
    JOIN (SELECT DISTINCT source, feature_index, ds, {add_months_sql("-1")} AS earlier FROM fields) AS later
      ON later.source = d.source AND later.feature_index = d.feature_index AND later.earlier = d.ds
),
binned AS (
    SELECT source, feature_index, base_ds, ds, {bin_label_sql("value", "deciles")} AS bin
    FROM (SELECT *, unnest([base_ds, later_ds]) AS ds FROM pairs) JOIN fields USING (source, feature_index, ds)
),
shares AS {bin_ratios_sql("binned", "source, feature_index, base_ds, ds")}
SELECT source, m.ds, feature_index, base_ds, sum({PSI_TERM}) AS psi_score
FROM (FROM shares WHERE ds > base_ds) AS m
LEFT JOIN (FROM shares WHERE ds = base_ds) AS b USING (source, feature_index, base_ds, bin) GROUP BY ALL
"""

PSI_RETAINED_USERS = f"""
WITH latest AS {LATEST_ROWS},
retained AS (
    SELECT source, m.ds, m.features, b.features AS base_features
    FROM (FROM latest WHERE ds > 202305) AS m JOIN (FROM latest WHERE ds = 202305) AS b USING (user_id, source)
),
earlier AS (SELECT source, ds, base_features AS features FROM retained)
SELECT source, ds, feature_index, retained_users, sum({PSI_TERM}) AS psi_score
FROM {_feature_bin_ratios_sql(202305, explode_fields_sql("retained"))} AS m
LEFT JOIN {_feature_bin_ratios_sql(202305, explode_fields_sql("earlier"))} AS b USING (source, ds, feature_index, bin)
JOIN (SELECT source, ds, count(*) AS retained_users FROM retained GROUP BY ALL) USING (source, ds)
GROUP BY ALL
"""

_BINNED_SCORES = f"""(
    SELECT score_id, date_key, feature, value, {bin_label_sql("value", "quantiles")} AS bin
    FROM {UNPIVOTED_SCORES}
    LEFT JOIN bin_edges ON ds = 202305 AND source_name = 'model_scores' AND feature_index = feature)"""

SCORE_BIN_ROWS = f"SELECT score_id, feature, value, bin FROM {_BINNED_SCORES}"


def _score_drift_sql(binned_scores: str, last_month: int) -> str:
    return f"""
WITH dated AS (SELECT feature, bin, strftime({DATE_OR_MONTH}, '%Y%m')::BIGINT AS ds FROM {binned_scores}),
shares AS {bin_ratios_sql("dated", "feature, ds")}
SELECT feature, 'psi_202305_' || wanted.ds AS psi_between, sum({PSI_TERM}) AS psi_score
FROM (SELECT ds, unnest(['score', 'challenger_score']) AS feature FROM {_month_range_sql(202306, last_month)}) AS wanted
LEFT JOIN shares AS m USING (feature, ds)
LEFT JOIN (FROM shares WHERE ds = 202305) AS b USING (feature, bin)
GROUP BY ALL
"""


SCORE_PSI_MONTHLY = _score_drift_sql(_BINNED_SCORES, 202506)

_SCORES_IN_OWN_DECILES = f"""(
    SELECT feature, date_key, {bin_label_sql("value", "quantiles")} AS bin
    FROM {UNPIVOTED_SCORES} JOIN ({SCORE_QUANTILES_JOB}) ON feature = feature_index)"""

SCORE_MONITORING_JOB = f"""
SELECT feature AS feature_index, psi_between, psi_score, 202305::BIGINT AS ds, 'model_scores' AS source
FROM ({_score_drift_sql(_SCORES_IN_OWN_DECILES, 202504)})
"""

_SCORE_COMPARISONS = [
    f"psi_202305_{ds}" for ds in range(202306, 202507) if 1 <= ds % 100 <= 12
]

SCORE_PSI_WIDE = f"""
SELECT feature, {", ".join(f"max(psi_score) FILTER (psi_between = '{name}') AS {name}" for name in _SCORE_COMPARISONS)}
FROM ({SCORE_PSI_MONTHLY}) GROUP BY feature
"""

SCORE_PSI_WEEK_OVER_WEEK = f"""
WITH dated AS (
    SELECT test_type, {PARSED_DATE} AS scored_on, CASE WHEN isfinite(score) THEN score END AS value
    FROM model_scores WHERE test_type IS NOT NULL AND scored_on IS NOT NULL
),
binned AS (
    SELECT test_type, scored_on, {bin_label_sql("value", "deciles")} AS bin
    FROM dated JOIN {deciles_sql("dated", "test_type")} USING (test_type)
),
shares AS {bin_ratios_sql("binned", "test_type, scored_on")}
SELECT m.test_type, strftime(m.scored_on, '%Y%m%d') AS date_key, max(m.all_cnt) AS row_count,
       sum({PSI_TERM}) AS psi_score
FROM shares AS m
LEFT JOIN shares AS b ON b.test_type = m.test_type AND b.bin = m.bin AND b.scored_on = m.scored_on - 7
GROUP BY ALL
"""
