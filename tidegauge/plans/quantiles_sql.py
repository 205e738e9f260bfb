"""DuckDB reference SQL for the quantile queries."""

from tidegauge.plans.shared_sql import (
    DATE_OR_MONTH,
    FIELD_COUNT,
    EXPLODED_FIELDS,
    UNPIVOTED_SCORES,
    deciles_sql,
    add_months_sql,
)

FEATURE_DECILES_EXACT = (
    f"SELECT * FROM {deciles_sql(EXPLODED_FIELDS, 'source, ds, feature_index')}"
)

STORED_DECILES = f"""(
    SELECT feature_index, deciles::FLOAT[] AS quantiles, ds, source AS source_name
    FROM ({FEATURE_DECILES_EXACT}))"""

FEATURE_QUANTILES_JOB = (
    f"SELECT * FROM {STORED_DECILES} WHERE ds = 202305 AND source_name = 'app_usage'"
)

_FLOAT32_MAX = "(pow(2, 128) - pow(2, 104))"
_FLOAT32_ULP = "pow(2, greatest(floor(log2(greatest(abs(edge), 1e-300))) - 23, -149))"
_FLOAT32_FLOOR = f"greatest(least(floor(edge / {_FLOAT32_ULP}) * {_FLOAT32_ULP}, {_FLOAT32_MAX}), -{_FLOAT32_MAX})"

SCORE_QUANTILES_JOB = f"""
WITH in_month AS (FROM {UNPIVOTED_SCORES} WHERE strftime({DATE_OR_MONTH}, '%Y%m') = '202305')
SELECT feature AS feature_index, list_transform(deciles, lambda edge: {_FLOAT32_FLOOR})::FLOAT[] AS quantiles,
       202305::BIGINT AS ds, 'model_scores' AS source_name
FROM {deciles_sql("in_month", "feature")}
"""

QUANTILE_PARTITION_OVERWRITE = f"""
WITH fresh AS (SELECT * FROM {STORED_DECILES} WHERE ds = 202401)
SELECT * FROM fresh
UNION ALL
SELECT feature_index, quantiles, ds, source_name FROM bin_edges ANTI JOIN fresh USING (ds, source_name)
"""

QUANTILES_BACKFILL_RESUME = f"""
SELECT ds, source_name, feature_index, quantiles
FROM {STORED_DECILES}
JOIN (
    SELECT ds, source AS source_name FROM packed_features GROUP BY ALL HAVING count(DISTINCT {FIELD_COUNT}) = 1
) USING (ds, source_name)
"""

TRAILING_QUARTER_QUANTILES = f"""
WITH fields AS {EXPLODED_FIELDS},
pooled AS (
    SELECT own.source, own.ds, own.feature_index, fields.value
    FROM (SELECT DISTINCT source, ds, feature_index, {add_months_sql("-2")} AS since FROM fields) AS own
    JOIN fields ON fields.source = own.source AND fields.feature_index = own.feature_index
               AND fields.ds BETWEEN own.since AND own.ds
)
SELECT * RENAME (deciles AS quantiles) FROM {deciles_sql("pooled", "source, ds, feature_index")}
"""
