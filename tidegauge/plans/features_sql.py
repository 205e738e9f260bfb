"""DuckDB SQL equivalents of the packed-feature queries."""

from tidegauge.plans.shared_sql import (
    FIELD_COUNT,
    EXPLODED_FIELDS,
    explode_fields_sql,
    parse_int_sql,
    auc_ks_sql,
    add_months_sql,
)

LATEST_ROWS = """(
    SELECT user_id, source, ds, features FROM packed_features
    WHERE user_id IS NOT NULL AND features IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id, source, ds ORDER BY loaded_at DESC, features DESC) = 1)"""

PACKED_FEATURES_LOAD = f"""
WITH sized AS (SELECT ds, source, {FIELD_COUNT} AS fields FROM packed_features),
usual AS (
    SELECT ds, source, fields AS dimension FROM sized WHERE fields IS NOT NULL GROUP BY ds, source, fields
    QUALIFY row_number() OVER (PARTITION BY ds, source ORDER BY count(*) DESC, fields DESC) = 1
)
SELECT ds, source, dimension, count(*) FILTER (fields = dimension) AS loaded_rows,
       count(*) FILTER (fields IS NULL) AS null_rows, count(*) FILTER (fields <> dimension) AS wrong_rows
FROM sized LEFT JOIN usual USING (ds, source) GROUP BY ALL
"""

PACKED_FEATURES_PARSE = f"""
SELECT user_id, phone_enc, ds, source,
       list_transform(string_split(features, '_'), lambda field: {parse_int_sql("field")}) AS feature_values
FROM packed_features
"""

FEATURE_WIDE_COLUMNS = f"""
SELECT user_id, ds, {", ".join(f"feature_values[{i + 1}] AS num{i}" for i in range(8))}
FROM ({PACKED_FEATURES_PARSE}) WHERE source = 'device'
"""

FEATURE_DIMENSION_REPORT = f"""
SELECT *, count(*) OVER (PARTITION BY source, ds) = 1 AS month_uniform,
       count(DISTINCT field_count) OVER (PARTITION BY source) = 1 AS source_uniform
FROM (
    SELECT source, ds, {FIELD_COUNT} AS field_count, count(*) AS row_count
    FROM packed_features WHERE features IS NOT NULL GROUP BY ALL
)
"""

FEATURE_MISSING_RATES = rf"""
SELECT source, ds, feature_index, count(*) AS row_count,
       count(*) FILTER (regexp_full_match(field, '[ \t\n\v\f\r]*')) AS blank_count,
       row_count - count(value) - blank_count AS unreadable_count,
       1 - count(value) / row_count AS missing_rate, min(value) AS min_value, max(value) AS max_value
FROM {EXPLODED_FIELDS} GROUP BY source, ds, feature_index
"""

EXACT_FEATURE_CARDINALITY = f"""
SELECT source, feature_index, count(value) AS value_count, count(DISTINCT value) <= 1 AS is_constant,
       count(DISTINCT value) AS distinct_values,
       count(DISTINCT user_id) FILTER (value IS NOT NULL) AS distinct_users
FROM {EXPLODED_FIELDS} GROUP BY source, feature_index
"""

PACKED_FEATURE_AUC_KS = f"""
WITH matched AS (
    SELECT source, label, features
    FROM (SELECT user_id, label, {add_months_sql("-1")} AS ds FROM train_samples)
    JOIN {LATEST_ROWS} USING (user_id, ds)
)
SELECT source, feature_index, positives + negatives AS sample_count, auc, ks
FROM {auc_ks_sql(explode_fields_sql("matched"), "source, feature_index", "value")}
"""

MONTHLY_SPARSE_ROWS_JOB = f"""
SELECT user_id, ds, count(DISTINCT source)::INTEGER AS source_count,
       coalesce(string_agg(translate(source, ' :', '__') || '.num' || i || ':' || value, ' ' ORDER BY source, i), '')
           AS libsvm_feature
FROM {explode_fields_sql(LATEST_ROWS)} GROUP BY user_id, ds
"""
