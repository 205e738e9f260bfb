"""DuckDB SQL equivalents of the evaluation queries."""

from tidegauge.plans.shared_sql import (
    DATE_OR_MONTH,
    deciles_sql,
    auc_ks_sql,
    bin_index_sql,
)

_EVALUABLE_ROWS = "(FROM model_scores WHERE test_type IS NOT NULL AND label IN (0, 1) AND isfinite(score))"

AUC_KS_OVERALL = f"""
SELECT coalesce(max(positives), 0) AS positives, coalesce(max(negatives), 0) AS negatives,
       coalesce(max(auc), 0) AS auc, coalesce(max(ks), -1) AS ks, max(ks_threshold) AS ks_threshold
FROM {auc_ks_sql("(SELECT *, true AS everything FROM model_scores)", "everything")}
"""

AUC_KS_BY_TEST_TYPE = f"SELECT test_type, positives, negatives, auc, ks FROM {auc_ks_sql(_EVALUABLE_ROWS, 'test_type')}"

GROUPED_EVALUATION_JOB = f"""
SELECT avg(auc) FILTER (judged) AS avg_auc, avg(ks) FILTER (judged) AS avg_ks,
       count(*) FILTER (judged) AS groups_used, count(*) FILTER (NOT judged) AS groups_skipped
FROM {auc_ks_sql(_EVALUABLE_ROWS, "test_type")}
"""

MONTHLY_GROUPED_EVALUATION = f"""
WITH dated AS (SELECT *, left(date_key, 6) AS month_key FROM {_EVALUABLE_ROWS} WHERE {DATE_OR_MONTH} IS NOT NULL)
SELECT month_key, sum(positives + negatives)::BIGINT AS row_count, count(*) FILTER (judged) AS groups_used,
       avg(auc) FILTER (judged) AS avg_auc, avg(ks) FILTER (judged) AS avg_ks
FROM {auc_ks_sql("dated", "month_key, test_type")} GROUP BY month_key
"""


def _cumulative_rates_sql(order_col: str) -> str:
    desc_window = f"(PARTITION BY test_type ORDER BY {order_col} DESC)"
    return f"""
       sum(sum(label)) OVER {desc_window} / nullif(sum(sum(label)) OVER (PARTITION BY test_type), 0) AS tpr,
       sum(sum(1 - label)) OVER {desc_window} / nullif(sum(sum(1 - label)) OVER (PARTITION BY test_type), 0) AS fpr"""


ROC_CURVE_POINTS = f"""
SELECT test_type, score AS threshold,
       (sum(sum(label)) OVER (PARTITION BY test_type ORDER BY score DESC))::BIGINT AS true_positives,
       (sum(sum(1 - label)) OVER (PARTITION BY test_type ORDER BY score DESC))::BIGINT AS false_positives,
       {_cumulative_rates_sql("score")}
FROM {_EVALUABLE_ROWS} GROUP BY test_type, score
"""

CHALLENGER_COMPARISON = f"""
WITH shared AS (FROM {_EVALUABLE_ROWS} WHERE isfinite(challenger_score))
SELECT test_type, a.positives + a.negatives AS row_count, a.auc, a.ks,
       b.auc AS challenger_auc, b.ks AS challenger_ks
FROM {auc_ks_sql("shared", "test_type")} AS a
JOIN {auc_ks_sql("shared", "test_type", "challenger_score")} AS b USING (test_type)
"""

SCORE_DECILE_TABLE = f"""
SELECT test_type, band, count(*) AS row_count, sum(label)::BIGINT AS positives, avg(label) AS positive_rate,
       min(score) AS min_score, {_cumulative_rates_sql("band")}
FROM (
    SELECT *, {bin_index_sql("score", "deciles")}::INTEGER AS band
    FROM {_EVALUABLE_ROWS} JOIN {deciles_sql(_EVALUABLE_ROWS, "test_type", "score")} USING (test_type)
) GROUP BY test_type, band
"""
