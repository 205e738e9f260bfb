"""DuckDB reference SQL for the final results of the streaming queries."""

from tidegauge.plans.corpus_sql import ALIGNED_LISTS, token_blocks_sql
from tidegauge.plans.drift_sql import drift_history_sql
from tidegauge.plans.enrichment_sql import PROMPT_ENRICHMENT_JOB
from tidegauge.plans.features_sql import PACKED_FEATURES_LOAD
from tidegauge.plans.models_sql import SCORED_SAMPLES
from tidegauge.plans.shared_sql import FIELD_COUNT, bin_label_sql, auc_ks_sql

STREAM_MONTHLY_PSI = f"SELECT * FROM {drift_history_sql(202305)}"

STREAM_DIMENSION_CHECK = f"""
SELECT source, ds,
       CASE WHEN features IS NULL THEN 'null_features' WHEN dimension IS NULL THEN 'unknown_source'
            WHEN {FIELD_COUNT} < dimension THEN 'too_short' WHEN {FIELD_COUNT} > dimension THEN 'too_long'
            ELSE 'ok' END AS verdict,
       dimension AS expected_dimension, count(*) AS row_count
FROM packed_features
LEFT JOIN (SELECT source, dimension FROM ({PACKED_FEATURES_LOAD}) WHERE ds = 202305) USING (source)
GROUP BY ALL
"""

STREAM_MODEL_SCORING = f"""
SELECT sample_id, s.ds, score, {bin_label_sql("score", "quantiles")} AS bin
FROM (SELECT *, 'score' AS feature_index FROM {SCORED_SAMPLES}) AS s
LEFT JOIN (FROM bin_edges WHERE ds = 202305 AND source_name = 'model_scores') USING (feature_index)
"""

STREAM_AUC_KS = f"""
SELECT test_type, positives, negatives, auc, ks
FROM {auc_ks_sql("(SELECT DISTINCT * FROM model_scores WHERE test_type IS NOT NULL)", "test_type")}
"""

STREAM_PROMPT_ENRICHMENT = (
    f"SELECT prompt_id, source, response, status FROM ({PROMPT_ENRICHMENT_JOB})"
)

STREAM_PACK_BLOCKS = (
    f"SELECT * FROM {token_blocks_sql(ALIGNED_LISTS, 'shard', 'seq_id', 32)}"
)
