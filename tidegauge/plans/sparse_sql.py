"""DuckDB reference SQL for the sparse-feature queries."""

from tidegauge.plans.shared_sql import (
    PSI_TERM,
    bin_label_sql,
    deciles_sql,
    sparse_entries_sql,
    auc_ks_sql,
    bin_ratios_sql,
    sparse_tokens_sql,
)

_LABELLED_SAMPLES = "(FROM train_samples WHERE label IN (0, 1))"


def _feature_dictionary_sql(samples: str) -> str:
    return f"""(
    SELECT feature_key, row_number() OVER (ORDER BY feature_key) - 1 AS feature_position,
           count(DISTINCT sample_id) AS sample_count
    FROM {sparse_tokens_sql(samples)} WHERE colons = 1 GROUP BY feature_key)"""


def _sparse_vectors_sql(samples: str, dictionary: str) -> str:
    return f"""(
    SELECT sample_id, label, coalesce(places, []) AS indices, coalesce(numbers, []) AS vector_values
    FROM {samples} LEFT JOIN (
        SELECT sample_id, list(feature_position::INTEGER ORDER BY feature_position) AS places,
               list(value ORDER BY feature_position) AS numbers
        FROM {sparse_entries_sql(samples)} JOIN {dictionary} USING (feature_key) GROUP BY sample_id
    ) USING (sample_id))"""


def _dense_entries_sql(samples: str, keys_relation: str) -> str:
    """Build SQL that pairs every sample with every key in ``keys_relation``; ``value`` is null for absent keys."""
    return f"""(
    FROM (SELECT sample_id, label, unnest((SELECT list(DISTINCT feature_key) FROM {keys_relation})) AS feature_key
          FROM {samples})
    LEFT JOIN {sparse_entries_sql(samples)} USING (sample_id, feature_key))"""


FEATURE_INDEX_BUILD = f"SELECT * FROM {_feature_dictionary_sql('train_samples')}"

FEATURE_INDEX_REFRESH = f"""
WITH together AS (FROM train_samples UNION ALL BY NAME FROM predict_samples)
SELECT feature_key, earlier.feature_position AS old_index, later.feature_position AS new_index
FROM {_feature_dictionary_sql("together")} AS later LEFT JOIN {_feature_dictionary_sql("train_samples")} AS earlier USING (feature_key)
"""

SPARSE_VECTORS = f"""
WITH known AS {_feature_dictionary_sql("train_samples")}
SELECT sample_id, (SELECT count(*)::INTEGER FROM known) AS vector_size, indices, vector_values
FROM {_sparse_vectors_sql("predict_samples", "known")}
"""

TRAINING_MATRIX_ROWS = f"""
SELECT sample_id, label, row_number() OVER (ORDER BY sample_id) - 1 AS row_no,
       (sum(len(indices)) OVER (ORDER BY sample_id) - len(indices))::BIGINT AS entry_offset,
       indices, vector_values
FROM {_sparse_vectors_sql(_LABELLED_SAMPLES, _feature_dictionary_sql(_LABELLED_SAMPLES))}
"""

SPARSE_TOKEN_REJECTS = f"""
SELECT sample_id, token_no::INTEGER AS token_no, token,
       CASE WHEN colons = 0 THEN 'no_colon' WHEN colons > 1 THEN 'many_colons'
            WHEN number IS NULL THEN 'bad_value'
            WHEN token_no < max(token_no) FILTER (number IS NOT NULL) OVER (PARTITION BY sample_id, feature_key)
            THEN 'overwritten' END AS reason
FROM {sparse_tokens_sql("train_samples")} WHERE token <> '' QUALIFY reason IS NOT NULL
"""

UNKNOWN_FEATURE_KEYS = f"""
WITH named AS (
    SELECT DISTINCT sample_id, feature_key, feature_position IS NOT NULL AS known
    FROM {sparse_tokens_sql("predict_samples")} LEFT JOIN {_feature_dictionary_sql("train_samples")} USING (feature_key)
    WHERE colons = 1
)
SELECT ds, count(DISTINCT sample_id) AS sample_count,
       count(DISTINCT sample_id) FILTER (NOT known) AS samples_with_unknown,
       sample_count - count(DISTINCT sample_id) FILTER (known) AS samples_without_known,
       count(DISTINCT feature_key) FILTER (NOT known) AS unknown_keys, avg((NOT known)::INTEGER) AS unknown_share
FROM predict_samples LEFT JOIN named USING (sample_id) GROUP BY ds
"""


def _key_bin_ratios_sql(samples: str) -> str:
    binned = f"""(
    SELECT feature_key, {bin_label_sql("value", "deciles")} AS bin
    FROM {_dense_entries_sql(samples, "learned")} JOIN learned USING (feature_key))"""
    return bin_ratios_sql(binned, "feature_key")


SPARSE_FEATURE_PSI = f"""
WITH learned AS {deciles_sql(sparse_entries_sql("train_samples"), "feature_key")}
SELECT feature_key, (sum(b.cnt) FILTER (bin <> 'Missing'))::BIGINT AS train_rows,
       coalesce(sum(m.cnt) FILTER (bin <> 'Missing'), 0)::BIGINT AS predict_rows, sum({PSI_TERM}) AS psi_score
FROM {_key_bin_ratios_sql("train_samples")} AS b FULL JOIN {_key_bin_ratios_sql("predict_samples")} AS m USING (feature_key, bin)
GROUP BY feature_key
"""

SPARSE_KEY_AUC_KS = f"""
WITH present AS (SELECT feature_key, count(*) AS present_rows FROM {sparse_entries_sql(_LABELLED_SAMPLES)} GROUP BY ALL)
SELECT feature_key, present_rows, auc, ks
FROM present JOIN {auc_ks_sql(_dense_entries_sql(_LABELLED_SAMPLES, "present"), "feature_key", "coalesce(value, 0)")} USING (feature_key)
"""
