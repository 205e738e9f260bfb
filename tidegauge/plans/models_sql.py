"""DuckDB SQL equivalents of the stored-model queries."""

from tidegauge.plans.shared_sql import sparse_entries_sql, auc_ks_sql


def _node_visits_sql(samples: str) -> str:
    """Build a subquery with one row per sample and visited tree node."""
    return f"""(
    WITH RECURSIVE present AS {sparse_entries_sql(samples)},
    visits AS (
        SELECT sample_id, root.*
        FROM (SELECT sample_id, 0 AS node_no FROM {samples}) JOIN model_trees AS root USING (node_no)
        UNION ALL
        SELECT sample_id, child.*
        FROM (
            SELECT sample_id, tree_no,
                   2 * node_no::BIGINT + CASE WHEN coalesce(value < threshold, absent_left) THEN 1 ELSE 2 END
                       AS next_no
            FROM visits LEFT JOIN present USING (sample_id, feature_key) WHERE feature_key IS NOT NULL
        ) AS step
        JOIN model_trees AS child ON child.tree_no = step.tree_no AND child.node_no = step.next_no
    )
    FROM visits)"""


def _path_contributions_sql(samples: str) -> str:
    """Build a subquery for the contribution (``credit``) of each feature key on each sample's decision paths."""
    return f"""(
    SELECT sample_id, parent.feature_key, sum(child.weight - parent.weight) AS credit
    FROM {_node_visits_sql(samples)} AS child
    JOIN model_trees AS parent ON parent.tree_no = child.tree_no AND parent.node_no = (child.node_no - 1) // 2
    WHERE child.node_no > 0 GROUP BY ALL)"""


def _dense_contributions_sql(samples: str) -> str:
    return f"""(
    SELECT ds, feature_key, coalesce(credit, 0) AS credit
    FROM (SELECT *, unnest((SELECT list(DISTINCT feature_key) FROM model_trees)) AS feature_key FROM {samples})
    LEFT JOIN {_path_contributions_sql(samples)} USING (sample_id, feature_key) WHERE feature_key IS NOT NULL)"""


_TREE_WEIGHTS = f"""(
    SELECT sample_id, tree_no, arg_max(weight, node_no) AS weight FROM {_node_visits_sql("predict_samples")} GROUP BY ALL)"""

SCORED_SAMPLES = f"""(
    SELECT *, 1 / (1 + exp(-margin)) AS score
    FROM (
        SELECT sample_id, ds, test_type, label, coalesce(sum(weight), 0) AS margin
        FROM predict_samples LEFT JOIN {_TREE_WEIGHTS} USING (sample_id) GROUP BY ALL
    ))"""

STORED_MODEL_SCORING_JOB = (
    f"SELECT sample_id, test_type, label, score FROM {SCORED_SAMPLES}"
)

STORED_MODEL_EVALUATION = f"""
SELECT test_type, positives, negatives, auc, ks
FROM {auc_ks_sql(SCORED_SAMPLES, "test_type", "round(margin, 9)")} WHERE test_type IS NOT NULL
"""

STORED_MODEL_BEST_ROUND = f"""
WITH staged AS (
    SELECT label, (row_number() OVER boosting)::INTEGER AS round_no, round(sum(weight) OVER boosting, 9) AS score
    FROM predict_samples JOIN {_TREE_WEIGHTS} USING (sample_id)
    WINDOW boosting AS (PARTITION BY sample_id ORDER BY tree_no)
),
rounds AS {auc_ks_sql("staged", "round_no")},
led AS (
    SELECT round_no, auc,
           (SELECT first(e.round_no ORDER BY e.auc DESC, e.round_no) FROM rounds AS e
            WHERE e.round_no <= r.round_no) AS best
    FROM rounds AS r
)
SELECT round_no, auc, round_no = max(best) OVER () AS is_best
FROM led
WHERE round_no <= (SELECT coalesce(min(round_no) FILTER (round_no = best + 100), max(round_no)) FROM led)
"""

SCORE_SHIFT_ATTRIBUTION = f"""
SELECT ds, feature_key, base_mean, month_mean, month_mean - base_mean AS mean_shift
FROM (SELECT ds, feature_key, avg(credit) AS month_mean FROM {_dense_contributions_sql("predict_samples")} GROUP BY ALL)
LEFT JOIN (SELECT feature_key, avg(credit) AS base_mean FROM {_dense_contributions_sql("train_samples")} GROUP BY ALL)
USING (feature_key)
"""
