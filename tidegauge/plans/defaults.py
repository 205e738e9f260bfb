"""Default months and sources monitored by the named queries."""

BASE_MONTH = 202305
NEW_BASE_MONTH = 202401
MAIN_SOURCE = "app_usage"

# Source name used to store the bin boundaries of the score columns.
SCORE_SOURCE = "model_scores"
SCORE_COLUMNS = ("score", "challenger_score")
