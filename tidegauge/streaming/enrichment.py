"""Streaming enrichment of queued prompts with chat service responses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tidegauge.operators.enrichment import PROMPT_COLUMN, ChatService, ask
from tidegauge.streaming.runner import append_to_table, read_appended


def enrich_stream(
    prompts: DataFrame, service: ChatService, folder: str, every: str | None = None
) -> StreamingQuery:
    """Append one result per prompt. On restart, only prompts from the uncommitted micro-batch are resent."""
    responses = ask(
        prompts.select("prompt_id", PROMPT_COLUMN), service
    ).withColumnRenamed(PROMPT_COLUMN, "source")
    return append_to_table(responses, folder, every)


def read_enrichment_results(spark: SparkSession, folder: str) -> DataFrame:
    """Read the results written by :func:`enrich_stream`."""
    schema = "prompt_id bigint, source string, response string, status string, attempts int, error_text string"
    return read_appended(spark, folder, schema)
