"""Queries that enrich prompts through a chat service, using an offline fake client by default."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidegauge.cluster import new_run_folder, ensure_min_partitions
from tidegauge.functions.chat import (
    DEFAULT_MODEL,
    PromptBuilder,
    request_body,
    unchanged_prompt,
)
from tidegauge.jobs.enrichment import (
    enrich_distinct_prompts,
    enrich_prompts,
    resume_enrichment,
)
from tidegauge.operators.enrichment import (
    PROMPT_COLUMN,
    ChatService,
    parse_replies,
    build_progress_report,
)
from tidegauge.sources.chat_clients import FakeChatClient
from tidegauge.sources.inputs import load

STAND_IN = ChatService(FakeChatClient, pause_seconds=0)


def _load_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_min_partitions(load(spark, data_dir, "reply_log"))


def chat_request_bodies(
    spark: SparkSession,
    data_dir: str,
    model: str = DEFAULT_MODEL,
    build_prompt: PromptBuilder = unchanged_prompt,
) -> DataFrame:
    """Build the JSON request body for each prompt, for direct or batch submission."""
    body = request_body(build_prompt(F.col(PROMPT_COLUMN)), model)
    prompts = load(spark, data_dir, "prompt_inputs")
    return prompts.select(
        "prompt_id", F.col(PROMPT_COLUMN).alias("prompt"), body.alias("request_body")
    )


def prompt_enrichment_job(
    spark: SparkSession, data_dir: str, service: ChatService = STAND_IN
) -> DataFrame:
    """Send every prompt, store the cleaned responses and register them as a temporary view."""
    prompts = load(spark, data_dir, "prompt_inputs")
    return enrich_prompts(prompts, service, new_run_folder(spark, "answers")).drop(
        "error_text"
    )


def enrichment_distinct_prompts(
    spark: SparkSession, data_dir: str, service: ChatService = STAND_IN
) -> DataFrame:
    """Enrich prompts, deduplicating requests to reduce API cost."""
    return enrich_distinct_prompts(
        load(spark, data_dir, "prompt_inputs"),
        service,
        new_run_folder(spark, "answers"),
    )


def enrichment_resume_from_log(
    spark: SparkSession, data_dir: str, service: ChatService = STAND_IN
) -> DataFrame:
    """Resume an interrupted run, reusing successful responses from the log to avoid paying for them twice."""
    prompts = load(spark, data_dir, "prompt_inputs")
    replies = _load_replies(spark, data_dir)
    return resume_enrichment(
        prompts, replies, service, new_run_folder(spark, "responses")
    )


def reply_content_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse logged replies into cleaned responses and classify unusable replies by failure type."""
    return parse_replies(_load_replies(spark, data_dir))


def enrichment_progress_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count successful, failed and pending prompts and their API calls for each queue day."""
    return build_progress_report(
        load(spark, data_dir, "prompt_inputs"), _load_replies(spark, data_dir)
    )
