"""Jobs that send prompts to a chat service and persist the responses, so downstream reads trigger no API calls."""

import math
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidegauge.cluster import materialize, new_run_folder
from tidegauge.operators.enrichment import (
    PROMPT_COLUMN,
    ChatService,
    ask,
    get_logged_answers,
)
from tidegauge.operators.lookup import join_lookup
from tidegauge.sources.tables import PartitionedTable
from tidegauge.sources.versions import VersionedTable, get_next_version_number

OUTPUT_VIEW = "output_data"
PROMPTS_PER_STEP = 100_000

_ANSWER = (
    "source string, response string, status string, attempts int, error_text string"
)


def _fetch_responses_in_batches(
    prompts: DataFrame, service: ChatService, folder: str, prompts_per_step: int
) -> DataFrame:
    """Return the responses to ``prompts``. Any missing from ``folder`` are fetched and committed in batches."""
    response_table = VersionedTable(
        prompts.sparkSession, folder, f"prompt_id bigint, {_ANSWER}"
    )
    prompts, is_resumed = prompts.select("prompt_id", PROMPT_COLUMN), bool(
        response_table.versions()
    )

    def join_condition(df: DataFrame) -> Column:
        return df.prompt_id.eqNullSafe(prompts.prompt_id) & df.source.eqNullSafe(
            prompts[PROMPT_COLUMN]
        )

    existing_df = response_table.read()
    for batch_df in _split_into_batches(
        prompts.join(existing_df, join_condition(existing_df), "left_anti"),
        prompts_per_step,
    ):
        response_table.add(
            ask(batch_df, service).withColumnRenamed(PROMPT_COLUMN, "source")
        )
    responses_df = response_table.read()
    return (
        responses_df.join(prompts, join_condition(responses_df), "left_semi")
        if is_resumed
        else responses_df
    )


def enrich_prompts(
    prompts: DataFrame,
    service: ChatService,
    folder: str,
    view: str = OUTPUT_VIEW,
    prompts_per_step: int = PROMPTS_PER_STEP,
) -> DataFrame:
    """Fetch and persist one response per row, and register ``source`` and ``response`` as a temporary view.

    Responses are committed in batches of about ``prompts_per_step``. A failed task repeats its share of one batch,
    and a job restarted with the same folder repeats at most one batch.
    """
    responses_df = _fetch_responses_in_batches(
        prompts, service, folder, prompts_per_step
    )
    responses_df.select("source", "response").createOrReplaceTempView(view)
    return responses_df


def enrich_distinct_prompts(
    prompts: DataFrame,
    service: ChatService,
    folder: str,
    prompts_per_step: int = PROMPTS_PER_STEP,
) -> DataFrame:
    """Deduplicate prompts, fetch and persist one response for each, and join the responses back to all rows.

    ``asked_id`` is the lowest id with that prompt, and ``calls`` are counted only on its row. Responses are committed
    in batches, as in :func:`enrich_prompts`.
    """
    distinct_df = prompts.groupBy(PROMPT_COLUMN).agg(
        F.min("prompt_id").alias("prompt_id")
    )
    responses_df = _fetch_responses_in_batches(
        distinct_df, service, folder, prompts_per_step
    ).withColumnRenamed("prompt_id", "asked_id")

    def digest(column: str) -> Column:
        return F.coalesce(F.sha2(column, 256), F.lit("")).alias("digest")

    lookup_df = responses_df.select(
        digest("source"), "asked_id", "response", "status", "attempts"
    )
    call_count = F.when(
        F.col("prompt_id") == F.col("asked_id"), F.col("attempts")
    ).otherwise(0)
    return join_lookup(
        prompts.select("prompt_id", digest(PROMPT_COLUMN)), lookup_df, ["digest"]
    ).select("prompt_id", "asked_id", "response", "status", call_count.alias("calls"))


def _response_log(spark: SparkSession, folder: str) -> VersionedTable:
    schema = (
        "prompt_id bigint, response string, status string, origin string, revision int"
    )
    return VersionedTable(spark, folder, schema)


def read_latest_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest result for each prompt from the response table maintained by :func:`resume_enrichment`."""
    latest_result = F.max(F.struct("revision", "response", "status", "origin")).alias(
        "newest"
    )
    latest_df = (
        _response_log(spark, folder).read().groupBy("prompt_id").agg(latest_result)
    )
    return latest_df.select(
        "prompt_id", "newest.response", "newest.status", "newest.origin"
    )


def resume_enrichment(
    prompts: DataFrame,
    reply_log: DataFrame,
    service: ChatService,
    folder: str,
    prompts_per_step: int = PROMPTS_PER_STEP,
) -> DataFrame:
    """Resume an interrupted run: recover responses from its log, and fetch only those still missing.

    Results are upserted by ``prompt_id`` into the response table in ``folder``, about ``prompts_per_step`` at a
    time, so another interruption loses at most one batch of calls. ``origin`` is ``log`` or ``call``.
    """
    spark = prompts.sparkSession
    response_table = _response_log(spark, folder)

    def filter_pending(df: DataFrame) -> DataFrame:
        return df.join(
            response_table.read().filter(F.col("status") == "ok"),
            "prompt_id",
            "left_anti",
        )

    def upsert(results_df: DataFrame, origin: str) -> None:
        revision = get_next_version_number(spark, folder)
        response_table.add(
            results_df.withColumns(
                {"origin": F.lit(origin), "revision": F.lit(revision)}
            ),
            revision,
        )

    recovered_df = get_logged_answers(reply_log).join(
        filter_pending(prompts), "prompt_id", "left_semi"
    )
    upsert(recovered_df.withColumn("status", F.lit("ok")), "log")

    for batch_df in _split_into_batches(
        filter_pending(prompts.select("prompt_id", PROMPT_COLUMN)), prompts_per_step
    ):
        upsert(ask(batch_df, service), "call")
    sources_df = prompts.select("prompt_id", F.col(PROMPT_COLUMN).alias("source"))
    return sources_df.join(read_latest_responses(spark, folder), "prompt_id")


def _split_into_batches(prompts: DataFrame, size: int) -> Iterator[DataFrame]:
    """Snapshot ``prompts`` and yield independently readable batches of about ``size`` rows."""
    snapshot_df = materialize(prompts)
    num_batches = math.ceil(snapshot_df.count() / size)
    if num_batches == 1:
        yield snapshot_df
    elif num_batches:
        folder = new_run_folder(prompts.sparkSession, "waiting-prompts")
        staging_table = PartitionedTable(
            prompts.sparkSession,
            folder,
            f"{snapshot_df.schema.toDDL()}, step bigint",
            ["step"],
        )
        staging_table.replace_partitions(
            snapshot_df.withColumn(
                "step", F.pmod(F.xxhash64("prompt_id"), num_batches)
            ).repartition("step")
        )
        staged_df = staging_table.read()
        yield from (
            staged_df.filter(F.col("step") == batch_id)
            for batch_id in range(num_batches)
        )
