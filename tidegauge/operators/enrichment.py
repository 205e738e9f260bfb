"""Enrich rows (``prompt_id, input_dimension``) with chat service responses, and parse the call logs."""

import json
import time
from collections import deque
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import partial
from itertools import chain

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidegauge.functions.chat import (
    DEFAULT_MODEL,
    HTTP_OK,
    PromptBuilder,
    clean_response,
    reply_content,
    request_body,
    unchanged_prompt,
)
from tidegauge.sources.chat_clients import ChatClient, ClientFactory

PROMPT_COLUMN = "input_dimension"

# Fallback responses for rejected (non-200) requests and for missing text.
REFUSED_PREFIX = "query failed. input = "
NULL_PLACEHOLDER = "None"

_CALL_SCHEMA = "status string, attempts int, content string, error_text string"
_CALL_TYPE = pa.struct(
    [
        ("status", pa.string()),
        ("attempts", pa.int32()),
        ("content", pa.string()),
        ("error_text", pa.string()),
    ]
)


@dataclass(frozen=True)
class ChatService:
    """Chat service configuration. ``callers`` limits concurrent requests; ``pause_seconds`` is the retry delay."""

    client_factory: ClientFactory
    build_prompt: PromptBuilder = unchanged_prompt
    model: str = DEFAULT_MODEL
    callers: int = 200
    max_attempts: int = 3
    pause_seconds: float = 10.0

    def __post_init__(self):
        if min(self.callers, self.max_attempts) < 1:
            raise ValueError("callers and max_attempts must be at least 1")


def _sanitize_utf8(text: str) -> str:
    return text.encode(errors="replace").decode()


def _call(
    client: ChatClient, body: str, max_attempts: int, pause_seconds: float
) -> tuple:
    """Send a request, retrying on exceptions and unparseable responses.

    Non-200 responses and responses without text content are not retried.
    """
    for attempt in range(1, max_attempts + 1):
        if attempt > 1 and pause_seconds:
            time.sleep(pause_seconds)
        try:
            status, response_body = client(body)
            if status != HTTP_OK:
                return "failed", attempt, None, f"HTTP {status}"
            content = json.loads(response_body)["choices"][0]["message"]["content"]
            if not isinstance(content, str):
                return "error", attempt, None, "the reply holds no text"
            return "ok", attempt, _sanitize_utf8(content), None
        except Exception as error:
            last_error = _sanitize_utf8(f"{type(error).__name__}: {error}")
    return "error", max_attempts, None, last_error


def _drain_request_queue(
    waiting: deque, call: Callable[[ChatClient, str], tuple], client: ChatClient
) -> list[tuple[int, tuple]]:
    """Process requests from the shared queue until it is empty, returning (row index, result) pairs."""
    results = []
    while True:
        try:
            row_index, body = waiting.popleft()
        except IndexError:
            return results
        results.append((row_index, call(client, body)))


def ask(prompts: DataFrame, service: ChatService) -> DataFrame:
    """Call the service once per row, adding ``response``, ``status``, ``attempts`` and ``error_text``.

    The status is ``ok``, ``failed`` (non-200 response) or ``error``; request failures never fail the job. Rows are
    repartitioned evenly into at most one task per core, and the ``service.callers`` worker threads are divided among
    the tasks. Every evaluation of the result calls the service again, so materialize it before use.
    """
    num_tasks = min(
        service.callers, prompts.sparkSession.sparkContext.defaultParallelism
    )
    client_factory = service.client_factory
    concurrency = service.callers
    call = partial(
        _call, max_attempts=service.max_attempts, pause_seconds=service.pause_seconds
    )

    @F.arrow_udf(_CALL_SCHEMA)
    def call_service(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        clients = [
            client_factory()
            for _ in range(
                TaskContext.get().partitionId() % num_tasks, concurrency, num_tasks
            )
        ]
        with ThreadPoolExecutor(len(clients)) as pool:
            for bodies in batches:
                queue = deque(enumerate(bodies.to_pylist()))
                results = dict(
                    chain.from_iterable(
                        pool.map(partial(_drain_request_queue, queue, call), clients)
                    )
                )
                yield pa.array(
                    [results[row_index] for row_index in range(len(bodies))], _CALL_TYPE
                )

    body = request_body(service.build_prompt(F.col(PROMPT_COLUMN)), service.model)
    failure_text = F.concat(
        F.lit(REFUSED_PREFIX), F.coalesce(PROMPT_COLUMN, F.lit(NULL_PLACEHOLDER))
    )
    text = F.coalesce(
        "_call.content",
        F.when(F.col("_call.status") == "failed", failure_text),
        F.lit(NULL_PLACEHOLDER),
    )
    return (
        prompts.repartition(num_tasks)
        .withColumn("_call", call_service.asNondeterministic()(body))
        .select(
            *prompts.columns,
            clean_response(text).alias("response"),
            "_call.status",
            "_call.attempts",
            "_call.error_text",
        )
    )


def _with_content(reply_log: DataFrame) -> DataFrame:
    return reply_log.withColumn("content", reply_content("http_status", "body")).drop(
        "body"
    )


def parse_replies(reply_log: DataFrame) -> DataFrame:
    """Return one row per logged call with its ``outcome`` (ok, raised, refused or malformed) and cleaned response."""
    outcome = (
        F.when(F.isnotnull("content"), "ok")
        .when(F.isnull("http_status"), "raised")
        .when(F.col("http_status") != HTTP_OK, "refused")
        .otherwise("malformed")
    )
    replies = _with_content(reply_log).select(
        "reply_id", "prompt_id", outcome.alias("outcome"), "content"
    )
    return replies.distinct().withColumn("response", clean_response("content"))


def get_logged_answers(reply_log: DataFrame) -> DataFrame:
    """Return the ``response`` from each prompt's earliest valid reply."""
    valid_reply = F.when(
        F.isnotnull("content"), F.struct("received_at", "reply_id", "content")
    )
    earliest_df = (
        _with_content(reply_log)
        .groupBy("prompt_id")
        .agg(F.min(valid_reply)["content"].alias("content"))
    )
    return earliest_df.dropna().select(
        "prompt_id", clean_response("content").alias("response")
    )


def build_progress_report(prompts: DataFrame, reply_log: DataFrame) -> DataFrame:
    """Count prompts, calls and retries by queue day and ``state`` (ok, failed, error or pending)."""
    calls = _with_content(reply_log).select(
        "reply_id",
        "prompt_id",
        "attempt",
        "http_status",
        F.isnotnull("content").alias("usable"),
    )
    state = F.when(F.bool_or("usable"), "ok").when(
        F.bool_or(F.col("http_status") != HTTP_OK), "failed"
    )
    prompt_stats = (
        calls.distinct()
        .groupBy("prompt_id")
        .agg(
            state.otherwise("error").alias("state"),
            F.count("*").alias("calls"),
            F.count_if(F.col("attempt") > 1).alias("retries"),
        )
    )
    return (
        prompts.select("prompt_id", F.col("queued_at").cast("date").alias("queue_day"))
        .join(prompt_stats, "prompt_id", "left")
        .fillna({"state": "pending", "calls": 0, "retries": 0})
        .groupBy("queue_day", "state")
        .agg(
            F.count("*").alias("prompt_count"),
            F.sum("calls").alias("call_count"),
            F.sum("retries").alias("retry_count"),
        )
    )
