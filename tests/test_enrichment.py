"""Tests for chat requests, response parsing, retries and enrichment jobs. All prompts and responses are synthetic."""

import io
import json
import time
import urllib.error
import urllib.request
import urllib.response
from dataclasses import replace
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tests.odd_tables import make_chat_reply
from tests.support import (
    RecordingChatService,
    evaluate,
    make_df,
    make_prompts_df,
    to_sorted_tuples,
)
from tidegauge.functions.chat import reply_content
from tidegauge.jobs import enrichment
from tidegauge.jobs.enrichment import (
    enrich_distinct_prompts,
    enrich_prompts,
    resume_enrichment,
)
from tidegauge.operators.enrichment import ChatService, ask
from tidegauge.plans.enrichment import STAND_IN, chat_request_bodies
from tidegauge.sources.chat_clients import HttpChatClient


def test_request_bodies_round_trip_prompts(spark, odd_dir):
    rows = chat_request_bodies(spark, odd_dir, model="small").collect()
    assert len(rows) == 90 and any(row.prompt is None for row in rows)
    for row in rows:
        messages = [{"role": "user", "content": row.prompt}]
        assert json.loads(row.request_body) == {
            "model": "small",
            "search_info": True,
            "messages": messages,
        }
        assert not set("\r\n") & set(row.request_body)


def test_reply_content_requires_strict_json_with_string_content(spark):
    body = make_chat_reply("yes")
    valid_bodies = [
        body,
        f" {body}\n",
        make_chat_reply("yes", None),
        body.replace("}]", "}, 5]"),
        body[:-1] + ', "n": 1e999}',
    ]
    valid_bodies += [
        body.replace("}]", '}, {"a": 1, "a": 2}]'),
        body.replace('"message"', '"n": 1, "n": 2, "message"'),
    ]
    invalid_bodies = [
        json.dumps({"choices": [json.dumps({"message": {"content": "yes"}})]})
    ]
    invalid_bodies += [
        body + suffix for suffix in ("}", ",", body, f",{body}", '],"closed":true}')
    ]
    invalid_bodies += [
        body.replace('"', "'"),
        body.replace("}]", "},]"),
        body.replace("yes", "y\nes"),
        f"[{body}]",
    ]
    invalid_bodies += [
        body[:-1] + ', "n": NaN}',
        body[:-1] + ', "n": 01}',
        body.replace("choices", "Choices"),
    ]
    invalid_bodies += [
        make_chat_reply(True),
        make_chat_reply(1.5),
        '{"choices": {"0": {"message": {"content": "yes"}}}}',
        '"yes"',
    ]
    contents = evaluate(
        spark,
        "body string",
        valid_bodies + invalid_bodies,
        reply_content(F.lit(200), "body"),
    )
    assert dict(zip(valid_bodies + invalid_bodies, contents)) == dict.fromkeys(
        valid_bodies, "yes"
    ) | dict.fromkeys(invalid_bodies)


def test_only_errors_are_retried_and_reading_responses_makes_no_calls(spark, tmp_path):
    recorder = RecordingChatService(tmp_path / "calls")
    prompts_df = make_prompts_df(
        spark, "a b\n\tc", "always bad", "bad at once", "no", None
    )
    responses_df = enrich_prompts(
        prompts_df, recorder.service(), str(tmp_path / "answers")
    )
    assert to_sorted_tuples(
        responses_df.select("prompt_id", "response", "status", "attempts")
    ) == [
        (0, "Re:ab\tc", "ok", 1),
        (1, "None", "error", 3),
        (2, "Re:badatonce", "ok", 3),
        (3, "queryfailed.input=no", "failed", 1),
        (4, "queryfailed.input=None", "failed", 1),
    ]
    assert to_sorted_tuples(spark.table("output_data")) == to_sorted_tuples(
        responses_df.select("source", "response")
    )
    assert recorder.counts() == {
        "a b\n\tc": 1,
        "always bad": 3,
        "bad at once": 3,
        "no": 1,
        None: 1,
    }


def test_interrupted_job_repeats_at_most_one_batch_of_calls(
    spark, tmp_path, monkeypatch
):
    recorder = RecordingChatService(tmp_path / "calls")
    texts = [f"ask {i}" for i in range(30)]
    args = (
        make_prompts_df(spark, *texts),
        recorder.service(),
        str(tmp_path / "answers"),
    )
    batch_sizes = []

    def interrupt_second_batch(prompts_df, service):
        batch_sizes.append(prompts_df.count())
        if len(batch_sizes) == 2:
            ask(prompts_df, service).collect()
            raise InterruptedError
        return ask(prompts_df, service)

    monkeypatch.setattr(enrichment, "ask", interrupt_second_batch)
    with pytest.raises(InterruptedError):
        enrich_prompts(*args, prompts_per_step=10)
    responses_df = enrich_prompts(*args, prompts_per_step=30)
    assert to_sorted_tuples(responses_df.select("prompt_id", "source")) == list(
        enumerate(texts)
    )
    assert batch_sizes[0] > 0 and recorder.counts().total() == 30 + batch_sizes[1]


def test_response_without_content_is_not_retried(spark):
    body = make_chat_reply(None)
    (row,) = ask(
        make_prompts_df(spark, "one"),
        ChatService(lambda: lambda _: (200, body), pause_seconds=0),
    ).collect()
    assert (row.response, row.status, row.attempts) == ("None", "error", 1)


def test_prompt_builder_is_applied_to_requests(spark):
    service = replace(
        STAND_IN, build_prompt=lambda text: F.concat(F.lit("Name "), text)
    )
    responses_df = ask(make_prompts_df(spark, "one"), service)
    assert to_sorted_tuples(responses_df.select("input_dimension", "response")) == [
        ("one", "Re:Nameone")
    ]


def test_retries_wait_for_configured_delay(spark):
    def create_client():
        call_times = []

        def client(_):
            call_times.append(time.monotonic())
            return 200, json.dumps(
                {
                    "choices": [
                        {"message": {"content": str(call_times[2] - call_times[0])}}
                    ]
                }
            )

        return client

    (row,) = ask(
        make_prompts_df(spark, "wait"), ChatService(create_client, pause_seconds=0.1)
    ).collect()
    assert row.attempts == 3 and float(row.response) >= 0.2


def test_client_count_matches_configured_concurrency(spark):
    def create_client():
        body = json.dumps(
            {"choices": [{"message": {"content": str(time.monotonic_ns())}}]}
        )
        return lambda _: time.sleep(0.1) or (200, body)

    responses_df = ask(
        make_prompts_df(spark, *["same"] * 160), ChatService(create_client, callers=20)
    )
    assert responses_df.select("response").distinct().count() == 20


def test_deduplicates_calls_for_identical_prompts(spark, tmp_path):
    recorder = RecordingChatService(tmp_path / "calls")
    prompts_df = make_prompts_df(spark, "abc", "abc", "Abc", None, None)
    responses_df = enrich_distinct_prompts(
        prompts_df, recorder.service(), str(tmp_path / "answers")
    )
    for _ in range(2):
        calls_df = responses_df.select("prompt_id", "asked_id", "calls")
        assert to_sorted_tuples(calls_df) == [
            (0, 0, 1),
            (1, 0, 0),
            (2, 2, 1),
            (3, 3, 1),
            (4, 3, 0),
        ]
    assert recorder.counts() == {"abc": 1, "Abc": 1, None: 1}


def test_resume_sends_only_prompts_without_successful_response(spark, tmp_path):
    recorder = RecordingChatService(tmp_path / "calls")
    prompts_df = make_prompts_df(spark, "logged", "refused", "new", "no")
    log_rows = [
        (1, 0, 1, 200, make_chat_reply("from log")),
        (2, 1, 1, 500, make_chat_reply("ignored")),
    ]
    log_df = make_df(
        spark, "reply_log", [(*row, None, datetime(2024, 1, 1)) for row in log_rows]
    )
    for _ in range(2):
        responses_df = resume_enrichment(
            prompts_df,
            log_df,
            recorder.service(),
            str(tmp_path / "answers"),
            prompts_per_step=2,
        )
        assert to_sorted_tuples(responses_df) == [
            (0, "logged", "fromlog", "ok", "log"),
            (1, "refused", "Re:refused", "ok", "call"),
            (2, "new", "Re:new", "ok", "call"),
            (3, "no", "queryfailed.input=no", "failed", "call"),
        ]
    assert recorder.counts() == {"refused": 1, "new": 1, "no": 2}


def test_http_client_posts_json_and_returns_error_responses(monkeypatch):
    def fake_urlopen(request, timeout):
        if request.get_header("Authorization") != "Bearer made-up":
            raise urllib.error.HTTPError(
                request.full_url, 401, "", {}, io.BytesIO(b"denied")
            )
        assert (request.get_method(), request.get_header("Content-type")) == (
            "POST",
            "application/json",
        )
        return urllib.response.addinfourl(
            io.BytesIO(request.data), {}, request.full_url, 200
        )

    # The URL and token are dummy values; no network requests are made.
    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    monkeypatch.setenv("CHAT_TOKEN", "made-up")
    assert HttpChatClient("https://chat.example/v1", "CHAT_TOKEN")('"汉"') == (
        200,
        '"汉"',
    )
    assert HttpChatClient("https://chat.example/v1")("{}") == (401, "denied")
