"""Tests that streaming jobs process rows exactly once across failures and restarts."""

from functools import wraps
from pathlib import Path

import pytest
from tests.support import (
    data_dir,
    make_df,
    make_packed_df,
    to_sorted_tuples,
)
from tidegauge.sources.inputs import SCHEMAS
from tidegauge.streaming import features, models


def commit_file(folder: str, name: str) -> Path:
    return Path(folder.removeprefix("file:"), "checkpoint", "commits", name)


def fail_before_commit(job):
    """Wrap a job to simulate a crash and restart after its second batch is written but before it is committed."""

    @wraps(job)
    def wrapper(stream, folder: str, **kwargs):
        query = job(stream, folder=folder, **kwargs)
        query.awaitTermination()
        if query.lastProgress["batchId"] != 1:
            return query
        for name in ("1", ".1.crc"):
            commit_file(folder, name).unlink()
        return job(stream, folder=folder, **kwargs)

    return wrapper


def test_deduplicates_scores_across_batches(spark, tmp_path):
    input_dir = str(tmp_path / "inbox")
    output_dir = str(tmp_path / "metrics")
    schema = "score_id bigint, test_type string, label int, score double"
    positive = (1, "all", 1, 0.8)
    negative = (2, "all", 0, 0.1)
    late_negative = (3, "all", 0, 0.9)
    for batch, expected in (
        ([positive, negative, positive], (1, 1, 1.0, 1.0)),
        ([late_negative, negative, positive], (1, 2, 0.5, 0.5)),
    ):
        make_df(spark, schema, batch).write.parquet(input_dir, mode="append")
        models.track_auc_ks(
            spark.readStream.schema(schema).parquet(input_dir), output_dir
        ).awaitTermination()
        assert to_sorted_tuples(models.read_latest_auc_ks(spark, output_dir)) == [
            ("all", *expected)
        ]


def test_late_baseline_rows_update_drift_in_running_stream(spark, tmp_path):
    input_dir = str(tmp_path / "inbox")
    output_dir = str(tmp_path / "drift")
    edges_df = make_df(spark, "bin_edges", [("num0", [2.0], 202301, "app")])
    make_packed_df(spark, {202302: ["1", "3"]}).write.parquet(input_dir)
    stream_df = spark.readStream.schema(SCHEMAS["packed_features"]).parquet(input_dir)
    query = features.track_drift(
        stream_df, edges_df, 202301, output_dir, every="100 milliseconds"
    )
    try:
        query.processAllAvailable()
        assert to_sorted_tuples(features.read_latest_drift(spark, output_dir)) == [
            ("app", 202302, "num0", 2, None)
        ]
        make_packed_df(spark, {202301: ["0", "9"]}).coalesce(1).write.parquet(
            input_dir, mode="append"
        )
        query.processAllAvailable()
        assert to_sorted_tuples(features.read_latest_drift(spark, output_dir)) == [
            ("app", 202302, "num0", 2, 0.0)
        ]
    finally:
        query.stop()
