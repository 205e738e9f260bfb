"""Streaming model scoring and evaluation."""

from collections.abc import Iterator
from itertools import takewhile

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidegauge.cluster import session_settings
from tidegauge.functions.bins import bin_label
from tidegauge.functions.sparse import TEXT
from tidegauge.operators.binning import bin_columns
from tidegauge.operators.lookup import join_lookup
from tidegauge.operators.ranking import (
    auc_ks,
    class_counts,
    filter_evaluable_rows,
    merge_class_counts,
)
from tidegauge.operators.trees import with_score
from tidegauge.sources.versions import VersionedTable, iter_versions_newest_first
from tidegauge.streaming.runner import append_to_table, read_appended, start

BATCHES_PER_COMPACTION = 8

_ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def score_stream(
    samples: DataFrame,
    trees: DataFrame,
    boundaries: DataFrame,
    base_month: int,
    source: str,
    folder: str,
    every: str | None = None,
) -> StreamingQuery:
    """Append each sample's ``score`` and ``bin``, using the bin boundaries for ``base_month`` and ``source``."""
    id_columns = ["sample_id", "ds"]
    binned = bin_columns(
        with_score(samples.select(*id_columns, TEXT), trees),
        id_columns,
        ["score"],
        boundaries,
        base_month,
        source,
    )
    return append_to_table(
        binned.select(*id_columns, F.col("value").alias("score"), bin_label()),
        folder,
        every,
    )


def read_streamed_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Read the scores written by :func:`score_stream`."""
    return read_appended(
        spark, folder, "sample_id bigint, ds bigint, score double, bin string"
    )


def _get_metrics_table(spark: SparkSession, folder: str) -> VersionedTable:
    schema = (
        "test_type string, positives bigint, negatives bigint, auc double, ks double"
    )
    return VersionedTable(spark, f"{folder}/metrics", schema)


def track_auc_ks(
    scores: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Write the exact AUC and KS of every test group after each micro-batch, deduplicating by ``score_id``.

    Duplicates can arrive arbitrarily late, so all IDs are retained, in RocksDB rather than in memory. Each batch writes
    its class counts per score, and every eighth compacts the cumulative counts into a snapshot, so a batch reads one
    snapshot and at most eight incremental versions. Metrics are recomputed only for groups present in the batch.
    """
    spark = scores.sparkSession
    group_keys = ["test_type"]
    schema = "test_type string, value double, pos bigint, neg bigint"
    counts_table, compacted_table = (
        VersionedTable(spark, f"{folder}/{name}", schema)
        for name in ("counts", "compacted")
    )
    metrics_table = _get_metrics_table(spark, folder)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        updated_groups = (
            counts_table.add(class_counts(batch_df, group_keys), batch_id)
            .select(*group_keys)
            .distinct()
        )
        cycle_start = batch_id - batch_id % BATCHES_PER_COMPACTION
        recent_versions = takewhile(
            lambda version: version.number >= cycle_start,
            iter_versions_newest_first(spark, counts_table.root),
        )
        counts = compacted_table.latest(before=cycle_start).unionByName(
            counts_table.read(list(recent_versions))
        )
        if batch_id == cycle_start + BATCHES_PER_COMPACTION - 1:
            counts = compacted_table.add(
                merge_class_counts(counts, group_keys), batch_id
            )
        updated_counts = merge_class_counts(
            join_lookup(counts, updated_groups, group_keys, "left_semi"), group_keys
        )
        unchanged_metrics = metrics_table.latest(before=batch_id).join(
            updated_groups, group_keys, "left_anti"
        )
        metrics_table.add(
            auc_ks(updated_counts, group_keys).unionByName(unchanged_metrics), batch_id
        )

    valid_scores = filter_evaluable_rows(scores, "score").filter(
        F.isnotnull("test_type")
    )
    deduplicated = _deduplicate_scores(
        valid_scores.select("score_id", "test_type", "label", "score")
    )
    with session_settings(spark, _ROCKSDB_STATE_STORE_CONF):
        return start(deduplicated.writeStream.foreachBatch(write_batch), folder, every)


def _deduplicate_scores(scores: DataFrame) -> DataFrame:
    """Deduplicate by ``score_id``, emitting each ID in the first micro-batch that contains it.

    Identical rows within an Arrow batch are dropped before the shuffle, so heavy duplication does not cause skew.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.schema.names, use_threads=False
            ).aggregate([]).to_batches()

    return scores.mapInArrow(
        deduplicate_batches, scores.schema.toNullable()
    ).dropDuplicates(["score_id"])


def read_latest_auc_ks(spark: SparkSession, folder: str) -> DataFrame:
    """Read the latest metrics written by :func:`track_auc_ks`."""
    return _get_metrics_table(spark, folder).latest()
