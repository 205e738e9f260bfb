"""Cluster utilities for shared storage, checkpointing, session configuration and parallelism."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors, and use it for checkpoints if none is set.

    Local sessions fall back to a temporary directory that is deleted on process exit.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not shared_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="tidegauge-")
        atexit.register(shutil.rmtree, shared_dir, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def new_run_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_folder(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory so the result survives executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def write_staging_table(rows: DataFrame, name: str) -> DataFrame:
    """Like :func:`materialize`, but write compressed Parquet so downstream reads can prune columns."""
    staging_dir = new_run_folder(rows.sparkSession, name)
    rows.write.parquet(staging_dir, compression="zstd")
    return rows.sparkSession.read.schema(rows.schema).parquet(staging_dir)


def get_shuffle_parallelism(spark: SparkSession) -> int:
    """Return the expected number of post-shuffle tasks."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition a scan with fewer partitions than cores, so expensive per-row work uses every core.

    Scans with at least one partition per core, such as those of large tables, are returned unchanged. This reads no
    rows but does trigger file listing, so apply filters first.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(num_cores) if df.rdd.getNumPartitions() < num_cores else df


@contextmanager
def session_settings(
    spark: SparkSession, values: Mapping[str, str | int]
) -> Iterator[None]:
    """Temporarily override session configs. Streaming queries started inside the block retain the overrides."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def sort_fallback_threshold(
    spark: SparkSession, max_groups: int
) -> AbstractContextManager[None]:
    """Temporarily set how many per-group sketches a task holds before falling back to sort-based aggregation.

    Spark's default of 128 is below the feature count of a single wide source.
    """
    return session_settings(
        spark, {"spark.sql.objectHashAggregate.sortBased.fallbackThreshold": max_groups}
    )


def run_concurrently(
    spark: SparkSession, job: Callable, job_args: Iterable, parallelism: int = 4
) -> list:
    """Run ``job(arg)`` for each argument in a thread pool, so concurrent jobs can use otherwise idle cores."""
    with ThreadPoolExecutor(parallelism) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), arg) for arg in job_args
        ]
        return [future.result() for future in futures]
