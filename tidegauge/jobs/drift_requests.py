"""Process a table of drift requests and write the results to a single PSI table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidegauge.cluster import materialize, ensure_min_partitions
from tidegauge.operators.requests import compute_requested_psi, validate_requests
from tidegauge.sources.tables import psi_table
from tidegauge.sources.versions import VersionedTable


def request_ledger(spark: SparkSession, path: str) -> VersionedTable:
    """Return the ledger of processed requests. ``refusal`` holds the rejection reason, or null if accepted."""
    return VersionedTable(
        spark, path, "run_id bigint, base bigint, source string, refusal string"
    )


def run_requests(
    requests_df: DataFrame,
    packed_df: DataFrame,
    boundaries_df: DataFrame,
    table: str,
    ledger_path: str,
    requests_per_step: int = 100,
) -> DataFrame:
    """Process requests not yet recorded in the ledger in batches, and return the stored PSI table.

    Each (base month, source) partition holds the result of the accepted request with the highest ``run_id``;
    requests it would immediately overwrite are skipped. Requests in a batch share scans of the feature data and
    are recorded in the ledger only after their scores are written, so an interrupted run redoes at most one batch.
    """
    if requests_per_step < 1:
        raise ValueError("requests_per_step must be at least 1")
    spark = requests_df.sparkSession
    target_table = psi_table(spark, table)
    ledger = request_ledger(spark, ledger_path)
    while True:
        processed_df = ledger.read()
        batch = (
            requests_df.join(processed_df, "run_id", "left_anti")
            .orderBy("run_id")
            .limit(requests_per_step)
            .toArrow()
        )
        if batch["run_id"].null_count:
            raise ValueError("every request needs a run_id")
        if batch.num_rows:
            # Filter on the batch's sources and earliest month to enable partition pruning.
            sources = batch["source_name"].unique().to_pylist()
            min_month = min(batch["ds"].to_pylist())
            filtered_df = packed_df.filter(
                F.col("source").isin(sources) & (F.col("ds") >= min_month)
            )
            validated_df = materialize(
                validate_requests(spark.createDataFrame(batch), filtered_df)
            )
            latest_requests_df = materialize(
                _get_latest_accepted_requests(validated_df, processed_df)
            )
            target_table.replace_partitions(
                compute_requested_psi(
                    latest_requests_df,
                    ensure_min_partitions(filtered_df),
                    boundaries_df,
                )
            )
            ledger.add(validated_df)
        if batch.num_rows < requests_per_step:
            return target_table.read()


def _get_latest_accepted_requests(
    validated_df: DataFrame, processed_df: DataFrame
) -> DataFrame:
    """Filter ``validated_df`` to the latest accepted request per base month and source across both inputs."""
    accepted_df = (
        validated_df.select(*processed_df.columns)
        .unionByName(processed_df)
        .filter(F.isnull("refusal"))
    )
    latest_ids_df = accepted_df.groupBy("base", "source").agg(
        F.max("run_id").alias("run_id")
    )
    return validated_df.join(latest_ids_df, "run_id", "left_semi")
