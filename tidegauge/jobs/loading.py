"""Load raw packed rows into a partitioned table, quarantining those that fail dimension validation."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidegauge.cluster import materialize, run_concurrently, get_shuffle_parallelism
from tidegauge.functions.packed import field_count
from tidegauge.operators.lookup import join_lookup
from tidegauge.operators.packed import get_modal_dimensions
from tidegauge.sources.tables import (
    PartitionedTable,
    get_packed_quarantine_table,
    get_packed_table,
)

_PARTITION_COLUMNS = ["ds", "source"]


def load_packed_rows(
    raw_df: DataFrame, table: str, quarantine_table: str, rows_per_file: int = 2_000_000
) -> DataFrame:
    """Write the rows that match the most common dimension for their month and source, and quarantine the rest.

    Every (month, source) partition in ``raw_df`` is overwritten in both tables, even if it is now empty in one of them.
    Returns ``dimension, loaded_rows, null_rows, wrong_rows`` per month and source.
    """
    spark = raw_df.sparkSession
    report_df = materialize(
        get_modal_dimensions(raw_df, _PARTITION_COLUMNS).withColumnRenamed(
            "usual_rows", "loaded_rows"
        )
    )
    rejection_reason = F.when(F.isnull("features"), "null_features").when(
        field_count("features") != F.col("dimension"), "wrong_dimension"
    )
    rejected_count = F.col("null_rows") + F.col("wrong_rows")
    stats_df = report_df.select(
        *_PARTITION_COLUMNS,
        "dimension",
        "loaded_rows",
        rejected_count.alias("rejected_rows"),
    )
    flagged_df = join_lookup(raw_df, stats_df, _PARTITION_COLUMNS).withColumn(
        "reason", rejection_reason
    )

    def overwrite_partitions(
        target_table: PartitionedTable, condition: Column, count_column: str
    ) -> None:
        target_table.replace_with_nothing(stats_df.filter(F.col(count_column) == 0))
        target_table.replace_partitions(
            _repartition_for_write(
                flagged_df.filter(condition), count_column, rows_per_file
            )
        )

    write_specs = [
        (get_packed_table(spark, table), F.isnull("reason"), "loaded_rows"),
        (
            get_packed_quarantine_table(spark, quarantine_table),
            F.isnotnull("reason"),
            "rejected_rows",
        ),
    ]
    run_concurrently(spark, lambda spec: overwrite_partitions(*spec), write_specs)
    return report_df


def _repartition_for_write(
    df: DataFrame, count_column: str, rows_per_file: int
) -> DataFrame:
    """Send each small partition to one task, and salt large ones into one bucket per target output file."""
    row_hash = F.xxhash64(F.spark_partition_id(), "user_id", "features")
    file_no = F.pmod(row_hash, F.ceil(F.col(count_column) / rows_per_file))
    return df.withColumn("file_no", file_no).repartition(
        get_shuffle_parallelism(df.sparkSession), *_PARTITION_COLUMNS, "file_no"
    )


def read_rejected_rows(spark: SparkSession, quarantine_table: str) -> DataFrame:
    """Return the rows quarantined by the latest load of each month and source."""
    return get_packed_quarantine_table(spark, quarantine_table).read()
