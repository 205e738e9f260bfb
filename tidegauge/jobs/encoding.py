"""Jobs that persist sparse feature text and the dictionaries and matrices derived from it."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidegauge.functions.common import is_binary_label
from tidegauge.functions.sparse import KEY
from tidegauge.operators.packed import sparse_rows
from tidegauge.operators.sparse import (
    build_dictionary,
    extend_dictionary,
    build_csr_matrix,
    find_rejected_tokens,
)
from tidegauge.sources.models import DICTIONARY_SCHEMA
from tidegauge.sources.tables import get_sparse_row_table, write_parquet
from tidegauge.sources.versions import VersionedTable, new_version


def dictionary_table(spark: SparkSession, folder: str) -> VersionedTable:
    """Return the versioned feature dictionary table in ``folder``."""
    return VersionedTable(spark, folder, DICTIONARY_SCHEMA)


def save_dictionary(samples: DataFrame, folder: str) -> DataFrame:
    """Build the samples' feature dictionary, save it as a new version in ``folder``, and return it."""
    return dictionary_table(samples.sparkSession, folder).add(build_dictionary(samples))


def refresh_dictionary(samples: DataFrame, folder: str, batch_id: str) -> DataFrame:
    """Save a dictionary version extended with new samples' keys, and return the ``old_index`` to ``new_index`` mapping.

    The update is incremental: earlier samples are not reread, and the old version is retained for models that use it.
    The version is labelled with ``batch_id``, so a rerun is idempotent: no double counting, and the same mapping.
    """
    table = dictionary_table(samples.sparkSession, folder)
    batch_versions = [
        version for version in table.versions() if version.label == batch_id
    ]
    old_df = table.latest(before=batch_versions[0].number if batch_versions else None)
    new_df = (
        table.read(batch_versions)
        if batch_versions
        else table.add(extend_dictionary(old_df, samples), label=batch_id)
    )
    return (
        new_df.withColumnRenamed("feature_position", "new_index")
        .join(
            old_df.select(KEY, F.col("feature_position").alias("old_index")),
            KEY,
            "left",
        )
        .select(KEY, "old_index", "new_index")
    )


def save_matrix(samples: DataFrame, folder: str) -> DataFrame:
    """Save the labelled samples' matrix ``rows`` and their ``dictionary`` as one version, and return the rows."""
    labelled_df = samples.filter(is_binary_label("label"))
    with new_version(samples.sparkSession, folder) as version:
        dictionary_df = write_parquet(
            build_dictionary(labelled_df), f"{version.path}/dictionary"
        )
        return write_parquet(
            build_csr_matrix(labelled_df, dictionary_df), f"{version.path}/rows"
        )


def quarantine_tokens(samples: DataFrame, folder: str) -> DataFrame:
    """Save the tokens that encoding would drop as a new version in ``folder``, and return them."""
    schema = "sample_id bigint, token_no int, token string, reason string"
    return VersionedTable(samples.sparkSession, folder, schema).add(
        find_rejected_tokens(samples)
    )


def store_sparse_rows(
    packed: DataFrame,
    table: str,
    months: Sequence[int] | None = None,
    sources: Sequence[str] | None = None,
) -> DataFrame:
    """Write the features of ``sources`` as one sparse text row per user and month; return the rows for ``months``.

    Defaults to all months and sources in ``packed``. Each month's partition is overwritten, even if it is now empty.
    """
    spark = packed.sparkSession
    target_table = get_sparse_row_table(packed.sparkSession, table)
    month_filter = F.lit(True) if months is None else F.col("ds").isin(list(months))
    filtered_df = packed.filter(
        month_filter
        if sources is None
        else month_filter & F.col("source").isin(list(sources))
    )
    months_df = (
        packed.select("ds")
        if months is None
        else spark.createDataFrame([(ds,) for ds in months], "ds bigint")
    )
    non_empty_months_df = filtered_df.dropna(subset=["user_id", "features"]).select(
        "ds"
    )
    target_table.replace_with_nothing(
        months_df.distinct().subtract(non_empty_months_df.distinct())
    )
    target_table.replace_partitions(sparse_rows(filtered_df))
    return target_table.read().filter(month_filter)
