"""Schemas and readers for the input tables."""

from collections.abc import Collection
from contextlib import suppress

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

SCHEMAS = {
    "packed_features": (
        "user_id bigint, phone_enc string, features string, ds bigint, source string, loaded_at timestamp_ntz"
    ),
    "bin_edges": "feature_index string, quantiles array<float>, ds bigint, source_name string",
    "monitor_runs": "run_id bigint, ds bigint, source_name string, ds_start string, ds_len int",
    "train_samples": "sample_id bigint, user_id bigint, ds bigint, libsvm_feature string, label int",
    "predict_samples": (
        "sample_id bigint, user_id bigint, ds bigint, test_type string, libsvm_feature string, label int"
    ),
    "model_trees": (
        "tree_no int, node_no int, feature_key string, threshold double, absent_left boolean, weight double"
    ),
    "model_scores": (
        "score_id bigint, user_id bigint, date_key string, test_type string, label int, score double, "
        "challenger_score double, received_at timestamp_ntz"
    ),
    "prompt_inputs": "prompt_id bigint, input_dimension string, queued_at timestamp_ntz",
    "reply_log": (
        "reply_id bigint, prompt_id bigint, attempt int, http_status int, body string, error_text string, "
        "received_at timestamp_ntz"
    ),
    "corpus_lines": "line_id bigint, folder string, file_name string, text string",
    "token_pieces": "piece string, token_code int",
    "token_lists": "seq_id bigint, shard string, input_ids array<int>, attention_mask array<int>",
    "tokenizer_files": "file_name string, content string",
}

# Packed-feature columns that the load, quantile and drift jobs do not require.
PACKED_OPTIONAL_COLUMNS = ("user_id", "phone_enc", "loaded_at")


def is_path(location: str) -> bool:
    """Return whether ``location`` is a path (contains a slash) rather than a catalog table name."""
    return "/" in location


def get_optional_columns(dataset: str, *required_columns: str) -> list[str]:
    """Return the columns in the schema of ``dataset`` that are not in ``required_columns``."""
    return [
        name
        for name in StructType.fromDDL(SCHEMAS[dataset]).names
        if name not in required_columns
    ]


def _require_columns(
    df: DataFrame, location: str, schema: str, optional: Collection[str]
) -> set[str]:
    actual_columns = {column.lower() for column in df.columns}
    if missing := [
        name
        for name in StructType.fromDDL(schema).names
        if name not in {*actual_columns, *optional}
    ]:
        raise ValueError(f"{location} lacks the columns {missing}")
    return actual_columns


def read_catalog_table(
    spark: SparkSession, table_name: str, schema: str, optional: Collection[str] = ()
) -> DataFrame:
    """Read a table or view and conform it to ``schema``. Missing ``optional`` columns are filled with null."""
    df = spark.table(table_name)
    actual_columns = _require_columns(df, table_name, schema, optional)
    return df.select(
        *[
            (F.col(field.name) if field.name in actual_columns else F.lit(None))
            .cast(field.dataType)
            .alias(field.name)
            for field in StructType.fromDDL(schema)
        ]
    )


def read_input(
    spark: SparkSession, location: str, dataset: str, optional: Collection[str] = ()
) -> DataFrame:
    """Read a Parquet path or a catalog table with the schema of ``dataset``.

    A missing column raises ``ValueError`` unless it is ``optional``. Without this check, Spark would silently read
    it as null and the job would produce meaningless results.
    """
    if not is_path(location):
        return read_catalog_table(spark, location, SCHEMAS[dataset], optional)
    # The schema is inferred from one file's footer. If that file is unreadable, defer to the scan, which may skip it.
    with suppress(AnalysisException):
        inferred_df = spark.read.option("ignoreCorruptFiles", True).parquet(location)
        _require_columns(inferred_df, location, SCHEMAS[dataset], optional)
    return spark.read.schema(SCHEMAS[dataset]).parquet(location)


def load(spark: SparkSession, data_dir: str, dataset: str) -> DataFrame:
    """Read ``{data_dir}/{dataset}.parquet``."""
    return read_input(spark, f"{data_dir}/{dataset}.parquet", dataset)
