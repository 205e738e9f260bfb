"""Helpers for building small inputs and comparing results."""

import json
import math
import os
import re
import uuid
from collections import Counter
from contextlib import redirect_stdout
from io import StringIO
from pathlib import Path

import duckdb
import pyarrow as pa
import tokenizers
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tidegauge.cluster import session_settings
from tidegauge.operators.enrichment import ChatService
from tidegauge.operators.lookup import BROADCAST_LIMIT_SETTING
from tidegauge.sources.chat_clients import FakeChatClient
from tidegauge.sources.inputs import SCHEMAS


def data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def arrow_table(schema: str, rows: list) -> pa.Table:
    """Build an Arrow table from tuples or dicts. Columns missing from a dict are null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        (
            row
            if isinstance(row, dict)
            else dict(zip(arrow_schema.names, row, strict=True))
        )
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(spark: SparkSession, schema: str, rows: list) -> DataFrame:
    """Create a DataFrame. ``schema`` is either a DDL string or the name of an input table."""
    return spark.createDataFrame(
        arrow_table(SCHEMAS.get(schema, schema), rows), SCHEMAS.get(schema, schema)
    )


def make_packed_df(
    spark: SparkSession, features_by_month: dict[int, list], source: str = "app"
) -> DataFrame:
    """Create a ``packed_features`` DataFrame for one source from each month's feature strings."""
    rows = [
        {"features": features, "ds": ds, "source": source}
        for ds in features_by_month
        for features in features_by_month[ds]
    ]
    return make_df(spark, "packed_features", rows)


def make_prompts_df(spark: SparkSession, *texts: str | None) -> DataFrame:
    return make_df(
        spark, "prompt_id bigint, input_dimension string", list(enumerate(texts))
    )


def evaluate(spark: SparkSession, schema: str, rows: list, expression: Column) -> list:
    """Evaluate ``expression`` on executors and return its values in row order. Single-column rows may be scalars."""
    indexed_rows = [
        (i, *(row if isinstance(row, tuple) else [row])) for i, row in enumerate(rows)
    ]
    results = (
        make_df(spark, f"row_no int, {schema}", indexed_rows)
        .repartition(2)
        .select("row_no", expression)
    )
    return [value for _, value in sorted(results.collect())]


class RecordingChatService:
    """Fake chat service that records each request from any Spark task in a separate file."""

    def __init__(self, folder: Path):
        self.folder = folder
        folder.mkdir()

    def service(self) -> ChatService:
        folder = self.folder

        class RecordingClient(FakeChatClient):
            def __call__(self, request_body: str) -> tuple[int, str]:
                (folder / uuid.uuid4().hex).write_bytes(request_body.encode())
                return super().__call__(request_body)

        return ChatService(RecordingClient, pause_seconds=0)

    def counts(self) -> Counter:
        """Return the number of requests sent for each prompt."""
        return Counter(
            json.loads(path.read_bytes())["messages"][0]["content"]
            for path in self.folder.iterdir()
        )


def word_tokenizer_json() -> str:
    """Return the JSON for a two-word tokenizer with truncation and padding enabled."""
    tokenizer = tokenizers.Tokenizer(
        tokenizers.models.WordLevel({"?": 0, "low": 1, "tide": 2}, "?")
    )
    tokenizer.pre_tokenizer = tokenizers.pre_tokenizers.Whitespace()
    tokenizer.enable_truncation(8)
    tokenizer.enable_padding(length=8)
    return tokenizer.to_str()


def run_sql(folder: str, sql: str) -> pa.Table:
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            conn.execute(f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'")
        return pa.table(conn.sql(sql))


def _sort_key(value):
    if isinstance(value, (list, tuple)):
        return (2, [_sort_key(item) for item in value])
    if value is None or value != value:
        return (0 if value is None else 1, 0)
    return (2, value)


def _is_close(left, right) -> bool:
    if isinstance(left, (list, tuple)) and isinstance(right, (list, tuple)):
        return left == right or (
            len(left) == len(right) and all(map(_is_close, left, right))
        )
    if isinstance(left, float) and isinstance(right, (int, float)):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12) or (
            left != left and right != right
        )
    return left == right


def to_sorted_tuples(result) -> list[tuple]:
    """Convert a DataFrame, Arrow table or list to tuples, sorted by non-float columns first."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*(column.to_pylist() for column in result.columns))
    rows = [tuple(row) for row in result]
    has_floats = [
        any(isinstance(value, float) for value in column) for column in zip(*rows)
    ]
    column_order = sorted(range(len(has_floats)), key=has_floats.__getitem__)
    return sorted(rows, key=lambda row: [_sort_key(row[i]) for i in column_order])


def assert_same_rows(actual, expected, label: str = "result") -> None:
    """Assert that the rows are equal as multisets, within floating-point tolerance."""
    actual, expected = to_sorted_tuples(actual), to_sorted_tuples(expected)
    mismatches = [(a, e) for a, e in zip(actual, expected) if not _is_close(a, e)]
    assert (
        not mismatches
    ), f"{label}: {len(mismatches)} of {len(expected)} rows differ, the first being {mismatches[0]}"
    assert len(actual) == len(
        expected
    ), f"{label}: {len(actual)} rows instead of {len(expected)}"


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (
            f.name,
            f"list of {f.type.value_type}" if pa.types.is_list(f.type) else str(f.type),
        )
        for f in table.schema
    ]


def assert_matches_sql(df: DataFrame, folder: str, sql: str) -> None:
    actual = df.toArrow()
    expected = run_sql(folder, sql)
    assert _get_column_types(actual) == _get_column_types(
        expected
    ), f"{_get_column_types(actual)} are not {_get_column_types(expected)}"
    assert_same_rows(actual, expected, folder)


def list_data_files(folder: Path) -> dict[str, int]:
    """Map the relative path of each non-hidden file under ``folder`` to its modification time."""
    paths = (path for path in folder.rglob("[!._]*") if path.is_file())
    return {str(path.relative_to(folder)): path.stat().st_mtime_ns for path in paths}


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def count_plan_nodes(df: DataFrame, prefix: str) -> int:
    """Count the physical plan operators whose name starts with ``prefix``."""
    return len(re.findall(rf"^\(\d+\) {prefix}", get_query_plan(df), re.MULTILINE))


def broadcast_threshold(spark: SparkSession, max_bytes: int):
    """Return a context manager in which lookups larger than ``max_bytes`` are not broadcast."""
    return session_settings(spark, {BROADCAST_LIMIT_SETTING: max_bytes})
