"""Run NumPy kernels over text in Spark tasks, using size-limited Arrow batches."""

import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SLICE_BYTES = 1 << 20

_ROW_OVERHEAD_BYTES = 64
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4_000_000

# A kernel consumes all batches of one task and yields the columns of each output batch as arrays or lists.
Kernel = Callable[[Iterator[pa.RecordBatch]], Iterable[Sequence]]


def temp_column_name(prefix: str) -> str:
    """Generate a unique column name that will not collide with the caller's columns."""
    return f"_{prefix}_{uuid.uuid4().hex[:12]}"


def text_or_empty(column: str = "text") -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return F.coalesce(F.col(column), F.lit(""))


def slice_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int, column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Yield non-empty slices holding at most ``max_bytes`` of ``column``, plus one row. Values are never split."""
    for batch in batches:
        sizes = (
            pc.binary_length(batch[column]).fill_null(0).to_numpy().astype(np.int64)
            + _ROW_OVERHEAD_BYTES
        )
        starts = np.flatnonzero(
            np.diff((np.cumsum(sizes) - sizes) // max_bytes, prepend=-1)
        )
        for start, end in pairwise([*starts.tolist(), len(batch)]):
            yield batch.slice(start, end - start)


def _to_record_batches(
    results: Iterable[Sequence], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    for columns in results:
        arrays = [
            (
                column.cast(field.type)
                if isinstance(column, pa.Array)
                else pa.array(column, field.type)
            )
            for column, field in zip(columns, schema, strict=True)
        ]
        yield pa.RecordBatch.from_arrays(arrays, schema=schema)
    # The Python worker is reused across tasks and would otherwise retain Arrow's pooled memory.
    pa.default_memory_pool().release_unused()


def _limit_arrow_batch_size(df: DataFrame) -> None:
    """Cap the Arrow batch size unless already configured. Spark's default 64 MB batches each have several off-heap copies."""
    if df.sparkSession.conf.get(_BATCH_SETTING, None) is None:
        df.sparkSession.conf.set(_BATCH_SETTING, _BATCH_BYTES)


def map_batches(df: DataFrame, kernel: Kernel, schema: str) -> DataFrame:
    """Apply ``kernel`` to the Arrow batches of each partition."""
    _limit_arrow_batch_size(df)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return df.mapInArrow(
        lambda batches: _to_record_batches(kernel(batches), arrow_schema), schema
    )


def map_texts(
    df: DataFrame, kernel: Kernel, schema: str, slice_bytes: int = SLICE_BYTES
) -> DataFrame:
    """Like :func:`map_batches`, with each batch holding about ``slice_bytes`` of the ``text`` column."""
    return map_batches(
        df, lambda batches: kernel(slice_batches(batches, slice_bytes)), schema
    )


def with_text_columns(
    docs: DataFrame, kernel: Kernel, schema: str, slice_bytes: int = SLICE_BYTES
) -> DataFrame:
    """Add the columns of ``schema``, replacing any of the same name. ``kernel`` must yield one row per input text.

    Only the text column is serialized to Python, and it is not sent back to the JVM.
    """
    _limit_arrow_batch_size(docs)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def apply_kernel(text_arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        batches = slice_batches(
            (pa.record_batch({"text": texts}) for texts in text_arrays), slice_bytes
        )
        for batch in _to_record_batches(kernel(batches), arrow_schema):
            yield batch.to_struct_array()

    # Spark would inline a deterministic UDF into every filter on its result and re-evaluate it for each.
    kernel_udf = F.arrow_udf(apply_kernel, spark_schema).asNondeterministic()
    result_column = temp_column_name("result")
    result_df = docs.withColumn(result_column, kernel_udf("text"))
    return result_df.withColumns(
        {name: F.col(result_column)[name] for name in spark_schema.names}
    ).drop(result_column)


def binary_column(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array with one value for each ``values[offsets[i]:offsets[i + 1]]``."""
    byte_offsets = np.asarray(offsets, np.int64) * values.itemsize
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(byte_offsets) - 1, buffers)


def flatten_binary_column(
    column: pa.Array | pa.ChunkedArray, dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets of a binary or string column without nulls. Inverse of :func:`binary_column`."""
    column = column.cast(pa.large_binary())
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    _, byte_offsets, data = column.buffers()
    byte_offsets = np.frombuffer(
        byte_offsets, np.int64, len(column) + 1, 8 * column.offset
    )
    values = np.frombuffer(data or b"", np.uint8)[
        byte_offsets[0] : byte_offsets[-1]
    ].view(dtype)
    return values, (byte_offsets - byte_offsets[0]) // values.itemsize
