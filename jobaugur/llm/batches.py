"""Utilities for running NumPy code over a text column in size-limited Arrow batches."""

from __future__ import annotations

import gc
import uuid
from collections.abc import Callable, Iterator, Sequence
from typing import Any, TypeVar

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

BATCH_BYTES = 4 << 20

_ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

Value = TypeVar("Value")


def sanitize_text(column: Column | str = "text") -> Column:
    """Sanitize text for all operators: replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    text = F.col(column) if isinstance(column, str) else column
    return F.make_valid_utf8(F.coalesce(text.cast("string"), F.lit("")))


def temp_column_name() -> str:
    """Generate a temporary column name that will not collide with input columns."""
    return f"_{uuid.uuid4().hex}"


def arrow_schema(ddl: str) -> pa.Schema:
    """Convert a DDL string such as ``"id long, text string"`` to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(ddl))


def record_batch(schema: pa.Schema, columns: Sequence[Any]) -> pa.RecordBatch:
    """Build a record batch from one Arrow array, NumPy array or list per field."""
    arrays = [
        (
            column.cast(field.type)
            if isinstance(column, pa.Array)
            else pa.array(column, field.type)
        )
        for column, field in zip(columns, schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def add_columns_in_batches(
    df: DataFrame,
    input_col: Column,
    func: Callable[[pa.Array], Sequence[Any]],
    output_ddl: str,
) -> DataFrame:
    """Add the columns declared in ``output_ddl`` by applying ``func`` to batches of ``input_col``, without a shuffle.

    Only ``input_col`` is serialized to Python. Existing columns with the same names are replaced; all others are kept.
    """
    schema = arrow_schema(output_ddl)
    limit_arrow_batches(df.sparkSession)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk in bounded_slices(batch):
                yield record_batch(schema, func(chunk)).to_struct_array()
        release_memory()

    # Mark the UDF nondeterministic; otherwise a filter on a new column would be pushed down and evaluate it twice.
    batch_udf = F.arrow_udf(
        process_batches, StructType.fromDDL(output_ddl)
    ).asNondeterministic()
    temp_col = temp_column_name()
    result_df = df.withColumn(temp_col, batch_udf(input_col))
    return result_df.withColumns(
        {name: F.col(temp_col)[name] for name in schema.names}
    ).drop(temp_col)


def limit_arrow_batches(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to roughly ``BATCH_BYTES``, unless the session already sets a limit.

    Spark's default is 64 MB, and both the JVM and Python hold several copies of each batch outside the executor heap.
    """
    if spark.conf.get(_ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(_ARROW_BATCH_SETTING, BATCH_BYTES * 3 // 4)


def release_memory() -> None:
    """Release unused memory to the OS. Python workers are reused and would otherwise retain their peak allocation."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def bounded_slices(values: Value, max_bytes: int = BATCH_BYTES) -> Iterator[Value]:
    """Yield consecutive non-empty slices of an Arrow array or batch. A row larger than ``max_bytes`` is not split."""
    if len(values) > 1 and values.nbytes > max_bytes:
        middle = len(values) // 2
        yield from bounded_slices(values[:middle], max_bytes)
        yield from bounded_slices(values[middle:], max_bytes)
    elif len(values):
        yield values


def cache_per_worker(
    spark: SparkSession, factory: Callable[[], Value]
) -> Callable[[], Value]:
    """Return a getter that calls ``factory`` once per Python worker, so tables and caches are reused across tasks."""
    broadcast_cache = spark.sparkContext.broadcast(
        {"build": cloudpickle.dumps(factory)}
    )

    def get_or_create() -> Value:
        cache = broadcast_cache.value
        if "value" not in cache:
            # Free objects left on this worker by completed jobs before allocating more.
            gc.collect()
            cache["value"] = cloudpickle.loads(cache["build"])()
            del cache["build"]
            release_memory()
        return cache["value"]

    return get_or_create


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all texts and the offsets that delimit each text."""
    _, offsets_buffer, data = (binary := texts.cast(pa.large_binary())).buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def strings_from_utf8_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow string array from bytes and offsets. Inverse of :func:`utf8_bytes`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_string(), len(offsets) - 1, buffers)


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert lengths to cumulative start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concatenated_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])
