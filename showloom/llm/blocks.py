"""Helpers for running NumPy and Arrow code over a DataFrame in size-bounded blocks.

Spark sizes Arrow batches mainly by row count, and the arrays derived from a batch of long texts are
many times its size. Blocks are sized in bytes, so a task's memory depends only on its longest row.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

BLOCK_BYTES = 2 << 20

# Maps each column name to its values: a list, a NumPy array or an Arrow array.
Columns = Mapping[str, object]


def lengths_to_offsets(lengths: Iterable[int] | np.ndarray) -> np.ndarray:
    """Convert lengths to cumulative start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def binary_to_buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the contiguous data buffer and value offsets of a string or binary array."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    starts = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[starts[0] : starts[-1]],
        starts - starts[0],
    )


def buffers_to_binary(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from a data buffer and offsets. Inverse of ``binary_to_buffers``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def build_list_array(values: object, lengths: Iterable[int] | np.ndarray) -> pa.Array:
    """Build a list array by splitting flat values into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def _row_ranges(values: pa.Array, block_bytes: int) -> list[slice]:
    if pa.types.is_list(values.type):
        sizes = 8 * pc.list_value_length(values).fill_null(0).to_numpy().astype(
            np.int64
        )
    else:
        sizes = pc.binary_length(values).fill_null(0).to_numpy()
    starts = np.flatnonzero(
        np.diff(lengths_to_offsets(sizes)[:-1] // block_bytes, prepend=-1)
    )
    return [
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(values)])
    ]


def iter_blocks(
    batches: Iterable[pa.RecordBatch],
    col_name: str = "text",
    block_bytes: int = BLOCK_BYTES,
) -> Iterator[pa.RecordBatch]:
    """Slice batches into blocks with about ``block_bytes`` in ``col_name``, keeping rows whole."""
    for batch in batches:
        for rows in _row_ranges(batch[col_name], block_bytes):
            yield batch[rows]


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    def as_array(values: object, data_type: pa.DataType) -> pa.Array:
        is_arrow = isinstance(values, pa.Array)
        return values.cast(data_type) if is_arrow else pa.array(values, data_type)

    return pa.record_batch(
        [as_array(columns[f.name], f.type) for f in schema], schema=schema
    )


def map_batches(
    df: DataFrame,
    compute: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema_ddl: str,
) -> DataFrame:
    """Apply ``compute`` to each partition's batches. ``schema_ddl`` declares the output schema."""
    schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(schema)
    return df.mapInArrow(
        lambda batches: (
            _to_record_batch(result, arrow_schema) for result in compute(batches)
        ),
        schema,
    )


def with_computed_columns(
    df: DataFrame,
    input_col: Column,
    compute: Callable[[Iterator[pa.Array]], Iterable[Columns]],
    schema_ddl: str,
) -> DataFrame:
    """Add the columns in ``schema_ddl`` by applying ``compute`` to blocks of ``input_col``.

    ``compute`` runs once per partition and must produce one output row per input row. Only the
    input column is sent to the Python workers.
    """
    schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(schema)

    def evaluate(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        blocks = (
            batch[rows] for batch in batches for rows in _row_ranges(batch, BLOCK_BYTES)
        )
        for result in compute(blocks):
            yield _to_record_batch(result, arrow_schema).to_struct_array()

    # Mark the UDF nondeterministic so that a filter on its result does not duplicate the call.
    compute_udf = F.arrow_udf(evaluate, schema).asNondeterministic()
    temp_col = f"computed_{uuid.uuid4().hex}"
    fields = {name: F.col(temp_col)[name] for name in schema.names}
    return (
        df.withColumn(temp_col, compute_udf(input_col))
        .withColumns(fields)
        .drop(temp_col)
    )


def count_cells(
    df: DataFrame,
    index_fn: Callable[[pa.RecordBatch], np.ndarray],
    size: int,
    col_name: str = "text",
) -> np.ndarray:
    """Build a histogram with ``size`` cells from the indices ``index_fn`` returns per block."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        hits = np.zeros(size, np.int64)
        for block in iter_blocks(batches, col_name):
            np.add.at(hits, index_fn(block), 1)
        yield {"cell": np.flatnonzero(hits), "hits": hits[hits > 0]}

    partial_counts = map_batches(df, count_partition, "cell int, hits long")
    totals = partial_counts.groupBy("cell").agg(F.sum("hits").alias("hits")).toArrow()
    counts = np.zeros(size)
    counts[totals["cell"].to_numpy()] = totals["hits"].to_numpy()
    return counts
