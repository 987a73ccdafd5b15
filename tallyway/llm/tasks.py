"""Helpers for running vectorised Python over text in Spark tasks, in chunks of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyway.llm.arrays import lengths_to_offsets
from tallyway.llm.frames import configure_python_workers

# Small enough that the arrays built from one chunk of text fit in the CPU cache.
CHUNK_BYTES = 2**19

Columns = Iterable[object]


def iter_chunks(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield consecutive slices of `texts`, each at most `chunk_bytes` or a single oversized text."""
    offsets = lengths_to_offsets(
        pc.fill_null(pc.binary_length(texts), 0).to_numpy() + 1
    )
    start = 0
    while start < len(texts):
        end = max(
            start + 1,
            int(offsets.searchsorted(offsets[start] + chunk_bytes, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def map_chunks(
    docs: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply `func` to each chunk of rows holding about `chunk_bytes` bytes of `text`."""
    configure_python_workers(docs.sparkSession)
    arrow_schema = _parse_arrow_schema(schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_chunks(batch["text"], chunk_bytes):
                yield _to_record_batch(func(batch[chunk]), arrow_schema)

    return docs.mapInArrow(process_batches, schema)


def map_groups(
    df: DataFrame, key: str, func: Callable[[pa.Table], Columns], schema: str
) -> DataFrame:
    """Group by `key` and apply `func` to each group. The caller must bound the group size."""
    configure_python_workers(df.sparkSession)
    arrow_schema = _parse_arrow_schema(schema)

    def process_group(group: pa.Table) -> pa.Table:
        return pa.table(_to_record_batch(func(group), arrow_schema))

    return df.groupBy(key).applyInArrow(process_group, schema)


def map_cogroups(
    left: DataFrame,
    right: DataFrame,
    key: str,
    func: Callable[[pa.Table, pa.Table], Columns],
    schema: str,
) -> DataFrame:
    """Like `map_groups`, but cogroup two DataFrames. `key` must have the same type in both."""
    configure_python_workers(left.sparkSession)
    arrow_schema = _parse_arrow_schema(schema)

    def process_cogroup(left_group: pa.Table, right_group: pa.Table) -> pa.Table:
        return pa.table(_to_record_batch(func(left_group, right_group), arrow_schema))

    # Re-alias the columns to avoid ambiguous references when both sides derive from one DataFrame.
    right = right.select(*(col(name).alias(name) for name in right.columns))
    return (
        left.groupBy(key)
        .cogroup(right.groupBy(key))
        .applyInArrow(process_cogroup, schema)
    )


def add_columns_from_text(
    docs: DataFrame, func: Callable[[pa.Array], Columns], schema: str
) -> DataFrame:
    """Add the columns that `func` computes from `text`, replacing any with the same names."""
    configure_python_workers(docs.sparkSession)
    arrow_schema = _parse_arrow_schema(schema)

    def process_texts(texts: pa.Array) -> pa.Array:
        batches = [
            _to_record_batch(func(texts[chunk]), arrow_schema)
            for chunk in iter_chunks(texts)
        ]
        return pa.concat_arrays([batch.to_struct_array() for batch in batches])

    # Mark the UDF nondeterministic, or Spark would inline it into any filter on its result and
    # evaluate it twice.
    text_udf = arrow_udf(process_texts, schema).asNondeterministic()
    struct_col = arrow_schema.names[0]
    return docs.withColumn(
        struct_col, text_udf(col("text").cast("string"))
    ).withColumns({name: col(struct_col)[name] for name in arrow_schema.names})


def to_list_array(lengths: np.ndarray, values: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from row lengths and flattened values."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), pa.array(values)
    )


def from_list_array(
    list_array: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row lengths and flattened values of an Arrow list array that has no nulls."""
    if isinstance(list_array, pa.ChunkedArray):
        list_array = list_array.combine_chunks()
    return list_array.value_lengths().to_numpy(), list_array.flatten().to_numpy()


def _parse_arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))


def _to_record_batch(columns: Columns, arrow_schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
        for column in columns
    ]
    return pa.record_batch(arrays, schema=arrow_schema)
