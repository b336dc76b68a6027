"""Run a Python function over the rows of a DataFrame in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

ROWS_OUT = 2000


def arrow_schema(schema: str | StructType) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema) if isinstance(schema, str) else schema)


def as_batches(rows: Iterable[tuple], schema: pa.Schema, size: int = ROWS_OUT) -> Iterator[pa.RecordBatch]:
    """Collect tuples into record batches of ``size`` rows."""
    held: list[tuple] = []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield _batch(held, schema)
            held = []
    if held:
        yield _batch(held, schema)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)


def rows_of(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """The rows of record batches as tuples; strings come as UTF-8 bytes."""
    for batch in batches:
        for start in range(0, batch.num_rows, 500):
            part = batch.slice(start, 500)
            yield from zip(*[(c.cast(pa.binary()) if pa.types.is_string(c.type) else c).to_pylist() for c in part.columns])
            del part
        del batch


def map_batches(
    df: DataFrame, function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: str | StructType
) -> DataFrame:
    """Apply ``function`` to the record batches of each partition, and return their memory to the system.

    Arrow keeps what it has freed, and Spark keeps Python processes for later
    tasks.  Together they would hold the largest batches of every step so far.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return releasing(function(releasing(batches)))

    return df.mapInArrow(run, schema)


def releasing(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same batches; the memory of earlier ones that are no longer used is returned before the next, and at the end."""
    for batch in batches:
        yield batch
        del batch
        pa.default_memory_pool().release_unused()
    pa.default_memory_pool().release_unused()


def map_rows(df: DataFrame, function: Callable[[Iterator[tuple]], Iterable[tuple]], schema: str | StructType) -> DataFrame:
    """Apply ``function`` to the rows of each partition as one stream; strings arrive as UTF-8 bytes.

    Only a few hundred rows are held as Python objects at a time, whatever the partition holds.
    """
    arrow = arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return as_batches(function(rows_of(batches)), arrow)

    return map_batches(df, run, schema)


def map_groups(df: DataFrame, keys: list[str], function: Callable[[pa.Table], Iterable[tuple]], schema: str | StructType) -> DataFrame:
    """Apply ``function`` to the rows of each group of ``keys`` as one Arrow table."""
    arrow = arrow_schema(schema)

    def run(table: pa.Table) -> pa.Table:
        return pa.Table.from_batches(as_batches(function(table), arrow), arrow)

    return df.groupBy(*keys).applyInArrow(run, schema)
