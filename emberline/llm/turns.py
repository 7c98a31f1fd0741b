"""Turns of conversations, read in order as a stream.

A conversation's turns stand together and in order in one partition, and tasks
pass over them row by row.  So a conversation of any length needs no more
memory than what its reader keeps of it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

BATCH_ROWS, BATCH_CHARS = 10_000, 4 << 20


def in_order(turns: DataFrame, *ties: str | Column) -> DataFrame:
    """Turns by conversation and turn, a null turn first; ``ties`` order the rows of one turn."""
    return turns.repartition("conv_id").sortWithinPartitions("conv_id", F.col("turn").asc_nulls_first(), *ties)


def batches_of(rows: Iterable[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Rows as batches of bounded size."""
    held, chars = [], 0
    for row in rows:
        held.append(row)
        chars += sum(len(v) for v in row if isinstance(v, (str, bytes)))
        if len(held) == BATCH_ROWS or chars > BATCH_CHARS:
            yield batch(held, schema)
            held, chars = [], 0
    if held:
        yield batch(held, schema)


def batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(values, field.type) for values, field in zip(zip(*rows, strict=True), schema, strict=True)], schema=schema)


def each_conversation(turns: DataFrame, read: Callable[[int | None, Iterator[tuple]], Iterable[tuple]], schema: str) -> DataFrame:
    """Rows that ``read`` makes of each conversation's id and its rows, of ordered turns with ``conv_id`` first."""
    arrow = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for b in batches for row in zip(*(c.to_pylist() for c in b.columns), strict=True))
        return batches_of((out for conv_id, turns in groupby(rows, itemgetter(0)) for out in read(conv_id, turns)), arrow)

    return turns.mapInArrow(run, schema)
