"""Runs a function over every text of a table, in Arrow batches on the executors."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Spark type and Arrow type of a result column.
LONG, INT, DOUBLE = ("bigint", pa.int64()), ("int", pa.int32()), ("double", pa.float64())
STRING, BOOL, BINARY = ("string", pa.string()), ("boolean", pa.bool_()), ("binary", pa.binary())
INTS = ("array<int>", pa.list_(pa.int32()))

TextFunction = Callable[[str | None], tuple]


def map_texts(table: DataFrame, keys: list[str], text: str, make: Callable[[], TextFunction],
              fields: dict[str, tuple[str, pa.DataType]]) -> DataFrame:
    """One row per row of ``table``: its keys, then what the function says of its text.

    ``make`` runs once in each task and returns the function. Other columns of
    the table are not read.
    """
    picked = table.select(*keys, F.col(text).cast("string").alias("_text"))
    schema = ", ".join([f"`{k}` {picked.schema[k].dataType.simpleString()}" for k in keys]
                       + [f"`{name}` {kind[0]}" for name, kind in fields.items()])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of = make()
        for batch in batches:
            found = [of(value.as_py()) for value in batch.column(len(keys))]
            columns = [pa.array([row[i] for row in found], kind[1]) for i, kind in enumerate(fields.values())]
            yield pa.RecordBatch.from_arrays([*batch.columns[:len(keys)], *columns], [*keys, *fields])

    return picked.mapInArrow(run, schema)


def keep_texts(table: DataFrame, text: str, make: Callable[[], Callable[[str | None], bool]]) -> DataFrame:
    """The rows whose text the function accepts, with all their columns as they are."""
    place = table.columns.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        accepts = make()
        for batch in batches:
            yield batch.filter(pa.array([accepts(value.as_py()) for value in batch.column(place)], pa.bool_()))

    return table.mapInArrow(run, table.schema)


def bucket_of(key: str, buckets: int):
    """crc32 of the key's text modulo ``buckets``: the fold that a row belongs to."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % buckets


def thinned(table: DataFrame, key: str, rows: int, total: int, seed: int = 7) -> DataFrame:
    """About ``rows`` of ``total`` rows, picked by a hash of their key, so that a rerun picks the same."""
    if total <= rows:
        return table
    return table.where(F.pmod(F.xxhash64(F.lit(seed), F.col(key)), F.lit(1 << 30)) < int((1 << 30) * rows / total))
