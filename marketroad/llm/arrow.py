"""Running Python over Arrow batches of a DataFrame."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from marketroad.session import shared_dir, ship_package


#: Arrow data turned into Python objects at a time, as far as rows allow.
SLICE_BYTES = 4 << 20


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in order, in pieces of about ``SLICE_BYTES``."""
    for batch in batches:
        rows = max(1, batch.num_rows * SLICE_BYTES // max(1, batch.get_total_buffer_size()))
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def map_columns(df: DataFrame, fn: Callable[[Iterator[list[list]]], Iterator[list[list]]], schema: str) -> DataFrame:
    """Apply ``fn`` to the partitions of ``df``.

    ``fn`` gets an iterator of batches, each a list of Python lists, one per
    column, and yields batches of the same form with the columns of
    ``schema``. Empty batches are not passed on.
    """
    ship_package(df.sparkSession)
    kind = StructType.fromDDL(schema)
    out = to_arrow_schema(kind)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lists = ([column.to_pylist() for column in batch.columns] for batch in _slices(batches))
        for columns in fn(lists):
            arrays = [pa.array(values, type=field.type) for values, field in zip(columns, out, strict=True)]
            yield pa.RecordBatch.from_arrays(arrays, schema=out)

    return df.mapInArrow(run, kind)


def map_batches(
    df: DataFrame, fn: Callable[[Iterator[pa.RecordBatch]], Iterator[Sequence[object]]], schema: str
) -> DataFrame:
    """As :func:`map_columns` for functions that work on Arrow data itself: ``fn`` gets
    record batches and yields one Arrow array, numpy array or list for each column of ``schema``."""
    ship_package(df.sparkSession)
    kind = StructType.fromDDL(schema)
    out = to_arrow_schema(kind)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in fn(_slices(batches)):
            arrays = [
                c.cast(f.type) if isinstance(c, pa.Array) else pa.array(c, type=f.type)
                for c, f in zip(columns, out, strict=True)
            ]
            yield pa.RecordBatch.from_arrays(arrays, schema=out)

    return df.mapInArrow(run, kind)


def beside(
    df: DataFrame, keep: Sequence[str], inputs: Sequence[str], fn: Callable[..., list[list]], schema: str
) -> DataFrame:
    """Each row's columns ``keep``, as the struct ``row``, beside columns computed from ``inputs``.

    ``fn`` gets one Python list for each input column and returns one for each
    column of ``schema``. The struct passes through untouched, so its columns
    may have any names and types.
    """
    ship_package(df.sparkSession)
    kind = StructType().add("row", StructType([df.schema[c] for c in keep]))
    for field in StructType.fromDDL(schema):
        kind.add(field)
    added = to_arrow_schema(StructType(kind.fields[1:]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            row, *columns = batch.columns
            new = fn(*(column.to_pylist() for column in columns))
            arrays = [row, *(pa.array(v, type=f.type) for v, f in zip(new, added, strict=True))]
            yield pa.RecordBatch.from_arrays(arrays, names=["row", *added.names])

    row = F.struct(*(F.col(f"`{c}`") for c in keep)).alias("row")
    return df.select(row, *(F.col(c).alias(f"in{i}") for i, c in enumerate(inputs))).mapInArrow(run, kind)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores before it if ``df`` has such a column already."""
    taken = {column.lower() for column in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def materialised(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the session's checkpoint folder."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
