"""Helpers for functions that run on Arrow batches inside Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from quayflow.session import ensure_package_shipped


def map_batches(df: DataFrame, function: Callable[[pa.RecordBatch], dict], schema: str | StructType, rows: int | None = None) -> DataFrame:
    """Apply ``function`` to every Arrow batch; it returns columns by name.

    ``rows`` cuts batches into smaller ones, for results that are larger than their input."""
    ensure_package_shipped(df.sparkSession)
    names = (StructType.fromDDL(schema) if isinstance(schema, str) else schema).fieldNames()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, max(batch.num_rows, 1), rows or max(batch.num_rows, 1)):
                columns = function(batch.slice(start, rows))
                yield pa.RecordBatch.from_arrays([as_array(columns[name]) for name in names], names)

    return df.mapInArrow(run, schema)


def as_array(values) -> pa.Array:
    return values if isinstance(values, pa.Array) else pa.array(values)


def schema_like(df: DataFrame, columns: list[str], more: str) -> StructType:
    """``columns`` as they are in ``df``, and ``more`` columns by name and type."""
    return StructType([StructField(name, df.schema[name].dataType) for name in columns] + StructType.fromDDL(more).fields)


def id_and_text(df: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Just the two columns an operator reads, as ``id`` and ``text``."""
    return df.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))


def utf8_texts(column: pa.Array) -> list[bytes]:
    """Texts as UTF-8 bytes; a null text counts as an empty one."""
    return [value or b"" for value in column.cast(pa.binary()).to_pylist()]


def in_runs(column: pa.Array, rows: int) -> Iterator[list]:
    """The values of a column as Python objects, a few rows at a time: they take many times their size."""
    for start in range(0, len(column), rows):
        yield column.slice(start, rows).to_pylist()


def as_lists(values: list[np.ndarray]) -> pa.ListArray:
    """Arrays of 32-bit numbers as a column of lists."""
    offsets = np.cumsum([0, *map(len, values)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([np.empty(0, np.int32), *values])))


def whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Sorted batches, put together so that no group of equal keys is split."""
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        last = batch[key][batch.num_rows - 1]
        start = pc.index(batch[key], last).as_py()
        if waiting and (start or waiting[-1][key][waiting[-1].num_rows - 1] != last):
            yield pa.Table.from_batches([*waiting, batch.slice(0, start)])
            waiting = []
        elif start:
            yield pa.Table.from_batches([batch.slice(0, start)])
        waiting.append(batch.slice(start))
    if waiting:
        yield pa.Table.from_batches(waiting)
