"""Shared helpers: intermediate tables (``keep``), row-wise Arrow stages, and groups read in order."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillsight.sources.store import keep

__all__ = ["keep", "extended", "fold_groups", "free_names", "map_slices", "ROWS_PER_SLICE"]

ROWS_PER_SLICE = 256
ARROW_TYPES = {"long": pa.int64(), "string": pa.string()}


def free_names(df: DataFrame, *names: str) -> list[str]:
    """``names`` for helper columns, each with as many underscores before it as no column of ``df`` has."""
    taken, found = {column.lower() for column in df.columns}, []
    for name in names:
        while name.lower() in taken:
            name = f"_{name}"
        taken.add(name.lower())
        found.append(name)
    return found


def extended(schema: StructType, added: str) -> StructType:
    """``schema`` with the columns of the DDL text ``added`` after its own."""
    return StructType(schema.fields + StructType.fromDDL(added).fields)


def map_slices(
    df: DataFrame, fn: Callable[[pa.RecordBatch], pa.RecordBatch], schema: StructType | str
) -> DataFrame:
    """Apply ``fn`` to slices of at most :data:`ROWS_PER_SLICE` rows, so that a task holds the
    Python objects of few texts at a time."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_PER_SLICE):
                yield fn(batch.slice(start, ROWS_PER_SLICE))

    return df.mapInArrow(run, schema)


def fold_groups(
    df: DataFrame, key: str, order: str | list[str], columns: list[str], start: Callable[[], object], made: dict[str, str]
) -> DataFrame:
    """One row for each value of ``key``, null included: the key and what ``start()`` makes of its rows.

    That object gets the group's ``columns`` by ``add``, row by row in ``order``, and returns the values of the
    columns ``made`` (name: ``long`` or ``string``) by ``result``. Tasks stream through their rows and hold the
    object of one group, however many rows it has.
    """
    order = [order] if isinstance(order, str) else order

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, group, key_type = None, None, None

        def finished(rows: list[tuple]) -> pa.RecordBatch:
            types = [key_type, *(ARROW_TYPES[kind] for kind in made.values())]
            return pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), types)], [key, *made])

        for batch in batches:
            done, key_type = [], batch.schema.field(0).type
            for value, *row in zip(*(column.to_pylist() for column in batch.columns)):
                if group is None or value != current:
                    if group:
                        done.append((current, *group.result()))
                    current, group = value, start()
                group.add(*row)
            if done:
                yield finished(done)
        if group:
            yield finished([(current, *group.result())])

    types = ", ".join(f"{name} {kind}" for name, kind in made.items())
    ordered = df.repartition(F.col(key)).sortWithinPartitions(key, *order).select(key, *columns)
    return ordered.mapInArrow(run, f"`{key}` {df.schema[key].dataType.simpleString()}, {types}")
