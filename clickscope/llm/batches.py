"""Run a plain Python function over a DataFrame's Arrow batches, column-wise."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame

from clickscope.sparkenv import shared_dir

ARROW_TYPES = {
    "int": pa.int32(),
    "long": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "binary": pa.binary(),
    "array<long>": pa.list_(pa.int64()),
    "array<int>": pa.list_(pa.int32()),
    "array<string>": pa.list_(pa.string()),
}

Columns = dict[str, list]


def arrow_schema(fields: dict[str, str]) -> pa.Schema:
    return pa.schema([(name, ARROW_TYPES[kind]) for name, kind in fields.items()])


def ddl(fields: dict[str, str]) -> str:
    return ", ".join(f"`{name}` {kind}" for name, kind in fields.items())


def map_columns(frame: DataFrame, fields: dict[str, str], function: Callable[[Columns], Columns], rows: int | None = None) -> DataFrame:
    """Apply ``function`` to each Arrow batch of ``frame``, or to ``rows`` rows at a time if that takes less memory.

    ``function`` gets a dict of column name to list of Python values and returns
    one for ``fields`` (column name to type). NULL arrives as None, and integers
    stay exact. The number of rows may change.
    """
    schema = arrow_schema(fields)

    def run(batches):
        for batch in batches:
            for first in range(0, batch.num_rows, rows or batch.num_rows):
                yield pa.RecordBatch.from_pydict(function(batch.slice(first, rows).to_pydict()), schema=schema)

    return frame.mapInArrow(run, ddl(fields))


def saved(frame: DataFrame) -> DataFrame:
    """``frame`` computed once and kept in the shared checkpoint folder.

    What reads it later starts from those files, also after executors are lost.
    """
    shared_dir(frame.sparkSession)
    return frame.checkpoint()
