"""Add columns to a DataFrame with functions over Arrow record batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

BLOCK_BYTES = 4 << 20


def blocks(batches: Iterable[pa.RecordBatch], max_bytes: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in order, in batches of at most ``max_bytes`` or a single row."""
    for batch in batches:
        waiting = [batch]
        while waiting:
            part = waiting.pop()
            if part.num_rows > 1 and part.nbytes > max_bytes:
                half = part.num_rows // 2
                waiting += [part.slice(half), part.slice(0, half)]
            elif part.num_rows:
                yield part


def add_columns(df: DataFrame, added: str, compute: Callable[[pa.RecordBatch], list]) -> DataFrame:
    """``df`` with the columns of the DDL text ``added``, computed block by block.

    ``compute`` gets a record batch with all columns of ``df`` and returns one
    array (or list of values) per added column. An existing column of the same
    name, in any case, is replaced.
    """
    new = T.StructType.fromDDL(added)
    names = {f.name.lower() for f in new}
    kept = [i for i, f in enumerate(df.schema) if f.name.lower() not in names]
    schema = T.StructType([df.schema[i] for i in kept] + new.fields)
    types = [f.type for f in to_arrow_schema(new)]

    def run(batches):
        for batch in blocks(batches):
            arrays = [x if isinstance(x, pa.Array) else pa.array(x, t)
                      for x, t in zip(compute(batch), types, strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(i) for i in kept] + arrays, names=schema.names)

    return df.mapInArrow(run, schema)


def texts(batch: pa.RecordBatch, column: str) -> list[str]:
    """A text column as Python strings; a null text counts as empty."""
    return [x or "" for x in batch.column(batch.schema.get_field_index(column)).to_pylist()]
