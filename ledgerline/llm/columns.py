"""Add a column that is computed from whole texts, one value per row."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from ledgerline.llm.words import text_blocks


def add_by_block(batches: Iterable[pa.RecordBatch], name: str, arrow: pa.DataType, values: Callable) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` with the column ``name``, one batch for each block of texts.

    Rows carry their whole texts, so larger batches would take memory for all of
    these on both sides of the way back to Spark.
    """
    for batch in batches:
        for first, end, data, bounds in text_blocks(batch.column("text")):
            found = values(data, bounds)
            column = found if isinstance(found, pa.Array) else pa.array(found, arrow)
            yield pa.RecordBatch.from_arrays([*batch.slice(first, end - first).columns, column], names=[*batch.schema.names, name])


def with_text_column(
    docs: DataFrame, name: str, kind: T.DataType, values: Callable[[np.ndarray, np.ndarray], list | np.ndarray | pa.Array]
) -> DataFrame:
    """``docs`` with the column ``name``; one of the same name is replaced.

    ``values`` gets the bytes and bounds of a block of texts and returns one
    value for each.  Every row keeps its other columns, null or not, so no join
    by a key is needed to bring values and rows together.
    """
    docs = docs.drop(name)
    arrow = to_arrow_type(kind)

    def scan(batches):
        yield from add_by_block(batches, name, arrow, values)

    return docs.mapInArrow(scan, T.StructType([*docs.schema.fields, T.StructField(name, kind)]))
