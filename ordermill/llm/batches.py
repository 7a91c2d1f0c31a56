"""Running a Python function over texts in Arrow batches, with the rest of each row passed through untouched."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType


def map_texts(docs: DataFrame, keep: Column, text: Column, fields: str, make: Callable) -> DataFrame:
    """Column ``doc`` (``keep``, passed through) and the columns ``fields`` computed from ``text``.

    ``make()`` runs once in each task and returns a function from a list of texts (or None) to as many tuples of
    values for ``fields``. Rows are neither added, dropped nor reordered.
    """
    rows = docs.select(keep.alias("doc"), text.alias("text"))
    added = StructType.fromDDL(fields)

    def run(batches):
        compute = make()
        types = [to_arrow_type(f.dataType) for f in added]
        for batch in batches:
            values = list(zip(*compute(batch.column(1).to_pylist()))) or [()] * len(types)
            columns = [pa.array(list(v), t) for v, t in zip(values, types)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["doc", *added.names])

    return rows.mapInArrow(run, StructType([rows.schema["doc"], *added]))


def unpacked(rows: DataFrame) -> DataFrame:
    """The original columns again, where ``doc`` holds whole rows (``struct("*")``)."""
    return rows.select(*[F.col("doc")[c].alias(c) for c in rows.schema["doc"].dataType.names])
