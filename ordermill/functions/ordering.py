"""Deterministic ordering keys.

``nulls_last_key`` builds a struct whose natural order is "columns in the given order, ascending, NULLs last".
Spark orders strings by code point, doubles with NaN above every number, so ``min`` over this struct picks the
same survivor on every engine run, whatever the partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def nulls_last_key(columns: list[str], prefix: str = "k") -> Column:
    """Struct of (is-NULL flag, value) pairs; ``min`` of it is the first row, NULLs last."""
    parts = []
    for i, c in enumerate(columns):
        parts.append(F.col(c).isNull().alias(f"{prefix}n{i}"))
        parts.append(F.col(c).alias(f"{prefix}v{i}"))
    return F.struct(*parts)


def unpack_key(struct_col: str, columns: list[str], prefix: str = "k") -> list[Column]:
    """Columns back out of a struct made by :func:`nulls_last_key`."""
    return [F.col(f"{struct_col}.{prefix}v{i}").alias(c) for i, c in enumerate(columns)]
