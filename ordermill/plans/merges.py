"""Jobs that write merged tables: a Type 2 history after a snapshot merge, a processed table after landed files.

A merge is always written to a new location, never to one of the tables it reads: Spark reads lazily, so
overwriting an input while it is being read would lose rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordermill.operators import history
from ordermill.sources.sinks import write_table


def _same(a: str, b: str) -> bool:
    return a.rstrip("/") == b.rstrip("/")


def write_merged(merged: DataFrame, target: str, inputs: list[str]) -> None:
    """Write ``merged`` to ``target``, refusing any target that is one of its input locations."""
    if any(_same(target, p) for p in inputs):
        raise ValueError(f"refusing to overwrite {target!r} while reading it; write to a new location")
    write_table(merged, target)


def apply_snapshot(spark: SparkSession, history_path: str, snapshot: DataFrame, target: str) -> DataFrame:
    """Merge one dated customer snapshot into the stored history and write the result to ``target``."""
    merged = history.scd2_apply(spark.read.parquet(history_path), snapshot)
    write_merged(merged, target, [history_path])
    return spark.read.parquet(target)
