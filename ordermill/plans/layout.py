"""A table layout in which lookups by either of two columns skip most files.

Rows are cut into bands of one column's values. Within a band they are dealt to files by the other column. So a file holds a
small range of both, and the ranges that Parquet keeps for each file let a filter on either column skip the others.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_for_two_filters(df: DataFrame, path: str, day: str, key: str, files: int = 64) -> None:
    """Write ``df`` as about ``files`` Parquet files, each with few dates of ``day`` and few values of ``key``.

    ``df`` is read three times; pass a stored table. Values that many rows share are cut across files, so file sizes stay
    even. NULL comes before all values.
    """
    bands = max(1, round(math.sqrt(files)))
    number = F.unix_date(day)
    cuts = df.agg(F.percentile_approx(number, F.array(*[F.lit(i / bands) for i in range(1, bands)]), 10_000)).first()[0] if bands > 1 else []
    band = sum((F.coalesce(number > F.lit(cut), F.lit(False)).cast("int") for cut in cuts or []), F.lit(0))
    spread = F.xxhash64(*df.columns)
    (df.withColumn("_band", band).repartitionByRange(files, "_band", key, spread).sortWithinPartitions("_band", key, day)
     .drop("_band").write.mode("overwrite").parquet(path))


def file_ranges(table: DataFrame, day: str, key: str) -> DataFrame:
    """Rows and the least and greatest value of both columns for each file of a stored table."""
    return table.groupBy(F.col("_metadata.file_name").alias("file_name")).agg(
        F.count(F.lit(1)).alias("row_count"), F.min(day).alias("first_date"), F.max(day).alias("last_date"),
        F.min(key).alias("first_customer"), F.max(key).alias("last_customer"))
