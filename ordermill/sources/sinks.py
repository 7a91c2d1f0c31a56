"""Sinks: processed and curated Parquet zones, date-partitioned marts and headed CSV export.

Every write replaces its target in full (``overwrite``), so rerunning a task after a stop reproduces a clean run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Timestamp text format of CSV exports.
CSV_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"

# CSV options that keep text exactly: outer spaces are not trimmed, NULL is an empty field and an empty string
# is a quoted empty field, quotes are escaped, and fields may span lines.
CSV_TEXT_OPTIONS = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": '""',
    "quote": '"',
    "escape": '"',
    "timestampFormat": CSV_TIMESTAMP_FORMAT,
    "encoding": "UTF-8",
}

# Rows per CSV file at most. A file whose fields may hold line breaks is read by one task, so large tables need many files.
MAX_ROWS_PER_CSV_FILE = 500_000

# What a quoted empty field is read as at first, to tell it from NULL: a code point that no text may contain.
_EMPTY = "\uffff"


def write_table(df: DataFrame, path: str) -> None:
    """Replace a Parquet table, compressed with zstd: about a third smaller than with Spark's default."""
    df.write.mode("overwrite").option("compression", "zstd").parquet(path)


def write_csv(df: DataFrame, path: str) -> None:
    """Headed CSV, comma-separated, timestamps as ``yyyy-MM-dd HH:mm:ss``, text kept byte for byte."""
    (df.write.mode("overwrite").options(**CSV_TEXT_OPTIONS).option("quoteAll", "false")
     .option("maxRecordsPerFile", MAX_ROWS_PER_CSV_FILE).csv(path))


def read_csv(spark: SparkSession, path: str, schema: T.StructType, line_breaks: bool = True) -> DataFrame:
    """Read back what :func:`write_csv` wrote, with a declared schema; columns are bound by position.

    An empty field is NULL, a quoted empty one is empty text. Fields may hold line breaks, so one task reads each file;
    pass ``line_breaks=False`` for files without such fields to have large ones split.
    """
    rows = (spark.read.schema(schema).options(**CSV_TEXT_OPTIONS).option("emptyValue", _EMPTY)
            .option("multiLine", line_breaks).option("mode", "PERMISSIVE").option("enforceSchema", True).csv(path))
    return rows.select(*[F.when(F.col(f.name) == _EMPTY, "").otherwise(F.col(f.name)).alias(f.name)
                         if f.dataType == T.StringType() else f.name for f in schema])
