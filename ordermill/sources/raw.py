"""Raw-zone scans.

Raw entities arrive either as typed Parquet (one ``<raw_name>.parquet`` per entity) or as headed CSV files. Both
reads bind columns **by position** to the declared schema, as the daily load always has: a file whose header
names differ is still accepted, and a field that does not parse is NULL.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.sources.sinks import read_csv
from ordermill.tables import TableSpec, spec as find_spec


def bind_by_position(df: DataFrame, table: TableSpec) -> DataFrame:
    """Rename columns by position to the declared names and cast where the stored type differs.

    Extra trailing columns are ignored; missing ones are NULL.
    """
    cols = []
    for i, field in enumerate(table.schema.fields):
        if i < len(df.columns):
            src = df.schema.fields[i]
            c = F.col(f"`{src.name}`")
            if src.dataType != field.dataType:
                c = c.try_cast(field.dataType)
        else:
            c = F.lit(None).cast(field.dataType)
        cols.append(c.alias(field.name))
    return df.select(*cols)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Any table stored as ``<root>/<name>.parquet``, with its own schema."""
    return spark.read.parquet(table_path(root, name))


def read_raw(spark: SparkSession, root: str, table: TableSpec | str) -> DataFrame:
    """A raw entity from ``<root>/<raw_name>.parquet``, typed by its declared schema."""
    table = find_spec(table) if isinstance(table, str) else table
    return bind_by_position(read_table(spark, root, table.raw_name), table)


def read_raw_csv(spark: SparkSession, path: str, table: TableSpec | str, line_breaks: bool = True) -> DataFrame:
    """A headed CSV file or folder, typed by the declared schema, columns bound by position. See :func:`read_csv`."""
    table = find_spec(table) if isinstance(table, str) else table
    return read_csv(spark, path, table.schema, line_breaks)


def read_csv_as_strings(spark: SparkSession, path: str) -> DataFrame:
    """A headed CSV file with every column as a string and names from the header."""
    return spark.read.option("header", True).option("escape", '"').option("multiLine", True).csv(path)


def read_written(spark: SparkSession, path: str, schema) -> DataFrame:
    """A Parquet table that a job may not have written yet: empty if the path does not exist. Other errors are raised."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
