"""Batch readers with declared schemas.

Tables are stored one folder (or file) per name under a tables folder, as
Parquet between stages and JSON lines at the edges. Declared schemas keep
nested-column pruning working on Parquet and make a field absent from the data
read as null instead of failing the query.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from skein import schemas


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one stored table (``raw_posts``, ``page_includes``, ...) by name.

    A table that isn't there as ``<name>.parquet`` is read from the JSON lines in ``<name>.json``.
    """
    reader = spark.read.schema(schemas.TABLE_SCHEMAS[name])
    try:
        return reader.parquet(table_path(tables_dir, name))
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
    return reader.json(f"{tables_dir.rstrip('/')}/{name}.json")
