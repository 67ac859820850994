"""Report tables: replaced on each run, in a database over JDBC or as Parquet folders."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructType


@dataclass
class JdbcTarget:
    """A database reached over JDBC; credentials come from the caller, never from code."""

    url: str
    properties: dict = field(default_factory=dict)

    def write(self, df: DataFrame, table: str, mode: str) -> None:
        _json_nested(df).write.jdbc(self.url, table, mode=mode, properties=self.properties)


@dataclass
class FolderTarget:
    """One Parquet folder per table under ``root``."""

    root: str

    def path(self, table: str) -> str:
        return f"{self.root.rstrip('/')}/{table}"

    def write(self, df: DataFrame, table: str, mode: str) -> None:
        df.write.mode(mode).parquet(self.path(table))


def _json_nested(df: DataFrame) -> DataFrame:
    # Databases without array or struct columns get those values as JSON text.
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (ArrayType, StructType, MapType)):
            cols.append(F.to_json(F.col(f.name)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def replace_table(df: DataFrame, target: JdbcTarget | FolderTarget, table: str) -> None:
    """Drop and recreate ``table`` from ``df``."""
    target.write(df, table, "overwrite")


def append_table(df: DataFrame, target: JdbcTarget | FolderTarget, table: str) -> None:
    """Append ``df`` to ``table``, creating it if missing."""
    target.write(df, table, "append")
