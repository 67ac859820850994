"""A date-partitioned Parquet store whose dates are replaced all at once.

Files are never changed. A load writes the new content of the dates that it touches
into a folder of its own, then a snapshot: a short table that names the load holding each
date. Readers follow the newest complete snapshot, so a load that fails
part way changes nothing, and nobody sees half of it. The snapshot has one row for each
date. Loads that no snapshot names any more may be deleted once no reader uses them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skein.session import matching_paths

DATE = "created_date"
LOAD = "load"
#: The folder of rows without a date.
_NO_DATE = "__HIVE_DEFAULT_PARTITION__"


class DatedStore:
    """Rows with a ``created_date`` and the fields of ``schema`` under ``root``."""

    def __init__(self, spark: SparkSession, root: str, schema: StructType):
        self.spark = spark
        self.root = root.rstrip("/")
        fields = [f for f in schema.fields if f.name not in (DATE, LOAD)]
        self.schema = StructType(fields).add(LOAD, "string").add(DATE, "date")

    def snapshot(self) -> tuple[int, dict[str, str]]:
        """The number of the newest snapshot and the load of each date; (0, none) at first."""
        complete = matching_paths(self.spark, f"{self.root}/snapshots/*/_SUCCESS")
        newest = max((int(path.split("/")[-2]) for path in complete), default=0)
        if not newest:
            return 0, {}
        rows = self.spark.read.schema("date string, load string").json(f"{self.root}/snapshots/{newest}").collect()
        return newest, {row["date"]: row["load"] for row in rows}

    def read(self, dates: set[str] | None = None) -> DataFrame:
        """All rows, or those of some dates (``yyyy-MM-dd``) only."""
        _, loads = self.snapshot()
        folders = [
            f"{self.root}/data/{LOAD}={load}/{DATE}={date}" for date, load in loads.items() if dates is None or date in dates
        ]
        if not folders:
            return self.spark.createDataFrame([], self.schema).drop(LOAD)
        return self.spark.read.schema(self.schema).option("basePath", f"{self.root}/data").parquet(*folders).drop(LOAD)

    def replace(self, rows: DataFrame, dates: set[str]) -> None:
        """Make ``rows`` the whole content of ``dates``, which must hold the dates of all rows.

        Another load that ends in between makes this one fail: repeat it.
        """
        number, loads = self.snapshot()
        load = uuid.uuid4().hex
        path = f"{self.root}/data/{LOAD}={load}"
        # A date has few files, and a busy one several tasks.
        rows.hint("rebalance", F.col(DATE)).write.partitionBy(DATE).parquet(path)
        written = {found.rsplit("=", 1)[1] for found in matching_paths(self.spark, f"{path}/{DATE}=*")}
        current = {date: held for date, held in loads.items() if date not in dates} | dict.fromkeys(written, load)
        named = self.spark.createDataFrame(sorted(current.items()), "date string, load string")
        named.coalesce(1).write.mode("errorifexists").json(f"{self.root}/snapshots/{number + 1}")

    @staticmethod
    def dates_of(rows: DataFrame) -> set[str]:
        """The dates of some rows as folders are named; as many as there are days."""
        named = F.coalesce(F.col(DATE).cast("string"), F.lit(_NO_DATE)).alias("date")
        return {row["date"] for row in rows.select(named).distinct().collect()}
