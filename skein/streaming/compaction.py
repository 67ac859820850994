"""Merging the small files of the date-partitioned store that a stream appends to.

The stream goes on writing to its own folder, whose files are never changed. Merged files
lie beside it, and a snapshot names those that count and the streamed files they stand
for. Readers take the newest complete snapshot and every streamed file that it doesn't name,
so they see each record once at any moment. A run that fails leaves no snapshot and
changes nothing. Files that no snapshot needs any more may be deleted later.
"""

from __future__ import annotations

import uuid
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skein.session import matching_paths
from skein.sinks.dated_store import DATE
from skein.sinks.files import MB


def _key(path: str) -> str:
    """A file's path without the scheme, which Spark writes in several ways."""
    return "/" + urlsplit(path).path.lstrip("/")


class StreamStore:
    """What ``to_lake`` wrote to ``lake``, with its small files merged now and then."""

    def __init__(self, spark: SparkSession, lake: str, schema: StructType):
        self.spark = spark
        self.lake = lake.rstrip("/")
        self.merged = f"{self.lake}-merged"
        self.schema = schema

    def _snapshot(self) -> tuple[int, set[str], set[str]]:
        """Its number, the merged files that count, and the streamed files that are merged."""
        complete = matching_paths(self.spark, f"{self.merged}/snapshots/*/_SUCCESS")
        newest = max((int(path.split("/")[-2]) for path in complete), default=0)
        if not newest:
            return 0, set(), set()
        rows = self.spark.read.schema("path string, counts boolean").json(f"{self.merged}/snapshots/{newest}").collect()
        return newest, {r["path"] for r in rows if r["counts"]}, {r["path"] for r in rows if not r["counts"]}

    def _read(self, paths: set[str], root: str) -> DataFrame:
        if not paths:
            return self.spark.createDataFrame([], self.schema).select("*", F.lit("").alias("_path"), F.lit(0).cast("long").alias("_size"))
        rows = self.spark.read.schema(self.schema).option("basePath", root).parquet(*sorted(paths))
        return rows.select(*self.schema.names, F.col("_metadata.file_path").alias("_path"), F.col("_metadata.file_size").alias("_size"))

    def _current(self) -> tuple[DataFrame, int, set[str], set[str]]:
        # The snapshot comes first: files that the stream adds later are in no snapshot.
        number, merged, gone = self._snapshot()
        streamed = {_key(path) for path in self.spark.read.schema(self.schema).parquet(self.lake).inputFiles()}
        rows = self._read(streamed - gone, self.lake).unionByName(self._read(merged, f"{self.merged}/data"))
        return rows, number, merged, gone

    def read(self) -> DataFrame:
        """Every record once."""
        return self._current()[0].drop("_path", "_size")

    def compact(self, least_mb: float = 60, most_mb: float = 80) -> int:
        """Merge files under ``least_mb`` into ones between both sizes; returns how many were merged.

        One smaller file may stay for each date. Only names and sizes of files come to the driver.
        """
        rows, number, merged, gone = self._current()
        small: dict[object, dict[str, int]] = {}
        for r in rows.where(F.col("_size") < least_mb * MB).select(DATE, "_path", "_size").distinct().collect():
            small.setdefault(r[DATE], {})[_key(r["_path"])] = r["_size"]
        small = {date: files for date, files in small.items() if len(files) > 1}
        if not small:
            return 0
        chosen = {path for files in small.values() for path in files}
        # The files of each date are numbered on from those of the date before.
        plan, total = [], 0
        for date, files in small.items():
            count = max(1, round(sum(files.values()) / ((least_mb + most_mb) / 2 * MB)))
            plan.append((date, total, count))
            total += count
        planned = self.spark.createDataFrame(plan, "_date date, _first int, _count int")
        parts = self._read(chosen - merged, self.lake).unionByName(self._read(chosen & merged, f"{self.merged}/data"))
        # A value in [0, 1) for each row spreads the rows of a date evenly over its files.
        unit = F.pmod(F.xxhash64(*[c for c in self.schema.names if c != DATE]), F.lit(1 << 30)) / float(1 << 30)
        numbered = parts.join(F.broadcast(planned), F.col(DATE).eqNullSafe(F.col("_date"))).withColumn(
            "_file", (F.col("_first") + F.floor(unit * F.col("_count"))).cast("int")
        )
        path = f"{self.merged}/data/load={uuid.uuid4().hex}"
        numbered.repartitionById(total, "_file").select(*self.schema.names).write.partitionBy(DATE).parquet(path)
        written = {_key(found) for found in matching_paths(self.spark, f"{path}/{DATE}=*/part-*")}
        state = [(p, True) for p in sorted(merged - chosen | written)] + [(p, False) for p in sorted(gone | chosen - merged)]
        self.spark.createDataFrame(state, "path string, counts boolean").coalesce(1).write.mode("errorifexists").json(
            f"{self.merged}/snapshots/{number + 1}"
        )
        return len(chosen)
