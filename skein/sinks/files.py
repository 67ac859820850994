"""File outputs: fixed JSON shards, size-targeted compaction and a date-partitioned store."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skein.functions import day_of, parse_instant

MB = 1024 * 1024


def write_json_shards(df: DataFrame, path: str, shards: int) -> None:
    """Spread rows evenly over ``shards`` JSON-lines files; fails if ``path`` exists."""
    df.repartition(shards).write.mode("errorifexists").json(path)


def json_bytes(df: DataFrame) -> int:
    """Size of ``df`` written as JSON lines, computed by the executors."""
    size = df.select(F.sum(F.octet_length(F.to_json(F.struct(*df.columns))) + 1)).first()[0]
    return int(size or 0)


def compact_json(
    df: DataFrame, path: str, min_mb: float = 60, max_mb: float = 80, mode: str = "overwrite"
) -> int:
    """Rewrite ``df`` as JSON files of ``min_mb``..``max_mb`` each (one may be smaller).

    The total size is measured first. Each row then gets a file number from a
    hash of its content, weighted so that every file but the last receives
    the target share of bytes, and the number itself names the row's
    partition, so each number gives one output file. Returns the number of files.
    """
    total = json_bytes(df)
    target = (min_mb + max_mb) / 2 * MB
    files = max(1, math.ceil(total / target)) if total > min_mb * MB else 1
    if files == 1:
        df.coalesce(1).write.mode(mode).json(path)
        return 1
    # A uniform value in [0, 1) per row, stable for a given row.
    unit = F.pmod(F.xxhash64(*df.columns), F.lit(1 << 30)) / F.lit(float(1 << 30))
    file_no = F.least(F.floor(unit * F.lit(total / target)), F.lit(files - 1)).cast("int")
    (
        df.withColumn("_file", file_no)
        .repartitionById(files, "_file")
        .drop("_file")
        .write.mode(mode)
        .json(path)
    )
    return files


def with_created_date(posts: DataFrame) -> DataFrame:
    """Add ``created_date``, the UTC date of ``created_at`` (null when it does not parse)."""
    return posts.withColumn("created_date", day_of(parse_instant("created_at")))


def publish_posts(posts: DataFrame, path: str, view: str | None = None) -> DataFrame:
    """Write posts as Parquet partitioned by UTC creation date; optionally expose a SQL view.

    Date partitions let time-bounded queries read only the days they need. Rows are
    rebalanced by date, so that a day has few files, and a very busy day several tasks.
    """
    dated = with_created_date(posts)
    dated.hint("rebalance", F.col("created_date")).write.mode("overwrite").partitionBy("created_date").parquet(path)
    stored = posts.sparkSession.read.schema(dated.schema).parquet(path)
    if view:
        stored.createOrReplaceTempView(view)
    return stored
