"""Incremental maintenance of the clean post table and the user dimension.

Stored tables are partitioned by a hash bucket of the key; their number follows
the size of the table when it is first stored. A merge reads only the buckets its
increment touches, computes their new contents, stages them, and replaces just
those partitions. Untouched buckets are never rewritten. Only bucket numbers come
to the driver, one for each ``ROWS_PER_BUCKET`` rows of the table at most. A table
that has grown many times over should be stored anew, to get more buckets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from skein import schemas
from skein.functions import cast_long
from skein.operators.dedup import KEY, VERSION, newest_versions, with_numeric_version
from skein.operators.dimensions import extract_users
from skein.plans.clean import HAS_AUTHOR, newest_by_author, newest_with_author
from skein.session import matching_paths

ROWS_PER_BUCKET = 1_000_000
BUCKETS = "buckets"
BUCKET = "bucket"
INCREMENT = "increment"


def with_bucket(df: DataFrame, key: Column, buckets: int) -> DataFrame:
    """Add the number of buckets and the one that the key falls in."""
    return df.withColumn(BUCKETS, F.lit(buckets)).withColumn(
        BUCKET, F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")
    )


def _write_buckets(df: DataFrame, path: str, overwrite: str) -> None:
    # Rebalancing brings a bucket together, but splits a large one over several tasks.
    (
        df.hint("rebalance", F.col(BUCKET))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", overwrite)
        .partitionBy(BUCKETS, BUCKET)
        .parquet(path)
    )


def _replace_buckets(df: DataFrame, path: str, staging: str) -> None:
    # Stage first: the merged rows are computed from the table being replaced.
    df.write.mode("overwrite").parquet(staging)
    _write_buckets(df.sparkSession.read.parquet(staging), path, "dynamic")


def _bucket_count(stored: DataFrame) -> int:
    return stored.select(BUCKETS).first()[0]


def _bucket_numbers(incoming: DataFrame) -> list[int]:
    """The buckets that incoming rows fall in."""
    return [row[0] for row in incoming.select(BUCKET).distinct().collect()]


def _touched(stored: DataFrame, numbers: list[int]) -> DataFrame:
    """The stored rows of some buckets; other partitions aren't read."""
    return stored.where(F.col(BUCKET).isin(numbers))


def init_clean_table(
    raw: DataFrame, users: DataFrame, path: str, increment: str = "base", rows_per_bucket: int = ROWS_PER_BUCKET
) -> None:
    """Store the newest copies of ``raw`` as the first version of the clean table.

    Rows whose newest copy names no known author are kept with ``has_author`` false: they
    hold the post's newest version, so an older copy can never revive it.
    """
    buckets = raw.count() // rows_per_bucket + 1
    numbered = with_numeric_version(raw)
    newest = newest_versions(newest_by_author(numbered))
    posts = newest_with_author(numbered, newest, users).withColumn(INCREMENT, F.lit(increment))
    _write_buckets(with_bucket(posts, cast_long("id"), buckets), path, "static")


def merge_clean(spark: SparkSession, path: str, increment_raw: DataFrame, users: DataFrame, increment: str, staging: str) -> None:
    """Merge newly landed raw copies into the clean table at ``path``.

    Per post id, the rows at the greatest numeric version across stored and
    incoming rows win (ties kept); incoming winners get their author attached,
    and winners without a known author are kept only as version holders. Rows from an earlier attempt of the
    same ``increment`` are removed first, so replaying an increment is a no-op.
    """
    table = spark.read.parquet(path)
    buckets = _bucket_count(table)
    incoming = with_bucket(with_numeric_version(increment_raw), F.col(KEY), buckets)
    numbers = _bucket_numbers(incoming)
    stored = _touched(table, numbers).where(F.col(INCREMENT) != increment)
    stored_v = with_numeric_version(stored)
    arrived = newest_by_author(incoming).select(KEY, VERSION)
    newest = newest_versions(arrived.unionByName(stored_v.select(KEY, VERSION)))
    keep_stored = stored_v.join(newest, [KEY, VERSION], "left_semi").drop(KEY, VERSION)
    keep_incoming = newest_with_author(incoming, newest, users).withColumn(INCREMENT, F.lit(increment))
    merged = keep_stored.unionByName(keep_incoming.select(*keep_stored.columns))
    # One empty marker row per touched bucket, so a bucket whose posts all
    # vanished is still replaced; readers skip rows without an id.
    touched = F.explode(F.lit(numbers).cast("array<int>")).alias(BUCKET)
    markers = spark.range(0, 1, 1, 1).select(F.lit(buckets).alias(BUCKETS), touched).select(
        *[
            F.col(f.name) if f.name in (BUCKETS, BUCKET) else F.lit(None).cast(f.dataType).alias(f.name)
            for f in merged.schema.fields
        ]
    )
    _replace_buckets(merged.unionByName(markers), path, staging)


def read_clean_table(spark: SparkSession, path: str) -> DataFrame:
    """The stored clean posts, without bucket markers or author-less versions."""
    return spark.read.parquet(path).where(F.col(HAS_AUTHOR)).drop(HAS_AUTHOR)


def init_users(users: DataFrame, path: str, batch: int) -> None:
    buckets = users.count() // ROWS_PER_BUCKET + 1
    _write_buckets(with_bucket(users.withColumn("batch", F.lit(batch)), F.col("id"), buckets), path, "static")


def merge_users(spark: SparkSession, path: str, includes: DataFrame, batch: int, staging: str) -> None:
    """A later batch's copy of a user replaces the stored one; other users stay."""
    users = extract_users(includes)
    if not matching_paths(spark, f"{path}/{BUCKETS}=*"):
        init_users(users, path, batch)
        return
    table = spark.read.parquet(path)
    incoming = with_bucket(users.withColumn("batch", F.lit(batch)), F.col("id"), _bucket_count(table))
    kept = _touched(table, _bucket_numbers(incoming)).join(incoming.select("id"), "id", "left_anti")
    merged = kept.unionByName(incoming.select(*table.columns))
    _replace_buckets(merged, path, staging)


def read_users(spark: SparkSession, path: str) -> DataFrame:
    """The stored users with the ``batch`` that each was last in."""
    users = extract_users(spark.createDataFrame([], schemas.PAGE_INCLUDES))
    return spark.read.schema(StructType([*users.schema.fields, StructField("batch", IntegerType())])).parquet(path)


def median_version(raw: DataFrame, accuracy: int = 10_000) -> float | None:
    """Approximate median numeric version of the readable raw copies; None without any."""
    v = with_numeric_version(raw.select("id", "last_modified"))
    return v.agg(F.percentile_approx(VERSION, 0.5, accuracy)).first()[0]


def middle_key(keys: DataFrame, key: str, stage: str, keys_per_range: int = 100_000) -> str | None:
    """The key at position n // 2 of the sorted distinct keys (None when n < 2).

    Keys are range-partitioned and staged; only the per-range counts come to
    the driver, and only the one range holding the middle position is sorted
    to find it, so no task ever holds more than one range. The number of ranges grows
    with the number of keys.
    """
    ranges = keys.count() // keys_per_range + 1
    ranged = keys.select(key).distinct().repartitionByRange(ranges, key).withColumn("_range", F.spark_partition_id())
    ranged.write.mode("overwrite").parquet(stage)
    staged = keys.sparkSession.read.parquet(stage)
    sizes = sorted((r["_range"], r["n"]) for r in staged.groupBy("_range").agg(F.count(F.lit(1)).alias("n")).collect())
    half = sum(n for _, n in sizes) // 2
    if half == 0:
        return None
    seen = 0
    for part, n in sizes:
        if seen + n >= half:
            within = half - seen
            ordered = staged.where(F.col("_range") == part).orderBy(key).limit(within)
            return ordered.agg(F.max(key)).first()[0]
        seen += n
    return None
