"""Newest stored copy of each post.

Raw posts are a change log: one row per stored copy, stamped with the
modification time (epoch milliseconds as text) of the response file it came
from. Cleaning keeps, per numeric post id, every row at the greatest numeric
version. Ties are kept and exact repeats stay repeated, so the row set does not
depend on input order.

Plan shape: the per-id maximum is a partial+final hash aggregate over two
pruned columns; the rows are then matched to it with a left-semi join on
``(id, version)``. Hashing on both columns spreads the copies of one very hot
id over many partitions (only its newest-version rows meet in one place), and
AQE splits any partition that is still skewed. A window ranked per id would
sort every copy of a hot id in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skein.functions import cast_long

KEY = "_skein_k"
VERSION = "_skein_v"


def with_numeric_version(df: DataFrame, key: str = "id", version: str = "last_modified") -> DataFrame:
    """Add the numeric key and version; rows where either does not read are dropped."""
    return (
        df.withColumn(KEY, cast_long(key))
        .withColumn(VERSION, cast_long(version))
        .where(F.col(KEY).isNotNull() & F.col(VERSION).isNotNull())
    )


def max_version(raw: DataFrame, key: str = "id", version: str = "last_modified") -> DataFrame:
    """Greatest numeric version and number of readable copies per numeric id."""
    return (
        with_numeric_version(raw.select(key, version), key, version)
        .groupBy(F.col(KEY).alias(key))
        .agg(F.max(VERSION).alias(version), F.count(F.lit(1)).alias("copies"))
    )


def newest_versions(numbered: DataFrame) -> DataFrame:
    """The greatest version of each key, from rows ``with_numeric_version``."""
    return numbered.groupBy(KEY).agg(F.max(VERSION).alias(VERSION))


def latest_version(df: DataFrame, key: str = "id", version: str = "last_modified") -> DataFrame:
    """Every row at the newest numeric version of its key (ties and repeats kept)."""
    numbered = with_numeric_version(df, key, version)
    newest = newest_versions(with_numeric_version(df.select(key, version), key, version))
    return numbered.join(newest, [KEY, VERSION], "left_semi").drop(KEY, VERSION)


def latest_one(df: DataFrame, columns: list[str], key: str = "id", version: str = "last_modified") -> DataFrame:
    """Exactly one whole row per key: the newest, ties broken by the row's values.

    ``max`` over a struct led by the numeric version is a single aggregate with
    map-side combining, so a hot key is reduced before it is shuffled.
    """
    others = [c for c in columns if c not in (key, version)]
    newest = F.max(F.struct(F.col(VERSION), F.col(key), F.col(version), *[F.col(c) for c in others]))
    return (
        with_numeric_version(df.select(*dict.fromkeys([key, version, *others])), key, version)
        .groupBy(KEY)
        .agg(newest.alias("_row"))
        .select(*[F.col(f"_row.{c}").alias(c) for c in columns])
    )
