"""Hourly roll-ups of hashtags with the authors that used them, as mergeable sketches.

A sketch counts distinct authors within about 1% and two sketches unite into that of all
their authors. So any span, and the authors that two hashtags share, are estimated from
the roll-ups alone. An hour that is loaded again unites with itself and stays as it is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.functions import day_of, hour_of, parse_instant
from skein.sinks.dated_store import DATE, DatedStore

#: lgK of the sketches: relative standard error about 1.04 / sqrt(2**14) = 0.8%.
LG_K = 14


def hourly_rollups(posts: DataFrame) -> DataFrame:
    """One row per UTC hour and hashtag, with a sketch of the known authors."""
    created = parse_instant("created_at")
    tagged = posts.select("author_id", created.alias("at"), F.explode("entities.hashtags.tag").alias("tag"))
    return (
        tagged.where(F.col("at").isNotNull())
        .groupBy(hour_of("at").alias("hour"), "tag")
        .agg(F.hll_sketch_agg("author_id", LG_K).alias("authors"))
        .withColumn(DATE, day_of("hour"))
    )


class RollupStore:
    """Hourly roll-ups under ``root``, by date."""

    def __init__(self, spark: SparkSession, root: str):
        self.store = DatedStore(spark, root, spark.createDataFrame([], "hour timestamp, tag string, authors binary").schema)

    def load(self, posts: DataFrame) -> None:
        """Unite the roll-ups of these posts with the stored ones of the same hours."""
        arrived = hourly_rollups(posts)
        dates = DatedStore.dates_of(posts.select(day_of(parse_instant("created_at")).alias(DATE)).dropna())
        if dates:
            held = self.store.read(dates)
            both = held.unionByName(arrived.select(*held.columns)).groupBy("hour", "tag", DATE)
            self.store.replace(both.agg(F.hll_union_agg("authors").alias("authors")), dates)

    def rollups(self) -> DataFrame:
        return self.store.read()


def _estimate(sketches: Column | str) -> Column:
    return F.coalesce(F.hll_sketch_estimate(sketches), F.lit(0)).cast("long")


def authors_by_day(rollups: DataFrame, days: int = 7) -> DataFrame:
    """For each hashtag and UTC day that used it, the distinct authors of the last ``days`` days."""
    daily = rollups.groupBy("tag", DATE).agg(F.hll_union_agg("authors").alias("authors"))
    later = F.explode(F.sequence(F.lit(0), F.lit(days - 1))).alias("later")
    reached = daily.select("tag", DATE, "authors", later).withColumn("day", F.date_add(DATE, F.col("later")))
    united = reached.groupBy("tag", "day").agg(F.hll_union_agg("authors").alias("authors"), F.min("later").alias("latest"))
    return united.where("latest = 0").select("tag", "day", _estimate("authors").alias("authors"))


def shared_authors(rollups: DataFrame, first: str, second: str) -> int:
    """About how many authors used both hashtags in the hours of ``rollups``.

    It is what the two numbers of authors exceed that of the union by, so its error is
    about 1% of the union.
    """

    def authors(chosen):
        return _estimate(F.hll_union_agg(F.when(chosen, F.col("authors"))))

    is_first, is_second = F.col("tag") == first, F.col("tag") == second
    of_either = rollups.where(is_first | is_second)
    counted = of_either.agg(authors(is_first) + authors(is_second) - authors(is_first | is_second)).first()[0]
    return max(0, counted)
