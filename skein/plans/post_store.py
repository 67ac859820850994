"""One store of posts from both sides: cleaned batches and the live stream.

Each copy of a post is an observation at a time. The store keeps the newest one of every
id. Observations have one total order, so the store ends up the same whichever side
comes first, and loading anything again changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skein import schemas
from skein.functions import cast_long
from skein.sinks.dated_store import DATE, DatedStore
from skein.sinks.files import with_created_date

_FIELDS = [name for name, _ in schemas.POST_FIELDS if name != "id"] + ["username"]
#: Decides which of two observations of an id stays: the greatest by these, in this order.
_ORDER = ["observed_ms", "from_batch", "like_count"]
#: No more ids than these are sent to all tasks, which takes a few MB.
FEW_IDS = 250_000


def _observations(posts: DataFrame, observed_ms, from_batch: bool) -> DataFrame:
    """Posts as observations; those whose id or time is not a whole number are left out."""
    return with_created_date(posts).select(
        cast_long("id").alias("id"),
        observed_ms.alias("observed_ms"),
        F.lit(from_batch).alias("from_batch"),
        F.col("public_metrics.like_count").alias("like_count"),
        *_FIELDS,
        DATE,
    ).dropna(subset=["id", "observed_ms"])


def from_clean_posts(clean: DataFrame) -> DataFrame:
    """Clean posts, observed when their response file was stored."""
    return _observations(clean, cast_long("last_modified"), True)


def from_records(decoded: DataFrame) -> DataFrame:
    """Decoded posts of the topic, observed when they were published."""
    return _observations(decoded, F.unix_millis("timestamp"), False)


def newest(observations: DataFrame) -> DataFrame:
    """The newest observation of each id, whole; combined before the shuffle."""
    others = [c for c in observations.columns if c != "id" and c not in _ORDER]
    return observations.groupBy("id").agg(F.max(F.struct(*_ORDER, *others)).alias("_newest")).select("id", "_newest.*")


def newest_among(observations: DataFrame, repeated: DataFrame) -> DataFrame:
    """``newest``, given the ids that have several observations.

    If those are few, they are sent to all tasks, and the rows of all other ids stay where they are.
    """
    several = repeated.count()
    if several > FEW_IDS:
        return newest(observations)
    if several == 0:
        return observations
    once = observations.join(F.broadcast(repeated), "id", "left_anti")
    return once.unionByName(newest(observations.join(F.broadcast(repeated), "id", "left_semi")))


class PostStore:
    """Posts by UTC creation date under ``root``, each id once."""

    def __init__(self, spark: SparkSession, root: str):
        no_posts = spark.createDataFrame([], f"{schemas.STREAM_POST}, last_modified STRING")
        self.spark = spark
        self.store = DatedStore(spark, root, from_clean_posts(no_posts).schema)

    def merge(self, observations: DataFrame, staging: str) -> None:
        """Take up the observations that are newer than what is stored.

        ``staging`` is an unused folder. Only the dates of changed posts are written
        again; of all others, just ids and dates are read.
        """

        def staged(df: DataFrame, name: str) -> DataFrame:
            df.write.parquet(f"{staging}/{name}")
            return self.spark.read.parquet(f"{staging}/{name}")

        arrived = staged(observations, "arrived")
        moved = self.store.read().select("id", DATE).join(arrived.select("id"), "id", "left_semi")
        ids = staged(arrived.select("id", DATE).unionByName(moved), "ids")
        dates = DatedStore.dates_of(ids)
        if dates:
            _, loads = self.store.snapshot()
            rows = arrived
            # Where nothing was stored, there is only what arrived.
            if not dates.isdisjoint(loads):
                rows = self.store.read(dates).unionByName(arrived)
            repeated = ids.groupBy("id").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("id")
            self.store.replace(newest_among(rows, staged(repeated, "repeated")), dates)

    def posts(self, view: str | None = None) -> DataFrame:
        """Every post in its newest state, also as a SQL view if it is named."""
        stored = self.store.read()
        origin = F.when(F.col("from_batch"), F.lit("batch")).otherwise(F.lit("stream"))
        posts = stored.withColumn("origin", origin).drop("from_batch")
        if view:
            posts.createOrReplaceTempView(view)
        return posts
