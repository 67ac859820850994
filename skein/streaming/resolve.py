"""Resolve the references between posts on a stream, whichever post arrives first.

Two chained streams, each with its own progress:

1. ``store_first_posts`` keeps deliveries as state until no earlier one can arrive. Then it
   appends the first one of each post to a table, which tells later ones from new posts.
2. ``resolve_references`` joins that table's references with its posts, as two streams. A
   match comes out at once, a reference without one when the limit has passed. Spark
   forgets posts older than the limit.

Both measure time by the records' own timestamps, so the last references of a topic wait
for later records. ``end_topic`` releases them.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from skein.session import path_exists
from skein.sources.topic import stream_files
from skein.streaming import sinks
from skein.streaming.decode import decode_records
from skein.streaming.jobs import _trigger

#: A reference is found if both posts were first delivered within this time.
LIMIT = "7 days"
#: Records may arrive so much later than others with newer timestamps.
LATENESS = "1 day"

_REFERENCES = "array<struct<type: string, id: string>>"
_DELIVERY = "id string, timestamp timestamp, partition int, offset long, author_id string, references string"
_STORED = f"id string, timestamp timestamp, author_id string, references string, {sinks.BATCH} long"
_RESOLVED = "id string, type string, ref_id string, found boolean, ref_author_id string"

#: The time of the record that ends a topic. It is later than any post, so it matches none.
_END = datetime(2200, 1, 1)


def _ending(spark: SparkSession, folder: str) -> DataFrame:
    """The stream that ``end_topic`` writes to."""
    path = f"{folder}/ending"
    if not path_exists(spark, path):
        spark.createDataFrame([], _DELIVERY).write.parquet(path)
    return stream_files(spark, path, _DELIVERY)


def end_topic(spark: SparkSession, folder: str) -> None:
    """Tell both streams that no more records come. Records that do come later are dropped."""
    path = f"{folder}/ending"
    if not path_exists(spark, path) or spark.read.schema(_DELIVERY).parquet(path).isEmpty():
        last = spark.createDataFrame([("", _END, 0, 0, None, '[{"id":""}]')], _DELIVERY)
        last.coalesce(1).write.mode("append").parquet(path)


def _append_new_posts(deliveries: DataFrame, table: str, batch_id: int) -> None:
    """Append the first of the deliveries of each post that the table doesn't hold yet.

    Batches come in the order of time, so a post in an earlier one was delivered earlier.
    """
    spark = deliveries.sparkSession
    if path_exists(spark, f"{table}/{sinks.BATCH}={batch_id}"):
        return  # A replay. The partition appeared whole, and its files may have been read.
    firsts = deliveries.groupBy("id").agg(F.min(F.struct("timestamp", "delivery")).alias("first"))
    posts = firsts.select("id", "first.timestamp", "first.delivery.author_id", "first.delivery.references")
    if path_exists(spark, table):
        posts = posts.join(spark.read.schema(_STORED).parquet(table).select("id"), "id", "left_anti")
    sinks.write_batch(posts, table, batch_id)


def store_first_posts(
    records: DataFrame,
    folder: str,
    lateness: str = LATENESS,
    available_now: bool = True,
    interval: str | None = None,
) -> StreamingQuery:
    """Append the first delivery of each post, by (timestamp, partition, offset), to a table.

    A post is appended when newer records by ``lateness`` have been read. One whose record comes
    later than that is dropped.
    """
    spark = records.sparkSession
    deliveries = decode_records(records).select(
        "id", "timestamp", "partition", "offset", "author_id", F.to_json("referenced_tweets").alias("references")
    )
    final = (
        deliveries.unionByName(_ending(spark, folder))
        .withWatermark("timestamp", lateness)
        .groupBy("id", "timestamp")
        .agg(F.min(F.struct("partition", "offset", "author_id", "references")).alias("delivery"))
    )
    table = f"{folder}/first_posts"

    def write(deliveries: DataFrame, batch_id: int) -> None:
        _append_new_posts(deliveries, table, batch_id)

    writer = final.writeStream.foreachBatch(write).option("checkpointLocation", f"{folder}/first_posts_progress")
    return _trigger(writer, available_now, interval).start()


def resolve_references(
    spark: SparkSession,
    folder: str,
    limit: str = LIMIT,
    available_now: bool = True,
    interval: str | None = None,
) -> StreamingQuery:
    """Append a row for each reference of the stored first posts, once it can't change any more.

    Start it when ``store_first_posts`` has made its table.
    """
    stored = stream_files(spark, f"{folder}/first_posts", _STORED).drop(sinks.BATCH)
    ending = _ending(spark, folder).select("id", "timestamp", "author_id", "references")
    # Posts are stored in the order of their time, batch by batch.
    firsts = stored.unionByName(ending).withWatermark("timestamp", "0 seconds")
    references = firsts.select(
        "id",
        F.col("timestamp").alias("referred_at"),
        F.explode(F.array_distinct(F.from_json("references", _REFERENCES))).alias("reference"),
    ).select("id", "referred_at", "reference.type", F.col("reference.id").alias("ref_id"))
    posts = firsts.select(
        F.col("id").alias("post_id"), F.col("timestamp").alias("posted_at"), F.col("author_id").alias("ref_author_id")
    )
    near = F.expr(f"posted_at BETWEEN referred_at - INTERVAL {limit} AND referred_at + INTERVAL {limit}")
    resolved = (
        references.where("ref_id IS NOT NULL")
        .join(posts, (F.col("ref_id") == F.col("post_id")) & near, "left_outer")
        .where(F.col("referred_at") < F.lit(_END))
        .select("id", "type", "ref_id", F.col("post_id").isNotNull().alias("found"), "ref_author_id")
    )
    writer = (
        resolved.writeStream.format("parquet")
        .option("path", f"{folder}/references")
        .option("checkpointLocation", f"{folder}/references_progress")
    )
    return _trigger(writer, available_now, interval).start()


def read_references(spark: SparkSession, folder: str) -> DataFrame:
    """Every reference resolved so far."""
    return spark.read.schema(_RESOLVED).parquet(f"{folder}/references")
