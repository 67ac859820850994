"""Stream jobs over topic records.

Every job takes a streaming DataFrame of topic records (from ``read_topic`` or
``read_topic_files``) and starts a query with a checkpoint, so a restart
continues from the saved offsets. ``available_now=True`` processes the backlog
and stops, which is how a scheduled catch-up run works; otherwise the query
keeps running with the given processing-time trigger.

Stateless reports are computed per micro-batch inside ``foreachBatch`` and
appended idempotently (see ``sinks``); counts per micro-batch are deltas whose
sum per key equals the batch report over the same records.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from skein import schemas
from skein.functions import array_item, day_of, parse_instant
from skein.operators import counts, rules
from skein.plans.post_store import PostStore, from_records
from skein.sources.topic import stream_files
from skein.streaming import decode, sinks

Report = Callable[[DataFrame], DataFrame]

# The file source forgets files older than this before the newest one, and skips them if they are new.
_ANY_AGE = "36500d"


def _trigger(writer, available_now: bool, interval: str | None):
    if available_now:
        return writer.trigger(availableNow=True)
    if interval:
        return writer.trigger(processingTime=interval)
    return writer


def report_schema(spark: SparkSession, report: Report) -> StructType:
    """Output schema of a report over decoded posts, found without running it."""
    empty = spark.createDataFrame([], schemas.TOPIC_RECORD)
    return report(decode.decode_records(empty)).schema


# Stateless per-post reports


def geo_points(posts: DataFrame, require_array: bool = True) -> DataFrame:
    """Author id, text and point of located posts; repeats stay."""
    present = F.col("geo.coordinates.coordinates") if require_array else F.col("geo.coordinates")
    coords = F.col("geo.coordinates.coordinates")
    return posts.where(present.isNotNull()).select(
        "author_id", "text", array_item(coords, 0).alias("longitude"), array_item(coords, 1).alias("latitude")
    )


def geo_text(posts: DataFrame) -> DataFrame:
    """Text and point of posts whose coordinates struct is present, even with a null array."""
    return geo_points(posts, require_array=False).drop("author_id")


def quoted_posts(posts: DataFrame) -> DataFrame:
    return posts.where(F.col("public_metrics.quote_count") > 0).select(
        "username", "text", F.col("public_metrics.quote_count").alias("quotes_count")
    )


def replied_posts(posts: DataFrame) -> DataFrame:
    return posts.where(F.col("public_metrics.reply_count") > 0).select(
        "username", "text", F.col("public_metrics.reply_count").alias("replies_count")
    )


def popular_posts(posts: DataFrame, min_likes: int = 50) -> DataFrame:
    likes = F.col("public_metrics.like_count")
    return posts.where(likes >= min_likes).select("text", likes.alias("like_count"))


def late_records(posts: DataFrame, max_lag_seconds: int = 3600) -> DataFrame:
    """Records published more than ``max_lag_seconds`` after their post's creation."""
    lag_micros = F.unix_micros("timestamp") - F.unix_micros(parse_instant("created_at"))
    return (
        posts.select("partition", "offset", "id", F.floor(lag_micros / F.lit(1_000_000)).alias("lag_seconds"))
        .where(F.col("lag_seconds").isNotNull() & (lag_micros > F.lit(max_lag_seconds * 1_000_000)))
    )


def enrich_authors(posts: DataFrame, users: DataFrame) -> DataFrame:
    """Each post with its author's username from the user dimension (null if unknown)."""
    names = users.select(F.col("id").alias("_uid"), F.col("username").alias("_username"))
    return posts.join(names, posts["author_id"] == names["_uid"], "left").select(
        "partition", "offset", "id", "author_id", F.col("_username").alias("username")
    )


def rule_matches(posts: DataFrame, filter_rules: DataFrame, media: DataFrame) -> DataFrame:
    """One row per post and matching rule: partition, offset, id, rule_id, tag."""
    return rules.tag_posts(posts, filter_rules, media, ["partition", "offset", "id"])


def matches_in_force(posts: DataFrame, changes: DataFrame, media: DataFrame) -> DataFrame:
    """Each post with the rules that it meets and that were in force when it was published."""
    periods = rules.rule_periods(changes)
    version = F.struct("rule_id", "version", "since", "until").alias("rule_id")
    terms = ["tag", "words", "hashtags", "has_geo", "has_images"]
    matched = rules.tag_posts(posts, periods.select(version, *terms), media, ["partition", "offset", "id", "timestamp"])
    in_force = (F.col("timestamp") >= F.col("rule_id.since")) & (
        F.col("rule_id.until").isNull() | (F.col("timestamp") < F.col("rule_id.until"))
    )
    return matched.where(in_force).select("partition", "offset", "id", "rule_id.rule_id", "rule_id.version")


TAGS_IN_FORCE = StructType().add("partition", "integer").add("offset", "long").add("id", "string").add(
    "rule_id", "string"
).add("version", "integer")


def tag_in_force(
    records: DataFrame, changes: str, media: str, out: str, checkpoint: str, available_now: bool = True, interval: str | None = None
) -> StreamingQuery:
    """Append, per micro-batch, the posts that meet a rule in force when they were published.

    ``changes`` and ``media`` are Parquet folders that others may add to: every micro-batch
    reads them as they are then, so a new rule needs no restart.
    """

    def report(posts: DataFrame) -> DataFrame:
        read = posts.sparkSession.read
        return matches_in_force(posts, read.parquet(changes), read.parquet(media))

    return fan_out(records, {"rules_in_force": report}, out, checkpoint, available_now, interval)


def read_tags_in_force(spark: SparkSession, out: str) -> DataFrame:
    """Every row that ``tag_in_force`` has appended."""
    return sinks.read_batches(spark, f"{out}/rules_in_force", TAGS_IN_FORCE).drop(sinks.BATCH)


def to_messages(posts: DataFrame) -> DataFrame:
    """Posts as topic messages: key = post id, value = the post as JSON (nulls omitted)."""
    post = F.struct(*[F.col(c) for c in decode.POST_COLUMNS])
    return posts.select(F.col("id").cast("binary").alias("key"), F.to_json(post).cast("binary").alias("value"))


# The live job: per-micro-batch reports fanned out to their tables

LIVE_REPORTS: dict[str, Report] = {
    "geo_points": geo_points,
    "annotation_counts": counts.annotation_counts,
    "cashtag_counts": counts.cashtag_counts,
    "hashtag_counts": counts.hashtag_counts,
    "mention_counts": counts.mention_counts,
}


def fan_out(
    records: DataFrame,
    reports: dict[str, Report],
    out_dir: str,
    checkpoint: str,
    available_now: bool = True,
    interval: str | None = None,
) -> StreamingQuery:
    """Decode each micro-batch once and append every report to ``out_dir/<name>``."""
    tables = {name: (f"{out_dir}/{name}", report) for name, report in reports.items()}
    writer = (
        decode.decode_records(records)
        .writeStream.foreachBatch(sinks.batch_writer(tables))
        .option("checkpointLocation", checkpoint)
    )
    return _trigger(writer, available_now, interval).start()


def read_report(spark: SparkSession, out_dir: str, name: str, report: Report) -> DataFrame:
    """Every appended row of one report table, with its batch id."""
    return sinks.read_batches(spark, f"{out_dir}/{name}", report_schema(spark, report))


def totals(batches: DataFrame, keys: list[str]) -> DataFrame:
    """Per-key sum of per-batch counts: the whole-stream count."""
    return batches.groupBy(*keys).agg(F.sum("count").cast("long").alias("count"))


# Running totals kept as stream state


HASHTAG_TOTALS = StructType().add("tag", "string").add("count", "long")


def hashtag_totals(records: DataFrame, out: str, checkpoint: str, available_now: bool = True, interval: str | None = None) -> StreamingQuery:
    """Running hashtag totals as streaming state; each batch writes those that it changed."""
    running = counts.hashtag_counts(decode.decode_records(records))

    def write(changed: DataFrame, batch_id: int) -> None:
        sinks.write_batch(changed, out, batch_id)

    writer = running.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now, interval).start()


def read_totals(spark: SparkSession, out: str) -> DataFrame:
    """The current total of every tag, one row each: the one written last."""
    written = sinks.read_batches(spark, out, HASHTAG_TOTALS)
    return written.groupBy("tag").agg(F.max_by("count", sinks.BATCH).alias("count"))


# Event-time windows


def hashtag_windows(
    records: DataFrame,
    out: str,
    checkpoint: str,
    window: str = "1 hour",
    watermark: str = "2 hours",
    available_now: bool = True,
    interval: str | None = None,
) -> StreamingQuery:
    """Hashtag counts per creation-time window, emitted once the watermark passes.

    Records later than the watermark are dropped by the state store; a window is
    written exactly once, when it is final (append mode into a Parquet sink).
    """
    posts = decode.decode_records(records).withColumn("event_time", parse_instant("created_at"))
    tagged = (
        posts.where(F.col("event_time").isNotNull())
        .withWatermark("event_time", watermark)
        .select("event_time", F.explode("entities.hashtags.tag").alias("tag"))
    )
    counted = tagged.groupBy(F.window("event_time", window).alias("w"), "tag").agg(F.count(F.lit(1)).alias("count"))
    result = counted.select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "tag", "count"
    )
    writer = result.writeStream.outputMode("append").format("parquet").option("path", out).option(
        "checkpointLocation", checkpoint
    )
    return _trigger(writer, available_now, interval).start()


# First delivery of each post

FIRST_DELIVERY = StructType().add("id", "string").add("partition", "integer").add("offset", "long").add(
    "timestamp", "timestamp"
)


def dedup_posts(records: DataFrame, out: str, checkpoint: str, available_now: bool = True, interval: str | None = None) -> StreamingQuery:
    """Keep the delivery of each post id with the smallest (timestamp, partition, offset).

    The first delivery so far is streaming state. A batch writes it for the ids that
    the batch delivers, so an earlier-stamped delivery still wins when it arrives late;
    ``read_first_deliveries`` gives one row per id.
    """
    first = F.min(F.struct("timestamp", "partition", "offset")).alias("first")
    firsts = decode.decode_records(records).groupBy("id").agg(first)

    def write(changed: DataFrame, batch_id: int) -> None:
        sinks.write_batch(changed.select("id", "first.partition", "first.offset", "first.timestamp"), out, batch_id)

    writer = firsts.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now, interval).start()


def read_first_deliveries(spark: SparkSession, out: str) -> DataFrame:
    """The first delivery of every post id."""
    first = F.min(F.struct("timestamp", "partition", "offset")).alias("first")
    found = sinks.read_batches(spark, out, FIRST_DELIVERY).groupBy("id").agg(first)
    return found.select("id", "first.partition", "first.offset", "first.timestamp")


# Landing decoded posts


def _dated(posts: DataFrame) -> DataFrame:
    return posts.withColumn("created_date", day_of(parse_instant("created_at")))


def lake_schema(spark: SparkSession) -> StructType:
    """The columns of the store that ``to_lake`` writes."""
    return report_schema(spark, _dated)


def to_lake(records: DataFrame, out: str, checkpoint: str, available_now: bool = True, interval: str | None = None) -> StreamingQuery:
    """Decoded posts into Parquet partitioned by UTC creation date, exactly once.

    The file sink commits each batch's files in its own log, so readers of
    ``out`` never see a replayed batch twice.
    """
    writer = (
        _dated(decode.decode_records(records))
        .writeStream.format("parquet")
        .option("path", out)
        .option("checkpointLocation", checkpoint)
        .partitionBy("created_date")
    )
    return _trigger(writer, available_now, interval).start()


def merge_into(
    decoded: DataFrame, store: PostStore, checkpoint: str, available_now: bool = True, interval: str | None = None
) -> StreamingQuery:
    """Merge each micro-batch of decoded posts into the store of all posts.

    A replayed batch changes nothing, as the store keeps the newest observation of each id.
    """

    def merge(posts: DataFrame, batch_id: int) -> None:
        store.merge(from_records(posts), f"{checkpoint}-staging/{batch_id}-{uuid.uuid4().hex[:8]}")

    writer = decoded.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now, interval).start()


def write_topic(
    messages: DataFrame,
    checkpoint: str,
    servers: str | None = None,
    topic: str | None = None,
    archive: str | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Publish (key, value) messages to a Kafka topic, or append them to a Parquet archive."""
    writer = messages.writeStream.option("checkpointLocation", checkpoint)
    if servers:
        writer = writer.format("kafka").option("kafka.bootstrap.servers", servers).option("topic", topic)
    else:
        writer = writer.format("parquet").option("path", archive)
    return _trigger(writer, available_now, None).start()


def read_archive(spark: SparkSession, archive: str) -> DataFrame:
    """Stream the messages of a Parquet archive as topic records; they have no offsets."""
    messages = stream_files(spark, archive, "key BINARY, value BINARY")
    nothing = F.lit(None)
    return messages.select(
        "key",
        "value",
        nothing.cast("int").alias("partition"),
        nothing.cast("long").alias("offset"),
        nothing.cast("timestamp").alias("timestamp"),
    )


# Response files


def load_response_files(
    spark: SparkSession, folder: str, out: str, checkpoint: str, available_now: bool = True, interval: str | None = None
) -> StreamingQuery:
    """Append the posts of new response files to ``out``, stamped with the time of their file.

    The folder holds posts as JSON lines. ``last_modified`` is the modification time that
    the file system keeps, in epoch milliseconds. Later runs read new files only, however
    old their time is, so files may come in any order. With thousands of new files, run it
    within ``session.many_small_files``.
    """
    modified = F.unix_millis(F.col("_metadata.file_modification_time")).alias("last_modified")
    posts = spark.readStream.schema(schemas.POST).option("maxFileAge", _ANY_AGE).json(folder)
    writer = (
        posts.select("*", modified)
        .writeStream.format("parquet")
        .option("path", out)
        .option("checkpointLocation", checkpoint)
    )
    return _trigger(writer, available_now, interval).start()


def read_response_copies(spark: SparkSession, out: str) -> DataFrame:
    """Every post copy that ``load_response_files`` has stored."""
    return spark.read.schema(f"{schemas.POST}, last_modified BIGINT").parquet(out)
