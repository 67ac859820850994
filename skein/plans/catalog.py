"""Named jobs over a folder of stored tables.

Each function takes a ``SparkSession`` and the folder holding the tables
(``raw_posts``, ``page_includes``, ``post_records``, ``landing_files``,
``search_pages``, ``filter_rules``) and returns the job's result as a
DataFrame. Jobs that write (a sink or a stream) write under a fresh folder of
the session's checkpoint root and return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.operators import (
    analytics,
    classifiers,
    counts,
    dedup,
    dimensions,
    graph,
    places,
    profiles,
    rankings,
    references,
    rules,
    search,
    sketches,
)
from skein import schemas
from skein.plans import batch, maintenance, post_store, rollups, search_run
from skein.plans.clean import CLEAN_COLUMNS, clean_from_tables, clean_whole_posts
from skein.sinks import files
from skein.sinks.tables import FolderTarget
from skein.session import run_folder
from skein.sources import read_table, read_topic_files, table_path
from skein.sources.topic import stream_files
from skein.streaming import compaction, decode, jobs, landing, resolve


def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "raw_posts")


def _includes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "page_includes")


def _users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dimensions.extract_users(_includes(spark, tables_dir))


def _media(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dimensions.extract_media(_includes(spark, tables_dir))


def _clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean_from_tables(_raw(spark, tables_dir), _includes(spark, tables_dir))


def clean_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean posts with all their fields."""
    return clean_whole_posts(_raw(spark, tables_dir), dimensions.author_names(_includes(spark, tables_dir)))


def _stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written once for a job that reads it several times."""
    return batch.materialize(df, f"{run_folder(df.sparkSession, job)}/input")


def _stored_json(df: DataFrame, job: str, files_written: int) -> DataFrame:
    """``df`` as a table of so many JSON files, read back with its schema."""
    path = f"{run_folder(df.sparkSession, job)}/table"
    files.write_json_shards(df, path, files_written)
    return df.sparkSession.read.schema(df.schema).json(path)


# Cleaning and dimensions


def clean_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest stored copy of each post (ties kept) with author username and name."""
    return _clean(spark, tables_dir).select(*CLEAN_COLUMNS)


def max_version_per_post(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Greatest numeric version and number of copies of every numeric post id."""
    return dedup.max_version(_raw(spark, tables_dir))


def latest_post_one_copy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exactly one newest copy per post id, whole."""
    columns = ["id", "last_modified", "author_id", "created_at", "lang", "text"]
    return dedup.latest_one(_raw(spark, tables_dir), columns)


def extract_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The user dimension, one row per id, stored as four JSON files."""
    users = _stored_json(_users(spark, tables_dir).drop("withheld"), "extract_users", 4)
    return users.select(
        "id",
        "username",
        "name",
        "created_at",
        "location",
        "protected",
        "verified",
        F.col("public_metrics.followers_count").alias("followers_count"),
    )


def extract_media(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct media object of the side objects, stored as two JSON files."""
    return _stored_json(_media(spark, tables_dir), "extract_media", 2)


def extract_places(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per place id with names, country and number of copies, stored as a table."""
    return _stored(dimensions.extract_places(_includes(spark, tables_dir)), "extract_places")


# Post reports


def hashtag_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean the raw posts and count hashtag occurrences, most used first."""
    return counts.ordered_counts(counts.hashtag_counts(_clean(spark, tables_dir)), "tag")


def domain_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return counts.domain_counts(_clean(spark, tables_dir))


def entity_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return counts.entity_counts(_clean(spark, tables_dir))


def annotation_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return counts.annotation_counts(_clean(spark, tables_dir))


def cashtag_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return counts.cashtag_counts(_clean(spark, tables_dir))


def mention_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return counts.mention_counts(_clean(spark, tables_dir))


def geo_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    return counts.geo_points(_clean(spark, tables_dir))


def reference_type_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return counts.reference_type_counts(_clean(spark, tables_dir))


def source_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return counts.source_counts(_clean(spark, tables_dir))


def language_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return counts.language_counts(_clean(spark, tables_dir))


def engagement_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rankings.engagement_metrics(_clean(spark, tables_dir))


def posts_by_likes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rankings.posts_by_likes(_clean(spark, tables_dir))


def posts_by_quotes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rankings.posts_by_quotes(_clean(spark, tables_dir))


def posts_by_replies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rankings.posts_by_replies(_clean(spark, tables_dir))


def posts_by_retweets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rankings.posts_by_retweets(_clean(spark, tables_dir))


# User and media reports


def user_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rankings.user_metrics(_users(spark, tables_dir))


def video_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rankings.video_views(_media(spark, tables_dir))


def video_url_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rankings.video_url_sample(rankings.video_views(_media(spark, tables_dir)))


# Raw-data profiles


def duplicate_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.duplicate_profile(_raw(spark, tables_dir))


def geo_points_by_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    return counts.geo_points_by_id(_raw(spark, tables_dir))


def validate_raw_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw posts that cleaning can't use, with the reason, in a table of their own."""
    user_ids = _includes(spark, tables_dir).select(F.explode("users.id").alias("id"))
    return _stored(profiles.validate_raw_posts(_raw(spark, tables_dir), user_ids), "quarantined_posts")


def post_metric_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.post_metric_growth(_raw(spark, tables_dir))


# Analytics over clean posts


def url_host_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.url_host_counts(_clean(spark, tables_dir))


def place_post_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    known = dimensions.extract_places(_includes(spark, tables_dir))
    return analytics.place_post_counts(_clean(spark, tables_dir), known)


def media_engagement_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    media = dimensions.unnest(_includes(spark, tables_dir).select("media"), "media")
    return analytics.media_engagement_by_type(media)


def hourly_post_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.hourly_post_volume(_clean(spark, tables_dir))


def hashtag_first_seen(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.hashtag_first_seen(_clean(spark, tables_dir))


def top_liked_posts_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.top_liked_posts_per_day(_clean(spark, tables_dir))


def withheld_country_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.withheld_country_counts(_clean(spark, tables_dir))


def hashtag_daily_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.hashtag_daily_trend(_clean(spark, tables_dir))


def hashtag_cooccurrence(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.hashtag_cooccurrence(_clean(spark, tables_dir))


def top_hashtags_per_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.top_hashtags_per_language(_clean(spark, tables_dir))


def mention_graph(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.mention_graph(_clean(spark, tables_dir))


def author_engagement(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.author_engagement(_clean(spark, tables_dir))


def retweet_cascades(spark: SparkSession, tables_dir: str) -> DataFrame:
    posts = _clean(spark, tables_dir).select("id", "referenced_tweets")
    return analytics.retweet_cascades(_stored(posts, "retweet_cascades"))


def user_follower_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    users = dimensions.unnest(_includes(spark, tables_dir).select("users"), "users")
    return analytics.user_follower_growth(users)


def conversation_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.conversation_sizes(_clean(spark, tables_dir))


# Graph jobs


def mention_influence_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weighted PageRank (damping 0.85) over the author -> mentioned-user graph."""
    edges = _stored(analytics.mention_graph(_clean(spark, tables_dir)), "mention_influence_rank")
    return graph.pagerank(edges, src="author_id", dst="mentioned_id", weight="edges")


def mention_communities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Connected components of the mention graph taken as undirected."""
    edges = _stored(analytics.mention_graph(_clean(spark, tables_dir)), "mention_communities")
    return graph.connected_components(edges, src="author_id", dst="mentioned_id")


def reply_thread_depth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Depth and root of each clean post along its chain of replied-to posts."""
    clean = _clean(spark, tables_dir)
    first_reply = F.get(F.filter("referenced_tweets", lambda r: r["type"] == "replied_to"), 0)["id"]
    # One row per post id: the smallest candidate parent among its tied copies.
    posts = _stored(clean.groupBy("id").agg(F.min(first_reply).alias("candidate")), "reply_thread_depth")
    ids = posts.select(F.col("id").alias("candidate"))
    parents = posts.join(ids.withColumn("_known", F.lit(True)), "candidate", "left").select(
        "id", F.when(F.col("_known"), F.col("candidate")).alias("parent")
    )
    return graph.chain_depth(_stored(parents, "reply_parents"))


# Places on the map


def places_of_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Located posts with every known place whose area holds their point."""
    posts = _stored(_clean(spark, tables_dir).select("id", "geo"), "places_of_points")
    found = dimensions.unnest_fields(_includes(spark, tables_dir).select("places"), "places", ["id", "geo"])
    return places.places_of_points(posts, _stored(found.distinct(), "place_boxes"))


# References, rules and search


def expand_references(spark: SparkSession, tables_dir: str) -> DataFrame:
    includes = _includes(spark, tables_dir)
    pointing = ["author_id", "entities", "in_reply_to_user_id", "attachments", "geo", "referenced_tweets"]
    clean = _stored(_clean(spark, tables_dir).select("id", *pointing), "expand_references")
    user_ids = includes.select(F.explode("users.id").alias("id"))
    media_keys = includes.select(F.explode("media.media_key").alias("media_key"))
    place_ids = includes.select(F.explode("places.id").alias("id"))
    post_ids = clean.select("id").unionByName(includes.select(F.explode("tweets.id").alias("id")))
    return references.expand_references(clean, user_ids, media_keys, place_ids, post_ids)


def _pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "search_pages")


def _page_posts_and_media(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    pages = _pages(spark, tables_dir)
    posts = pages.select(F.inline("data"))
    media = dimensions.unnest(pages.select(F.col("includes.media").alias("media")), "media")
    return posts, media


def match_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Search-result posts tagged with every filter rule they satisfy."""
    posts, media = _page_posts_and_media(spark, tables_dir)
    return rules.match_rules(posts, read_table(spark, tables_dir, "filter_rules"), media)


def search_recent(spark: SparkSession, tables_dir: str, as_of: str = "2026-03-30T00:00:00Z", days: int = 7) -> DataFrame:
    """Rule matches among posts created in the ``days`` before ``as_of``."""
    posts, media = _page_posts_and_media(spark, tables_dir)
    recent = posts.where(rules.within_days(F.col("created_at"), as_of, days))
    return rules.match_rules(recent, read_table(spark, tables_dir, "filter_rules"), media)


def split_search_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Search responses split into the two tables that cleaning starts from."""
    pages = _pages(spark, tables_dir)
    run = run_folder(spark, "split_search_pages")
    search.split_includes(pages).write.parquet(f"{run}/page_includes.parquet")
    copies = batch.materialize(search.split_posts(pages), f"{run}/raw_posts.parquet")
    return copies.select("response_id", "id", "text", "author_id", "created_at", "last_modified")


def ingest_search_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Search responses to clean posts, authors taken from the responses' own users."""
    pages = _pages(spark, tables_dir)
    copies = search.split_posts(pages).drop("response_id")
    users = dimensions.extract_users(search.split_includes(pages))
    from skein.plans.clean import clean_posts as clean_stage

    stored = _stored(clean_stage(copies, users), "ingest_search_pages")
    return stored.select("id", "author_id", "username", "last_modified")


def validate_search_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return search.validate_pages(_pages(spark, tables_dir))


# Approximate reports


def approx_distinct_authors_per_hashtag(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sketches.approx_distinct_authors_per_hashtag(_clean(spark, tables_dir))


def hashtag_author_rollups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct authors of each hashtag over seven days, estimated from stored hourly roll-ups."""
    store = rollups.RollupStore(spark, f"{run_folder(spark, 'hashtag_author_rollups')}/rollups")
    store.load(_clean(spark, tables_dir).select("created_at", "author_id", "entities"))
    return rollups.authors_by_day(store.rollups())


def approx_top_hashtags(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sketches.approx_top_hashtags(_clean(spark, tables_dir))


def approx_like_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sketches.approx_like_quantiles(_clean(spark, tables_dir))


def approx_distinct_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sketches.approx_distinct_profile(_raw(spark, tables_dir))


# Stream jobs, run over the stored topic until it is drained and read back


def _records(spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    return read_topic_files(spark, table_path(tables_dir, "post_records"), max_files_per_trigger)


def _drain_reports(spark: SparkSession, tables_dir: str, job: str, reports: dict) -> tuple[str, dict]:
    run = run_folder(spark, job)
    out = f"{run}/tables"
    jobs.fan_out(_records(spark, tables_dir), reports, out, f"{run}/checkpoint").awaitTermination()
    return out, {name: jobs.read_report(spark, out, name, report) for name, report in reports.items()}


def _appended(spark: SparkSession, tables_dir: str, job: str, report) -> DataFrame:
    _, tables = _drain_reports(spark, tables_dir, job, {job: report})
    return tables[job].drop("batch_id")


def _stream_totals(spark: SparkSession, tables_dir: str, job: str, report, keys: list[str]) -> DataFrame:
    _, tables = _drain_reports(spark, tables_dir, job, {job: report})
    return jobs.totals(tables[job], keys)


def decode_post_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records that yield a post (bad records are counted in ``decode_quarantine``)."""
    posts = decode.decode_records(read_table(spark, tables_dir, "post_records"))
    return posts.select("partition", "offset", "key", "id", "author_id", "text", "created_at")


def decode_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records that yield no post, with partition, offset and reason."""
    return decode.quarantine(read_table(spark, tables_dir, "post_records"))


def stream_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The live job: geo points and four count reports appended per micro-batch.

    Returns one row per report table and batch with the rows it holds.
    """
    _, tables = _drain_reports(spark, tables_dir, "stream_reports", jobs.LIVE_REPORTS)
    sizes = [
        t.groupBy("batch_id").agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("report"), "batch_id", "rows")
        for name, t in tables.items()
    ]
    result = sizes[0]
    for s in sizes[1:]:
        result = result.unionByName(s)
    return result


def stream_geo_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _appended(spark, tables_dir, "stream_geo_points", jobs.geo_points)


def stream_geo_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _appended(spark, tables_dir, "stream_geo_text", jobs.geo_text)


def stream_annotation_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _stream_totals(spark, tables_dir, "stream_annotation_counts", counts.annotation_counts, ["type", "normalized_text"])


def stream_cashtag_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _stream_totals(spark, tables_dir, "stream_cashtag_counts", counts.cashtag_counts, ["tag"])


def stream_hashtag_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _stream_totals(spark, tables_dir, "stream_hashtag_counts", counts.hashtag_counts, ["tag"])


def stream_mention_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _stream_totals(spark, tables_dir, "stream_mention_counts", counts.mention_counts, ["username"])


def stream_quoted_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _appended(spark, tables_dir, "stream_quoted_posts", jobs.quoted_posts)


def stream_replied_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _appended(spark, tables_dir, "stream_replied_posts", jobs.replied_posts)


def stream_popular_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _appended(spark, tables_dir, "stream_popular_posts", jobs.popular_posts)


def stream_late_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _appended(spark, tables_dir, "stream_late_records", jobs.late_records)


def stream_enrich_authors(spark: SparkSession, tables_dir: str) -> DataFrame:
    users = _stored(dimensions.author_names(_includes(spark, tables_dir)), "author_names")
    return _appended(spark, tables_dir, "stream_enrich_authors", lambda posts: jobs.enrich_authors(posts, users))


def stream_rule_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    filter_rules = read_table(spark, tables_dir, "filter_rules")
    media = dimensions.unnest_fields(_includes(spark, tables_dir).select("media"), "media", ["media_key", "type"])
    media = _stored(media.distinct(), "media_types")
    return _appended(
        spark, tables_dir, "stream_rule_matches", lambda posts: jobs.rule_matches(posts, filter_rules, media)
    )


def stream_hashtag_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running totals kept in stream state; the table holds one row per tag."""
    run = run_folder(spark, "stream_hashtag_totals")
    jobs.hashtag_totals(_records(spark, tables_dir), f"{run}/totals", f"{run}/checkpoint").awaitTermination()
    return jobs.read_totals(spark, f"{run}/totals")


def stream_hashtag_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly hashtag counts by creation time, final once past a two-hour watermark."""
    run = run_folder(spark, "stream_hashtag_windows")
    jobs.hashtag_windows(_records(spark, tables_dir), f"{run}/windows", f"{run}/checkpoint").awaitTermination()
    return spark.read.parquet(f"{run}/windows")


def stream_dedup_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = run_folder(spark, "stream_dedup_posts")
    jobs.dedup_posts(_records(spark, tables_dir), f"{run}/firsts", f"{run}/checkpoint").awaitTermination()
    return jobs.read_first_deliveries(spark, f"{run}/firsts")


def stream_references(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replies, quotes and retweets of the whole topic with the author of the post they refer to.

    ``found`` tells whether that post was delivered too, within seven days before or after.
    """
    run = run_folder(spark, "stream_references")
    records = _records(spark, tables_dir)
    resolve.store_first_posts(records, run).awaitTermination()
    resolve.end_topic(spark, run)
    resolve.store_first_posts(records, run).awaitTermination()
    resolve.resolve_references(spark, run).awaitTermination()
    return resolve.read_references(spark, run)


def stream_to_lake(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = run_folder(spark, "stream_to_lake")
    jobs.to_lake(_records(spark, tables_dir), f"{run}/lake", f"{run}/checkpoint").awaitTermination()
    columns = "partition INT, offset BIGINT, id STRING, created_date DATE"
    return spark.read.schema(columns).parquet(f"{run}/lake")


def compact_stream_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The store of ``stream_to_lake`` after its small files were merged into 60 to 80 MB."""
    run = run_folder(spark, "compact_stream_store")
    jobs.to_lake(_records(spark, tables_dir, 1), f"{run}/lake", f"{run}/checkpoint").awaitTermination()
    store = compaction.StreamStore(spark, f"{run}/lake", jobs.lake_schema(spark))
    store.compact()
    return store.read().select("partition", "offset", "id", "created_date")


def catch_up_stream(spark: SparkSession, tables_dir: str, progress: str | None = None) -> DataFrame:
    """A scheduled run: drain the topic backlog into the hashtag table and stop.

    ``progress`` is the folder that keeps the table and the offsets between runs; a run
    on the folder of an earlier one continues where that stopped. By default it is new.
    """
    run = progress or run_folder(spark, "catch_up_stream")
    reports = {"hashtag_counts": counts.hashtag_counts}
    jobs.fan_out(_records(spark, tables_dir), reports, f"{run}/tables", f"{run}/checkpoint").awaitTermination()
    written = jobs.read_report(spark, f"{run}/tables", "hashtag_counts", counts.hashtag_counts)
    return jobs.totals(written, ["tag"])


def landing_to_reports(spark: SparkSession, tables_dir: str, progress: str | None = None) -> DataFrame:
    """The whole live run: landing files to the topic, and from there the five live reports.

    Each half keeps its own progress, so either can stop, fail and go on by itself.
    Returns the total count of every report and key.
    """
    run = progress or run_folder(spark, "landing_to_reports")
    landed = stream_files(spark, table_path(tables_dir, "landing_files"), schemas.LANDING_FILE)
    messages = jobs.to_messages(landing.landing_messages(landed))
    jobs.write_topic(messages, f"{run}/publishing", archive=f"{run}/topic").awaitTermination()
    records = jobs.read_archive(spark, f"{run}/topic")
    jobs.fan_out(records, jobs.LIVE_REPORTS, f"{run}/tables", f"{run}/reporting").awaitTermination()
    totals = {}
    for name, report in jobs.LIVE_REPORTS.items():
        written = jobs.read_report(spark, f"{run}/tables", name, report)
        if name == "geo_points":
            written = written.groupBy("author_id", "text").agg(F.count(F.lit(1)).alias("count"))
        totals[f"stream_{name}"] = jobs.totals(written, [c for c in written.columns if c not in ("count", "batch_id")])
    return search_run.keyed_counts(totals)


def republish_posts_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded posts as (key, value) messages, written to a topic archive and read back."""
    run = run_folder(spark, "republish_posts_topic")
    messages = jobs.to_messages(decode.decode_records(_records(spark, tables_dir)))
    jobs.write_topic(messages, f"{run}/checkpoint", archive=f"{run}/topic").awaitTermination()
    return spark.read.parquet(f"{run}/topic").select("key", "value")


def read_landing_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landing files streamed, parsed and stored, and their posts published to the topic.

    Blank and broken files are skipped.
    """
    run = run_folder(spark, "read_landing_files")
    files = stream_files(spark, table_path(tables_dir, "landing_files"), schemas.LANDING_FILE)
    query = (
        landing.landing_messages(files)
        .writeStream.format("parquet")
        .option("path", f"{run}/posts")
        .option("checkpointLocation", f"{run}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    posts = spark.read.parquet(f"{run}/posts")
    messages = jobs.to_messages(stream_files(spark, f"{run}/posts", posts.schema))
    jobs.write_topic(messages, f"{run}/topic-checkpoint", archive=f"{run}/topic").awaitTermination()
    return posts.select("path", "id", "author_id", "text", "created_at", "tags")


def landing_rule_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    posts = landing.landing_posts(read_table(spark, tables_dir, "landing_files"))
    return landing.rule_tag_counts(posts, read_table(spark, tables_dir, "filter_rules"))


# Scheduled runs and maintenance


def search_to_reports(spark: SparkSession, tables_dir: str, progress: str | None = None) -> DataFrame:
    """The whole batch run, from search responses through stored JSON to every report table.

    On the folder of an earlier run, ``progress``, complete stages are not repeated.
    Returns the rows of the nine count reports.
    """
    run = progress or run_folder(spark, "search_to_reports")
    target = FolderTarget(f"{run}/tables")
    clean, _ = search_run.run_search_reports(_pages(spark, tables_dir), run, target)
    return search_run.keyed_counts({name: report(clean) for name, report in search_run.COUNT_REPORTS.items()})


def all_posts_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean posts and the posts of the topic in one dated store, exposed as view ``all_posts``."""
    run = run_folder(spark, "all_posts_store")
    store = post_store.PostStore(spark, f"{run}/store")
    store.merge(post_store.from_clean_posts(clean_table(spark, tables_dir)), f"{run}/batch")
    decoded = decode.decode_records(_records(spark, tables_dir))
    jobs.merge_into(decoded, store, f"{run}/checkpoint").awaitTermination()
    return store.posts(view="all_posts").select("id", "origin", "observed_ms", "like_count")


def batch_post_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The scheduled run: replace all fifteen post report tables; rows per table."""
    run = run_folder(spark, "batch_post_reports")
    target = FolderTarget(f"{run}/reports")
    tables = batch.run_post_reports(clean_table(spark, tables_dir), target, f"{run}/clean_posts")
    return batch.table_sizes(spark, target, list(tables))


def user_video_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The scheduled run: replace the user metrics and video tables; rows per table."""
    run = run_folder(spark, "user_video_reports")
    target = FolderTarget(f"{run}/reports")
    tables = batch.run_user_video_reports(_users(spark, tables_dir), _media(spark, tables_dir), target)
    return batch.table_sizes(spark, target, tables)


def compact_clean_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean posts rewritten as JSON files of 60 to 80 MB, read back."""
    run = run_folder(spark, "compact_clean_posts")
    clean = clean_table(spark, tables_dir)
    staged = batch.materialize(clean, f"{run}/clean_posts")
    files.compact_json(staged, f"{run}/compacted")
    return spark.read.schema(staged.schema).json(f"{run}/compacted").select(*CLEAN_COLUMNS)


def publish_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean posts in a store partitioned by UTC creation date, exposed as view ``posts``."""
    run = run_folder(spark, "publish_posts")
    stored = files.publish_posts(clean_table(spark, tables_dir), f"{run}/posts", view="posts")
    return stored.select("id", "last_modified", "author_id", "created_at", "username", "name", "created_date")


def upsert_clean_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the clean table from older copies, merge newer ones twice (the replay is a no-op)."""
    run = run_folder(spark, "upsert_clean_posts")
    raw = _raw(spark, tables_dir)
    users = _stored(dimensions.author_names(_includes(spark, tables_dir)), "author_names")
    cut = maintenance.median_version(raw)
    if cut is None:
        return raw.limit(0).select("id", "last_modified", "author_id", "public_metrics")
    version = dedup.with_numeric_version(raw)
    older = version.where(F.col(dedup.VERSION) <= cut).drop(dedup.KEY, dedup.VERSION)
    newer = version.where(F.col(dedup.VERSION) > cut).drop(dedup.KEY, dedup.VERSION)
    path = f"{run}/clean_posts"
    maintenance.init_clean_table(older, users, path)
    for attempt in range(2):
        maintenance.merge_clean(spark, path, newer, users, "increment-1", f"{run}/staging-{attempt}")
    merged = maintenance.read_clean_table(spark, path)
    return merged.select("id", "last_modified", "author_id", "public_metrics")


def upsert_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users from the first half of the side-object files, then the second half merged in."""
    run = run_folder(spark, "upsert_users")
    includes = _includes(spark, tables_dir)
    boundary = maintenance.middle_key(includes.select("page_id"), "page_id", f"{run}/page_ids")
    in_first = F.col("page_id") <= F.lit(boundary) if boundary is not None else F.lit(False)
    first_half = includes.where(in_first)
    second_half = includes.where(~in_first)
    path = f"{run}/users"
    maintenance.merge_users(spark, path, first_half, 1, f"{run}/staging-1")
    maintenance.merge_users(spark, path, second_half, 2, f"{run}/staging-2")
    return maintenance.read_users(spark, path).select(
        "id", "username", F.col("public_metrics.followers_count").alias("followers_count"), F.col("batch").cast("int")
    )


# Classifiers

# Language codes the language identifier learns and predicts.
LANGUAGES = ["en", "es", "sr", "pt", "ja", "de", "fr", "tr", "it", "in", "ar"]


def _one_per_post(spark: SparkSession, tables_dir: str, columns: list[str]) -> DataFrame:
    clean = _clean(spark, tables_dir)
    posts = clean.groupBy("id").agg(F.min(F.struct(*[F.col(c) for c in columns])).alias("_p")).select("id", "_p.*")
    return _stored(posts, "labelled_posts")


def language_identifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every clean post predicted from its text."""
    posts = _one_per_post(spark, tables_dir, ["text", "lang"])
    return classifiers.language_identifier(posts, LANGUAGES)


def sensitive_post_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Possibly-sensitive flag predicted from text, hashtags and attachments."""
    posts = _one_per_post(spark, tables_dir, ["text", "possibly_sensitive", "entities", "attachments"])
    return classifiers.sensitive_classifier(posts)


def topic_domain_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A context-annotation domain predicted for every clean post that has none."""
    posts = _one_per_post(spark, tables_dir, ["text", "context_annotations"])
    return classifiers.topic_domain_classifier(posts)
