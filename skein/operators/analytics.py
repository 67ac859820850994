"""Analytical reports over clean posts and the side-object dimensions.

Reports that count posts (not occurrences) work on distinct post ids, since
clean posts keep tied copies. Grouped distinct counts are planned by Spark as a
two-level aggregate (first on key and id, then on key), which spreads a hot key
over the first level.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skein.functions import cast_long, day_of, hour_of, parse_instant, url_host

_TAG = "entities.hashtags.tag"


def url_host_counts(posts: DataFrame) -> DataFrame:
    """Links and distinct posts per lower-cased destination host of expanded URLs."""
    links = posts.select("id", F.explode("entities.urls.expanded_url").alias("url"))
    hosts = links.select("id", url_host("url").alias("host")).where(F.col("host").isNotNull())
    return hosts.groupBy("host").agg(
        F.count(F.lit(1)).alias("links"), F.count_distinct("id").alias("posts")
    )


def place_post_counts(posts: DataFrame, places: DataFrame) -> DataFrame:
    """Distinct posts per tagged place id, with the place's name and country.

    Posts are counted per place first and only the (much smaller) result is
    joined to the place dimension.
    """
    per_place = (
        posts.where(F.col("geo.place_id").isNotNull())
        .groupBy(F.col("geo.place_id").alias("place_id"))
        .agg(F.count_distinct("id").alias("posts"))
    )
    names = places.select(F.col("id").alias("place_id"), "full_name", "country_code")
    return per_place.join(names, "place_id", "left").select("place_id", "full_name", "country_code", "posts")


def media_engagement_by_type(media_objects: DataFrame) -> DataFrame:
    """Per media type: keys, keys with views, and total and greatest views.

    Each media key counts once with its greatest non-null view count.
    """
    per_key = (
        media_objects.where(F.col("media_key").isNotNull())
        .groupBy("type", "media_key")
        .agg(F.max("public_metrics.view_count").alias("views"))
    )
    return per_key.groupBy("type").agg(
        F.count(F.lit(1)).alias("media"),
        F.count("views").alias("with_views"),
        F.sum("views").alias("total_views"),
        F.max("views").alias("max_views"),
    )


def hourly_post_volume(posts: DataFrame) -> DataFrame:
    """Distinct posts per UTC hour of creation and language."""
    return (
        posts.select("id", "lang", hour_of(parse_instant("created_at")).alias("hour"))
        .groupBy("hour", "lang")
        .agg(F.count_distinct("id").alias("posts"))
        .select("hour", "lang", "posts")
    )


def hashtag_first_seen(posts: DataFrame) -> DataFrame:
    """Per hashtag: first creation instant, smallest post id at it, distinct posts."""
    tagged = posts.select(
        "id", parse_instant("created_at").alias("ts"), F.explode(_TAG).alias("tag")
    )
    first = F.min(
        F.when(F.col("ts").isNotNull(), F.struct(F.col("ts"), cast_long("id").alias("n"), F.col("id")))
    )
    return tagged.groupBy("tag").agg(first.alias("_first"), F.count_distinct("id").alias("posts")).select(
        "tag", F.col("_first.ts").alias("first_at"), F.col("_first.id").alias("first_id"), "posts"
    )


def one_per_post_by_likes(posts: DataFrame, columns: list[str]) -> DataFrame:
    """One row per post id: the tied copy with the greatest like count.

    ``max`` over a struct led by the like count is an aggregate with map-side
    combining, so many copies of one id never meet in a single sort.
    """
    pick = F.max(F.struct(F.col("public_metrics.like_count").alias("like_count"), *[F.col(c) for c in columns]))
    return posts.groupBy("id").agg(pick.alias("_p")).select("id", "_p.*")


def top_liked_posts_per_day(posts: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` most liked posts of each UTC creation day (ties by numeric id).

    The rank filter plans as a window group limit, which keeps only the top
    ``n`` per day inside each task before the shuffle.
    """
    per_post = one_per_post_by_likes(posts, ["created_at"]).where(F.col("like_count").isNotNull())
    dated = per_post.select("id", "like_count", day_of(parse_instant("created_at")).alias("day"))
    order = Window.partitionBy("day").orderBy(F.desc("like_count"), cast_long("id"), F.col("id"))
    return (
        dated.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= n)
        .select("day", "rank", "id", "like_count")
    )


def withheld_country_counts(posts: DataFrame) -> DataFrame:
    """Distinct withheld posts per country code."""
    codes = posts.select("id", F.explode(F.array_distinct("withheld.country_codes")).alias("country_code"))
    return codes.groupBy("country_code").agg(F.count_distinct("id").alias("posts"))


def hashtag_daily_trend(posts: DataFrame) -> DataFrame:
    """Hashtag occurrences per UTC day of creation."""
    tagged = posts.select(day_of(parse_instant("created_at")).alias("day"), F.explode(_TAG).alias("tag"))
    return tagged.groupBy("day", "tag").agg(F.count(F.lit(1)).alias("count"))


def hashtag_cooccurrence(posts: DataFrame) -> DataFrame:
    """Distinct posts per unordered pair of different lower-cased hashtags.

    A post's tags are the union over its clean rows. Pairs are formed inside
    one post's own tag set, which is bounded by the length of a post, so no
    join or group ever pairs rows across posts.
    """
    tags = (
        posts.select("id", F.explode(_TAG).alias("tag"))
        .where(F.col("tag").isNotNull())
        .groupBy("id")
        .agg(F.array_sort(F.collect_set(F.lower("tag"))).alias("tags"))
    )
    pairs = F.flatten(
        F.transform(
            "tags",
            lambda a, i: F.transform(F.slice("tags", i + 2, F.size("tags")), lambda b: F.struct(a.alias("tag_a"), b.alias("tag_b"))),
        )
    )
    return (
        tags.where(F.size("tags") > 1)
        .select("id", F.explode(pairs).alias("p"))
        .groupBy("p.tag_a", "p.tag_b")
        .agg(F.count(F.lit(1)).alias("posts"))
    )


def top_hashtags_per_language(posts: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` most used hashtags within each language (ties by tag)."""
    per_lang = (
        posts.where(F.col("lang").isNotNull())
        .select("lang", F.explode(_TAG).alias("tag"))
        .groupBy("lang", "tag")
        .agg(F.count(F.lit(1)).alias("count"))
    )
    order = Window.partitionBy("lang").orderBy(F.desc("count"), F.asc_nulls_first("tag"))
    return (
        per_lang.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= n)
        .select("lang", "rank", "tag", "count")
    )


def author_engagement(posts: DataFrame) -> DataFrame:
    """Per author: distinct posts, summed counters and the share that are retweets."""
    is_retweet = F.exists("referenced_tweets", lambda r: r["type"] == "retweeted")
    per_post = (
        posts.select(
            "id",
            "author_id",
            "public_metrics",
            F.coalesce(is_retweet, F.lit(False)).alias("is_retweet"),
        )
        .groupBy("id")
        .agg(
            # Greatest likes first; remaining ties broken by the other counters,
            # author and retweet flag, so the chosen copy is repeatable.
            F.max(
                F.struct(
                    *[
                        F.coalesce(F.col(f"public_metrics.{c}"), F.lit(-1)).alias(f"_{c}")
                        for c in ("like_count", "quote_count", "reply_count", "retweet_count")
                    ],
                    F.col("author_id"),
                    F.col("is_retweet"),
                    F.col("public_metrics.like_count").alias("likes"),
                    F.col("public_metrics.quote_count").alias("quotes"),
                    F.col("public_metrics.reply_count").alias("replies"),
                    F.col("public_metrics.retweet_count").alias("retweets"),
                )
            ).alias("_p")
        )
        .select("id", "_p.author_id", "_p.is_retweet", "_p.likes", "_p.quotes", "_p.replies", "_p.retweets")
    )
    return per_post.groupBy("author_id").agg(
        F.count(F.lit(1)).alias("posts"),
        *[F.sum(F.coalesce(c, F.lit(0))).alias(c) for c in ("likes", "quotes", "replies", "retweets")],
        F.avg(F.col("is_retweet").cast("double")).alias("retweet_share"),
    )


def retweet_cascades(posts: DataFrame) -> DataFrame:
    """Per referenced post: distinct posts retweeting, quoting and replying to it.

    ``known`` tells whether the referenced post is itself a clean post; it is a
    left join of the per-reference result against the distinct clean ids.
    """
    refs = (
        posts.select("id", F.explode("referenced_tweets").alias("r"))
        .select(F.col("r.id").alias("ref_id"), F.col("r.type").alias("type"), "id")
        .where(F.col("ref_id").isNotNull())
        .distinct()
    )
    counted = refs.groupBy("ref_id").agg(
        *[
            F.sum((F.col("type") == t).cast("long")).alias(out)
            for out, t in (("retweets", "retweeted"), ("quotes", "quoted"), ("replies", "replied_to"))
        ]
    )
    clean_ids = posts.select(F.col("id").alias("_known_id")).distinct()
    return (
        counted.join(clean_ids, F.col("ref_id") == F.col("_known_id"), "left")
        .select(
            F.col("ref_id").alias("id"),
            *[F.coalesce(c, F.lit(0)).alias(c) for c in ("retweets", "quotes", "replies")],
            F.col("_known_id").isNotNull().alias("known"),
        )
    )


def user_follower_growth(user_objects: DataFrame) -> DataFrame:
    """Per user id: copies seen and the range of follower counts across them."""
    followers = F.col("public_metrics.followers_count")
    return (
        user_objects.where(F.col("id").isNotNull())
        .groupBy("id")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min(followers).alias("min_followers"),
            F.max(followers).alias("max_followers"),
        )
        .withColumn("growth", F.col("max_followers") - F.col("min_followers"))
    )


def conversation_sizes(posts: DataFrame) -> DataFrame:
    """Per conversation: distinct posts and authors, first and last creation instant."""
    ts = parse_instant("created_at")
    return (
        posts.where(F.col("conversation_id").isNotNull())
        .select("conversation_id", "id", "author_id", ts.alias("ts"))
        .groupBy("conversation_id")
        .agg(
            F.count_distinct("id").alias("posts"),
            F.count_distinct("author_id").alias("authors"),
            F.min("ts").alias("first_at"),
            F.max("ts").alias("last_at"),
        )
    )


def mention_graph(posts: DataFrame) -> DataFrame:
    """Directed author -> mentioned-user edges with occurrence counts (no self-edges)."""
    mentions = posts.select("author_id", F.explode("entities.mentions.id").alias("mentioned_id"))
    return (
        mentions.where(F.col("mentioned_id").isNotNull() & (F.col("mentioned_id") != F.col("author_id")))
        .groupBy("author_id", "mentioned_id")
        .agg(F.count(F.lit(1)).alias("edges"))
    )
