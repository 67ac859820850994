"""Engagement listings and rankings of posts, and the user and video reports.

Rankings are written whole (no top-k), so they end in one global sort: Spark
samples the sort key, range-partitions and sorts each range in parallel. Ties
are broken by username then text so that output order is repeatable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_COUNTERS = {
    "likes_count": "like_count",
    "quotes_count": "quote_count",
    "replies_count": "reply_count",
    "retweets_count": "retweet_count",
}


def with_metrics(posts: DataFrame) -> DataFrame:
    """Posts whose ``public_metrics`` struct is present."""
    return posts.where(F.col("public_metrics").isNotNull())


def engagement_metrics(posts: DataFrame) -> DataFrame:
    """Author, text and the four counters of each post with metrics; no order."""
    return with_metrics(posts).select(
        "username",
        "text",
        *[F.col(f"public_metrics.{src}").alias(out) for out, src in _COUNTERS.items()],
    )


def _ranked(posts: DataFrame, out: str, positive_only: bool, distinct: bool = False) -> DataFrame:
    rows = with_metrics(posts).select(
        "username", "text", F.col(f"public_metrics.{_COUNTERS[out]}").alias(out)
    )
    if positive_only:
        rows = rows.where(F.col(out) > 0)
    if distinct:
        rows = rows.distinct()
    return rows.orderBy(F.desc_nulls_last(out), F.asc_nulls_first("username"), F.asc_nulls_first("text"))


def posts_by_likes(posts: DataFrame) -> DataFrame:
    """All posts with metrics by likes, descending; zeros kept, nulls last."""
    return _ranked(posts, "likes_count", positive_only=False)


def posts_by_quotes(posts: DataFrame) -> DataFrame:
    """Posts quoted at least once, by quotes descending."""
    return _ranked(posts, "quotes_count", positive_only=True)


def posts_by_replies(posts: DataFrame) -> DataFrame:
    """Posts replied to at least once, by replies descending."""
    return _ranked(posts, "replies_count", positive_only=True)


def posts_by_retweets(posts: DataFrame) -> DataFrame:
    """Distinct (username, text, retweets) retweeted at least once, descending."""
    return _ranked(posts, "retweets_count", positive_only=True, distinct=True)


def user_metrics(users: DataFrame) -> DataFrame:
    """Names, avatar and follower, following and post counts of every user."""
    return users.select(
        "username",
        "name",
        "profile_image_url",
        F.col("public_metrics.followers_count").alias("followers_count"),
        F.col("public_metrics.following_count").alias("following_count"),
        F.col("public_metrics.tweet_count").alias("tweet_count"),
    )


def video_views(media: DataFrame) -> DataFrame:
    """Non-photo media with view metrics: preview, views and the variant URL array."""
    return media.where(
        F.col("type").isNotNull() & (F.col("type") != "photo") & F.col("public_metrics").isNotNull()
    ).select(
        "preview_image_url",
        F.col("public_metrics.view_count").alias("view_count"),
        F.col("variants.url").alias("url"),
    )


def video_url_sample(videos: DataFrame, n: int = 100) -> DataFrame:
    """The variant URL lists of the first ``n`` video rows by URL list (a top-k sort)."""
    return videos.select("url").orderBy(F.asc_nulls_first("url")).limit(n)
