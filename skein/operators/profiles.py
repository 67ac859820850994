"""Data-quality profiles of the raw inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skein.functions import cast_long
from skein.operators.dedup import KEY, VERSION, with_numeric_version


def _distinct_with_null(c: str):
    # A struct around the value makes null count as one more distinct value.
    return F.count_distinct(F.struct(F.col(c)))


def duplicate_profile(raw: DataFrame) -> DataFrame:
    """Row count, distinct ids and distinct texts (null counts as one value)."""
    return raw.agg(
        F.count(F.lit(1)).alias("rows"),
        _distinct_with_null("id").alias("distinct_ids"),
        _distinct_with_null("text").alias("distinct_texts"),
    )


def validate_raw_posts(raw: DataFrame, users: DataFrame) -> DataFrame:
    """Raw rows that cleaning cannot use, with the first failing reason.

    Reasons in priority order: ``bad_id``, ``bad_version``, ``no_author``,
    ``unknown_author``. The user-id lookup is a left join against the distinct
    user ids, so raw rows are never multiplied.
    """
    user_ids = users.select(F.col("id").alias("_uid")).where(F.col("_uid").isNotNull()).distinct()
    checked = raw.select("id", "last_modified", "author_id").join(
        user_ids, F.col("author_id") == F.col("_uid"), "left"
    )
    reason = (
        F.when(cast_long("id").isNull(), F.lit("bad_id"))
        .when(cast_long("last_modified").isNull(), F.lit("bad_version"))
        .when(F.col("author_id").isNull(), F.lit("no_author"))
        .when(F.col("_uid").isNull(), F.lit("unknown_author"))
    )
    return (
        checked.withColumn("reason", reason)
        .where(F.col("reason").isNotNull())
        .select("id", "last_modified", "author_id", "reason")
    )


def post_metric_growth(raw: DataFrame) -> DataFrame:
    """Per post, like count at its earliest and newest readable version.

    One aggregate: ``min``/``max`` of a (version, likes) struct gives the first
    and last version together with the greatest like count at that version.
    """
    rows = with_numeric_version(raw.select("id", "last_modified", "public_metrics.like_count"))
    likes = F.col("like_count")
    # Smallest version first; within it non-null likes before null, greatest first.
    first = F.min(F.struct(F.col(VERSION), likes.isNull().alias("missing"), F.negative(likes).alias("neg")))
    # Greatest version first; within it the greatest likes (null sorts lowest).
    last = F.max(F.struct(F.col(VERSION), likes.alias("likes")))
    agg = rows.groupBy(KEY).agg(
        F.count(F.lit(1)).alias("copies"),
        F.min(VERSION).alias("first_version"),
        F.max(VERSION).alias("last_version"),
        first.alias("_first"),
        last.alias("_last"),
    )
    first_likes = F.negative(F.col("_first.neg"))
    return agg.select(
        F.col(KEY).cast("string").alias("id"),
        "copies",
        "first_version",
        "last_version",
        first_likes.alias("first_likes"),
        F.col("_last.likes").alias("last_likes"),
        (F.col("_last.likes") - first_likes).alias("like_gain"),
    )
