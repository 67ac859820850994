"""Occurrence counts over posts: topics, entities, tags, mentions, clients, languages.

Counts are of occurrences, not posts: an element twice in one post counts
twice and a repeated row counts again. Keys compare as exact strings and a null
key is its own group. Each report explodes one leaf array, so Parquet reads only
that leaf, and aggregates with a partial (map-side) then final hash aggregate,
which absorbs a dominant key such as one hugely popular hashtag before the
shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skein.functions import array_item


def _count_by(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("count"))


def domain_counts(posts: DataFrame) -> DataFrame:
    """Context-annotation domains per (description, name); the domain id is ignored."""
    domains = posts.select(F.explode("context_annotations.domain").alias("d"))
    return _count_by(domains.select("d.description", "d.name"), "description", "name")


def entity_counts(posts: DataFrame) -> DataFrame:
    """Context-annotation entities per name; entities sharing a name merge."""
    return _count_by(posts.select(F.explode("context_annotations.entity.name").alias("name")), "name")


def annotation_counts(posts: DataFrame) -> DataFrame:
    """Named-entity annotations per (type, normalized_text); probability ignored."""
    annotations = posts.select(F.explode("entities.annotations").alias("a"))
    return _count_by(annotations.select("a.type", "a.normalized_text"), "type", "normalized_text")


def cashtag_counts(posts: DataFrame) -> DataFrame:
    """Occurrences per cashtag."""
    return _count_by(posts.select(F.explode("entities.cashtags.tag").alias("tag")), "tag")


def hashtag_counts(posts: DataFrame) -> DataFrame:
    """Occurrences per hashtag, exact string (case and composition matter)."""
    return _count_by(posts.select(F.explode("entities.hashtags.tag").alias("tag")), "tag")


def mention_counts(posts: DataFrame) -> DataFrame:
    """Occurrences per mentioned username (the mentioned user, not the author)."""
    return _count_by(posts.select(F.explode("entities.mentions.username").alias("username")), "username")


def reference_type_counts(posts: DataFrame) -> DataFrame:
    """Posts per whole ordered array of reference types; the empty array is a key."""
    refs = posts.where(F.col("referenced_tweets").isNotNull())
    return _count_by(refs.select(F.col("referenced_tweets.type").alias("type")), "type")


def source_counts(posts: DataFrame) -> DataFrame:
    """Posts per non-null client source."""
    return _count_by(posts.where(F.col("source").isNotNull()).select("source"), "source")


def language_counts(posts: DataFrame) -> DataFrame:
    """Posts per non-null language code."""
    return _count_by(posts.where(F.col("lang").isNotNull()).select("lang"), "lang")


def point_columns(posts: DataFrame) -> list:
    """Longitude and latitude of ``geo.coordinates.coordinates``, null when missing."""
    coords = F.col("geo.coordinates.coordinates")
    return [array_item(coords, 0).alias("longitude"), array_item(coords, 1).alias("latitude")]


def located(posts: DataFrame) -> DataFrame:
    """Posts whose coordinate array is present (place-only posts are left out)."""
    return posts.where(F.col("geo.coordinates.coordinates").isNotNull())


def geo_points(posts: DataFrame) -> DataFrame:
    """Distinct (username, text, longitude, latitude) of located posts."""
    return located(posts).select("username", "text", *point_columns(posts)).distinct()


def geo_points_by_id(posts: DataFrame) -> DataFrame:
    """Distinct (id, text, longitude, latitude) of located posts, no author needed."""
    return located(posts).select("id", "text", *point_columns(posts)).distinct()


def ordered_counts(counts: DataFrame, key: str) -> DataFrame:
    """Most frequent first, ties by key ascending."""
    return counts.orderBy(F.desc("count"), F.asc_nulls_first(key))
