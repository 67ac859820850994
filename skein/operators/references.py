"""What each post points at, and whether the target is known."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def expand_references(
    posts: DataFrame,
    user_ids: DataFrame,
    media_keys: DataFrame,
    place_ids: DataFrame,
    post_ids: DataFrame,
) -> DataFrame:
    """Distinct (id, relation, target_id, found) for every object a post points at.

    Relations: ``author``, ``mention``, ``reply_user`` (users), ``media``,
    ``place``, and each reference type (posts). The single-column id frames name
    the known targets of each kind. All references are resolved with one left
    join on (kind, target), against the distinct union of known targets.
    """

    def pointer(relation, target, kind: str):
        return F.struct(relation.alias("relation"), target.alias("target_id"), F.lit(kind).alias("kind"))

    def each(array_col: str, make):
        return F.transform(F.coalesce(F.col(array_col), F.array()), make)

    # Every pointer of a post in one array, exploded once: one pass over posts.
    all_pointers = F.concat(
        F.array(pointer(F.lit("author"), F.col("author_id"), "user")),
        each("entities.mentions", lambda m: pointer(F.lit("mention"), m["id"], "user")),
        F.array(pointer(F.lit("reply_user"), F.col("in_reply_to_user_id"), "user")),
        each("attachments.media_keys", lambda k: pointer(F.lit("media"), k, "media")),
        F.array(pointer(F.lit("place"), F.col("geo.place_id"), "place")),
        each("referenced_tweets", lambda r: pointer(r["type"], r["id"], "post")),
    )
    pointers = (
        posts.select("id", F.explode(all_pointers).alias("p"))
        .select("id", "p.relation", "p.target_id", "p.kind")
        .where(F.col("target_id").isNotNull())
        .distinct()
    )

    def known(kind: str, ids: DataFrame) -> DataFrame:
        only = ids.select(F.col(ids.columns[0]).alias("target_id"))
        return only.where(F.col("target_id").isNotNull()).select(F.lit(kind).alias("kind"), "target_id")

    targets = (
        known("user", user_ids)
        .unionByName(known("media", media_keys))
        .unionByName(known("place", place_ids))
        .unionByName(known("post", post_ids))
        .distinct()
        .withColumn("found", F.lit(True))
    )
    return pointers.join(targets, ["kind", "target_id"], "left").select(
        "id", "relation", "target_id", F.coalesce("found", F.lit(False)).alias("found")
    )
