"""User, media and place dimensions built from the side objects of each page.

Every response page carries the users, media and places its posts refer to, so
the same object is stored many times, with counters that drift between copies.
Users and places are reduced to one row per id by a ``min`` over a struct of the
whole copy: one aggregate with map-side combining, deterministic, and every
column comes from the same copy. Media keep every distinct version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skein import schemas

# User attributes kept in the dimension: all but the withholding details.
# The copy kept is the least by these attributes in this order; username and
# name lead, so the author names of the kept copy are simply the least
# (username, name) pair, which the author join computes from two leaves only.
USER_ATTRIBUTES = ["username", "name"] + [
    c for c in schemas.USER_COLUMNS if c not in ("id", "withheld", "username", "name")
]
USER_DIMENSION_COLUMNS = ["id", *USER_ATTRIBUTES]


def unnest(df: DataFrame, array_column: str) -> DataFrame:
    """One row per struct element of an array column; null or empty arrays give none.

    ``explode`` followed by field access (rather than ``inline``) lets the
    optimizer prune the nested fields a report never reads out of the scan.
    A null element gives a row of nulls, as ``inline`` does.
    """
    fields = df.schema[array_column].dataType.elementType.fieldNames()
    exploded = df.select(F.explode(F.col(array_column)).alias("_e"))
    return exploded.select(*[F.col("_e")[f].alias(f) for f in fields])


def unnest_fields(df: DataFrame, array_column: str, fields: list[str]) -> DataFrame:
    """Like ``unnest`` but reading only ``fields`` of each element from storage."""
    zipped = F.arrays_zip(*[F.col(f"{array_column}.{f}").alias(f) for f in fields])
    exploded = df.select(F.explode(zipped).alias("_e"))
    return exploded.select(*[F.col("_e")[f].alias(f) for f in fields])


def one_copy_per_id(objects: DataFrame, attributes: list[str], key: str = "id") -> DataFrame:
    """One row per non-null key, all attributes taken from a single copy."""
    return (
        objects.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.min(F.struct(*[F.col(c) for c in attributes])).alias("_copy"))
        .select(key, *[F.col(f"_copy.{c}").alias(c) for c in attributes])
    )


def extract_users(includes: DataFrame, users_column: str = "users") -> DataFrame:
    """The user dimension: one row per user id, every attribute from one copy."""
    users = unnest(includes.select(users_column), users_column)
    return one_copy_per_id(users, USER_ATTRIBUTES)


def extract_media(includes: DataFrame, media_column: str = "media") -> DataFrame:
    """Every distinct media object; equal only when all ten fields are equal."""
    return unnest(includes.select(media_column), media_column).distinct()


def extract_places(includes: DataFrame, places_column: str = "places") -> DataFrame:
    """One row per place id with one copy's names and the number of copies."""
    places = unnest(includes.select(places_column), places_column).where(F.col("id").isNotNull())
    attributes = ["full_name", "name", "country", "country_code", "place_type"]
    return (
        places.groupBy("id")
        .agg(
            F.min(F.struct(*[F.col(c) for c in attributes])).alias("_copy"),
            F.count(F.lit(1)).alias("copies"),
        )
        .select("id", *[F.col(f"_copy.{c}").alias(c) for c in attributes], "copies")
    )


def author_names(includes: DataFrame, users_column: str = "users") -> DataFrame:
    """(id, username, name) of each user as in ``extract_users``, from three leaves."""
    users = unnest_fields(includes.select(users_column), users_column, ["id", "username", "name"])
    return one_copy_per_id(users, ["username", "name"])


def attach_author(posts: DataFrame, users: DataFrame) -> DataFrame:
    """Add the author's ``username`` and ``name``; posts without a known author are dropped.

    An inner equi-join on the exact author id string. The user dimension grows
    with the data, so no broadcast is forced: AQE turns the join into a
    broadcast only when the shuffled user side is measured small, and splits the
    partition of a very active author when it is skewed.
    """
    authors = users.select(
        F.col("id").alias("_author_id"), F.col("username"), F.col("name")
    )
    joined = posts.join(authors, posts["author_id"] == authors["_author_id"], "inner")
    return joined.select(*[posts[c] for c in posts.columns], authors["username"], authors["name"])
