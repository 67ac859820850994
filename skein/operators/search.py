"""Whole search responses: splitting, stamping and consistency checks.

A search response holds up to a page of posts (``data``), the side objects they
refer to (``includes``) and paging metadata (``meta``). Splitting turns a
response into stored post copies, stamped with the response's fetch time as the
copy version, and one side-object row, exactly what the collector stores.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skein import schemas
from skein.functions import cast_long

POST_COLUMNS = [name for name, _ in schemas.POST_FIELDS]


def stamp_version(ts: Column) -> Column:
    """A timestamp as epoch milliseconds written as decimal text: the copy version."""
    return F.unix_millis(ts).cast("string")


def split_posts(pages: DataFrame) -> DataFrame:
    """One stored copy per post of every response, with ``response_id`` and ``last_modified``."""
    posts = pages.select(
        "response_id", stamp_version(F.col("fetched_at")).alias("last_modified"), F.inline("data")
    )
    return posts.select("response_id", *POST_COLUMNS, "last_modified")


def split_includes(pages: DataFrame) -> DataFrame:
    """One side-object row per response, keyed by the response id."""
    return pages.select(
        F.col("response_id").alias("page_id"),
        F.col("includes.media").alias("media"),
        F.col("includes.places").alias("places"),
        F.col("includes.tweets").alias("tweets"),
        F.col("includes.users").alias("users"),
    )


def validate_pages(pages: DataFrame) -> DataFrame:
    """One row per (response, problem) where the metadata disagrees with the posts.

    Problems: ``count`` (result count differs from the number of posts),
    ``newest`` / ``oldest`` (first / last post id differs from the metadata),
    ``order`` (ids, read as integers, do not strictly decrease).
    """
    data = F.col("data")
    length = F.coalesce(F.size(data), F.lit(0))
    first_id = F.get(data, 0)["id"]
    last_id = F.get(data, length - 1)["id"]

    def id_at(i: Column) -> Column:
        return cast_long(F.get(data, i)["id"])

    decreasing = F.when(length <= 1, F.lit(True)).otherwise(
        F.forall(F.sequence(F.lit(1), length - 1), lambda i: F.coalesce(id_at(i) < id_at(i - 1), F.lit(False)))
    )
    problems = F.array_compact(
        F.array(
            F.when(~F.col("meta.result_count").eqNullSafe(length), F.lit("count")),
            F.when(~F.col("meta.newest_id").eqNullSafe(first_id), F.lit("newest")),
            F.when(~F.col("meta.oldest_id").eqNullSafe(last_id), F.lit("oldest")),
            F.when(~decreasing, F.lit("order")),
        )
    )
    return pages.select("response_id", F.explode(problems).alias("problem"))
