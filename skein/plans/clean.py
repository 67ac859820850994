"""The cleaning stage: raw copies and page side objects to clean posts.

Clean posts are the newest stored copies of each post (ties kept) with the
author's ``username`` and ``name`` attached; posts whose author is unknown are
dropped. Every post report reads them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skein.operators.dedup import KEY, VERSION, latest_version, newest_versions, with_numeric_version
from skein.operators.dimensions import attach_author, author_names

CLEAN_COLUMNS = ["id", "last_modified", "author_id", "created_at", "lang", "text", "username", "name"]

# Whether a post's author is among the known users.
HAS_AUTHOR = "has_author"


def newest_by_author(numbered: DataFrame) -> DataFrame:
    """The greatest version of each key with each of its author ids: one, but for odd copies."""
    return numbered.groupBy(KEY, "author_id").agg(F.max(VERSION).alias(VERSION))


def newest_with_author(numbered: DataFrame, newest: DataFrame, users: DataFrame) -> DataFrame:
    """Copies at the ``newest`` version of their key with ``username``, ``name`` and ``has_author``.

    Whole posts are shuffled once, however many users there are: versions and author ids
    alone meet the users first, then the posts meet what came of that. If ``newest`` comes
    from ``newest_by_author`` too, Spark reads and shuffles those only once.
    """
    authors = users.select(F.col("id").alias("_known_id"), "username", "name")
    named = (
        newest_by_author(numbered)
        .join(newest, [KEY, VERSION], "left_semi")
        .join(authors, F.col("author_id") == F.col("_known_id"), "left")
        .select(
            F.col(KEY).alias("_key"),
            F.col(VERSION).alias("_version"),
            F.col("author_id").alias("_author"),
            "username",
            "name",
            F.col("_known_id").isNotNull().alias(HAS_AUTHOR),
        )
    )
    same = (F.col(KEY) == F.col("_key")) & (F.col(VERSION) == F.col("_version"))
    return numbered.join(named, same & F.col("author_id").eqNullSafe(F.col("_author"))).drop(
        KEY, VERSION, "_key", "_version", "_author"
    )


def clean_whole_posts(raw: DataFrame, users: DataFrame) -> DataFrame:
    """The rows of ``clean_posts``, for jobs that keep all columns.

    Jobs that need few columns are faster with ``clean_posts``.
    """
    numbered = with_numeric_version(raw)
    posts = newest_with_author(numbered, newest_versions(numbered), users)
    return posts.where(HAS_AUTHOR).drop(HAS_AUTHOR)


def clean_posts(raw: DataFrame, users: DataFrame) -> DataFrame:
    """Newest copies of each post with their author attached; all raw columns kept."""
    return attach_author(latest_version(raw), users)


def clean_from_tables(raw: DataFrame, includes: DataFrame) -> DataFrame:
    """Clean posts with author names taken from the same side objects."""
    return clean_posts(raw, author_names(includes))
