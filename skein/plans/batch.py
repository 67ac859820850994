"""Scheduled batch runs: the post reports and the user and video reports.

Clean posts feed fifteen reports. They are computed once and written to a
table in the run's checkpoint folder; every report then reads that table, so
the raw copies are deduplicated and joined once per run rather than once per
report, and a lost executor costs a re-read of the table, not a re-clean.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.operators import counts, rankings
from skein.sinks.tables import FolderTarget, JdbcTarget, replace_table

Report = Callable[[DataFrame], DataFrame]

POST_REPORTS: dict[str, Report] = {
    "domain_counts": counts.domain_counts,
    "entity_counts": counts.entity_counts,
    "annotation_counts": counts.annotation_counts,
    "cashtag_counts": counts.cashtag_counts,
    "hashtag_counts": counts.hashtag_counts,
    "mention_counts": counts.mention_counts,
    "geo_points": counts.geo_points,
    "posts_by_likes": rankings.posts_by_likes,
    "posts_by_quotes": rankings.posts_by_quotes,
    "posts_by_replies": rankings.posts_by_replies,
    "posts_by_retweets": rankings.posts_by_retweets,
    "engagement_metrics": rankings.engagement_metrics,
    "reference_type_counts": counts.reference_type_counts,
    "source_counts": counts.source_counts,
    "language_counts": counts.language_counts,
}


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and read it back (cuts the lineage)."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def run_post_reports(clean: DataFrame, target: JdbcTarget | FolderTarget, stage_path: str) -> dict[str, str]:
    """Replace every post report table from the clean posts; returns table names written."""
    replace_post_reports(materialize(clean, stage_path), target)
    return {table: table for table in POST_REPORTS}


def replace_post_reports(stored: DataFrame, target: JdbcTarget | FolderTarget) -> None:
    """Replace every post report table from stored clean posts."""
    for table, report in POST_REPORTS.items():
        replace_table(report(stored), target, table)


def run_user_video_reports(users: DataFrame, media: DataFrame, target: JdbcTarget | FolderTarget) -> list[str]:
    """Replace the user metrics and video tables from the dimensions."""
    replace_table(rankings.user_metrics(users), target, "user_metrics")
    replace_table(rankings.video_views(media), target, "video_views")
    return ["user_metrics", "video_views"]


def table_sizes(spark: SparkSession, target: FolderTarget, tables: list[str]) -> DataFrame:
    """Rows per written table, read back from the folders."""
    parts = [
        spark.read.parquet(target.path(t)).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(t).alias("table"), "rows")
        for t in tables
    ]
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result
