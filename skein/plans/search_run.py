"""The whole batch run: search responses through stored JSON tables to the report tables.

Every stage starts from the JSON that those before it stored, read with declared schemas,
so a field that is null in all rows stays. A run that stops can be started again on the same
folder: stages whose table is complete are not repeated.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from skein.operators import counts, dimensions, search
from skein.plans import batch
from skein.plans.clean import clean_posts
from skein.session import matching_paths
from skein.sinks.tables import FolderTarget, JdbcTarget

#: The reports that count something by a key.
COUNT_REPORTS: dict[str, batch.Report] = {
    "domain_counts": counts.domain_counts,
    "entity_counts": counts.entity_counts,
    "annotation_counts": counts.annotation_counts,
    "cashtag_counts": counts.cashtag_counts,
    "hashtag_report": counts.hashtag_counts,
    "mention_counts": counts.mention_counts,
    "reference_type_counts": counts.reference_type_counts,
    "source_counts": counts.source_counts,
    "language_counts": counts.language_counts,
}


class StagedTables:
    """JSON tables of one run, each made once, in order."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.made: list[str] = []

    def table(self, name: str, make: Callable[[], DataFrame]) -> DataFrame:
        """The stored table; ``make`` is run only if no earlier attempt completed it.

        Each attempt writes into a folder of its own, so what a failed one left is never read.
        """
        planned = make()
        complete = matching_paths(self.spark, f"{self.folder}/{name}/*/_SUCCESS")
        if complete:
            path = min(complete).rsplit("/", 1)[0]
        else:
            path = f"{self.folder}/{name}/{uuid.uuid4().hex}"
            planned.write.json(path)
            self.made.append(name)
        return self.spark.read.schema(planned.schema).json(path)


def run_search_reports(pages: DataFrame, folder: str, target: JdbcTarget | FolderTarget) -> tuple[DataFrame, list[str]]:
    """Store copies, side objects, users, media and clean posts, then replace all report tables.

    Returns the clean posts and the names of the tables that this call made.
    """
    stages = StagedTables(pages.sparkSession, folder)
    copies = stages.table("raw_posts", lambda: search.split_posts(pages).drop("response_id"))
    includes = stages.table("page_includes", lambda: search.split_includes(pages))
    users = stages.table("users", lambda: dimensions.extract_users(includes))
    media = stages.table("media", lambda: dimensions.extract_media(includes))
    clean = stages.table("clean_posts", lambda: clean_posts(copies, users))

    def reports() -> DataFrame:
        names = [*batch.POST_REPORTS, "user_metrics", "video_views"]
        return clean.sparkSession.createDataFrame([(name,) for name in names], "table string")

    if not matching_paths(pages.sparkSession, f"{stages.folder}/reports/*/_SUCCESS"):
        batch.replace_post_reports(clean, target)
        batch.run_user_video_reports(users, media, target)
    stages.table("reports", reports)
    return clean, stages.made


def keyed_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Count reports in one table: ``report``, the ``key`` as an array of texts, ``count``.

    Several key columns make one array in their order; a key that is an array stays as it is.
    """
    parts = []
    for name, counted in tables.items():
        keys = [c for c in counted.columns if c != "count"]
        is_array = isinstance(counted.schema[keys[0]].dataType, ArrayType)
        key = F.col(keys[0]) if is_array else F.array(*keys)
        parts.append(counted.select(F.lit(name).alias("report"), key.alias("key"), F.col("count").cast("long").alias("count")))
    return reduce(DataFrame.unionByName, parts)
