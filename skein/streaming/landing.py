"""The collector's landing files as a post stream.

The collector writes one indented JSON message per file: the post under
``data`` and the stream rules it matched under ``matching_rules``. Keep-alive
blanks, truncated files and error messages carry no post and are skipped
without stopping the stream. File names repeat across the collector's run
folders, so a file is identified by its whole path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skein import schemas


def read_post_files(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream a landing folder as (path, content), one row per whole file."""
    reader = spark.readStream.option("wholetext", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    files = reader.text(folder)
    return files.select(F.col("_metadata.file_path").alias("path"), F.col("value").alias("content"))


def landing_messages(files: DataFrame) -> DataFrame:
    """Files holding a post: path, the post fields, and the matched rule tags in file order."""
    # The message is parsed as the only element of an array: the parser would take a truncated
    # message, or overlook text after one.
    wrapped = F.concat(F.lit('{"only":['), F.col("content"), F.lit('],"complete":true}'))
    schema = f"STRUCT<only: ARRAY<{schemas.LANDING_MESSAGE}>, complete: BOOLEAN>"
    whole = F.from_json(wrapped, schema, {"mode": "PERMISSIVE"})
    message = F.when(whole["complete"] & (F.size(whole["only"]) == 1), F.get(whole["only"], 0))
    parsed = files.select("path", message.alias("m"))
    return parsed.where(F.col("m.data.id").isNotNull()).select(
        "path", "m.data.*", F.col("m.matching_rules.tag").alias("tags")
    )


def landing_posts(files: DataFrame) -> DataFrame:
    """Landing posts as published downstream: path, id, author_id, text, created_at, tags."""
    return landing_messages(files).select("path", "id", "author_id", "text", "created_at", "tags")


def rule_tag_counts(posts: DataFrame, rules: DataFrame) -> DataFrame:
    """Distinct posts per rule tag assigned by the remote filter, with the rule's id."""
    tagged = posts.select("id", F.explode("tags").alias("tag"))
    per_tag = tagged.groupBy("tag").agg(F.count_distinct("id").alias("posts"))
    ids = rules.select("tag", "rule_id").groupBy("tag").agg(F.min("rule_id").alias("rule_id"))
    return per_tag.join(ids, per_tag["tag"].eqNullSafe(ids["tag"]), "left").select(
        per_tag["tag"], ids["rule_id"], per_tag["posts"]
    )
