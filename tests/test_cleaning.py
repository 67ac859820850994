"""Cleaning laws on small hand-made copies and on the stored odd tables."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from skein import schemas
from skein.operators import dedup, dimensions
from skein.plans import catalog
from skein.plans.clean import clean_posts, clean_whole_posts


def _raw(spark, rows):
    # Hand-made post copies: (id, author_id, text, last_modified).
    full = [
        {"id": i, "author_id": a, "text": t, "created_at": "2026-03-02T00:00:00.000Z", "last_modified": v}
        for i, a, t, v in rows
    ]
    return spark.createDataFrame(full, schemas.RAW_POST)


def _users(spark, rows):
    return spark.createDataFrame(rows, "id string, username string, name string")


def test_newest_copy_wins_ties_and_repeats_kept(spark):
    raw = _raw(
        spark,
        [
            ("1", "u1", "old", "100"),
            ("1", "u1", "new", "200"),
            ("1", "u1", "new-tie", " 200 "),
            ("1", "u1", "new", "200"),
            ("2", "u1", "x", "NaN"),
            ("2", "u1", "y", "1.5e2"),
            ("3", "u1", "z", None),
            ("abc", "u1", "bad id", "5"),
            ("4", "u9", "unknown author", "5"),
            ("5", None, "no author", "5"),
        ],
    )
    out = clean_posts(raw, _users(spark, [("u1", "one", "One")])).select("id", "text", "username").collect()
    assert sorted(tuple(r) for r in out) == [("1", "new", "one"), ("1", "new", "one"), ("1", "new-tie", "one")]


def test_newest_copy_with_unknown_author_drops_the_post(spark):
    raw = _raw(spark, [("1", "u1", "known", "100"), ("1", "u2", "unknown", "200")])
    assert clean_posts(raw, _users(spark, [("u1", "one", "One")])).count() == 0


def test_clean_rows_do_not_depend_on_partitioning(spark, odd):
    raw = spark.read.parquet(f"{odd}/raw_posts.parquet")
    includes = spark.read.parquet(f"{odd}/page_includes.parquet")
    users = dimensions.author_names(includes)
    one = clean_posts(raw.coalesce(1), users).select("id", "last_modified", "text")
    many = clean_posts(raw.repartition(7, "text"), users).select("id", "last_modified", "text")
    assert one.exceptAll(many).count() == 0 and many.exceptAll(one).count() == 0


def test_every_clean_id_has_one_version(spark, odd):
    clean = catalog.clean_posts(spark, odd)
    assert clean.groupBy("id").agg(F.count_distinct("last_modified").alias("n")).where("n > 1").count() == 0


def test_latest_version_is_idempotent(spark, odd):
    raw = spark.read.parquet(f"{odd}/raw_posts.parquet")
    once = dedup.latest_version(raw)
    twice = dedup.latest_version(once)
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0


def test_one_copy_is_whole_and_unique(spark, odd):
    one = catalog.latest_post_one_copy(spark, odd)
    assert one.count() == one.select("id").distinct().count()
    raw = spark.read.parquet(f"{odd}/raw_posts.parquet").select(
        "id", "last_modified", "author_id", "created_at", "lang", "text"
    )
    assert one.exceptAll(raw).count() == 0


def test_users_one_row_per_id_from_one_copy(spark, odd):
    users = catalog.extract_users(spark, odd)
    assert users.count() == users.select("id").distinct().count()
    copies = spark.read.parquet(f"{odd}/page_includes.parquet").select(F.inline("users")).select(
        "id", "username", "name", "created_at", "location", "protected", "verified",
        F.col("public_metrics.followers_count").alias("followers_count"),
    )
    assert users.exceptAll(copies).count() == 0


def test_author_names_agree_with_user_dimension(spark, odd):
    includes = spark.read.parquet(f"{odd}/page_includes.parquet")
    narrow = dimensions.author_names(includes)
    full = dimensions.extract_users(includes).select("id", "username", "name")
    assert narrow.exceptAll(full).count() == 0 and full.exceptAll(narrow).count() == 0


def test_whole_posts_are_shuffled_once(spark):
    # Made-up copies: ties with other authors, repeats, unknown and missing authors.
    copies = [("1", "u1", "a", "2"), ("1", "u2", "b", " 2"), ("1", "u2", "b", " 2"), ("1", "u1", "old", "1")]
    others = [("2", "u9", "c", "1"), ("3", None, "d", "1"), ("3", "u1", "e", "1"), ("4", "u1", "f", None)]
    raw = _raw(spark, copies + others)
    users = _users(spark, [("u1", "one", "One"), ("u2", "two", None)])
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        whole = clean_whole_posts(raw, users)
        plan = spark._jvm.org.apache.spark.sql.api.python.PythonSQLUtils.explainString(
            whole._jdf.queryExecution(), "formatted"
        )
        columns = ["id", "author_id", "text", "username", "name"]
        rows, expected = (sorted(map(str, df.select(*columns).collect())) for df in (whole, clean_posts(raw, users)))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    shuffled = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", plan)
    assert shuffled and sum("text#" in moved for moved in shuffled) == 1
    assert len(rows) == 4 and rows == expected
