"""Writing jobs: compaction sizes, date partitions, upserts and classifiers."""

from __future__ import annotations

import glob
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from skein import schemas
from skein.functions import cast_long
from skein.operators import classifiers
from skein.plans import catalog, maintenance
from skein.sinks import files


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_compaction_file_sizes(spark, medium):
    clean = catalog.clean_posts(spark, medium)
    out = os.path.join(tempfile.mkdtemp(prefix="skein-compact-"), "posts")
    total_mb = files.json_bytes(clean) / files.MB
    # Scaled-down bounds: files of 0.3 to 0.4 of the total, at most one smaller.
    low, high = total_mb * 0.3, total_mb * 0.4
    n = files.compact_json(clean, out, min_mb=low, max_mb=high)
    sizes = sorted(os.path.getsize(p) / files.MB for p in glob.glob(f"{out}/part-*.json"))
    assert n == len(sizes) == 3
    assert all(low * 0.97 <= s <= high * 1.03 for s in sizes[1:])
    assert _same(spark.read.schema(clean.schema).json(out), clean)


def test_many_compacted_files_keep_their_size(spark):
    rows = spark.range(400_000).select("id", F.sha2(F.col("id").cast("string"), 256).alias("text"))
    out = os.path.join(tempfile.mkdtemp(prefix="skein-compact-"), "rows")
    target = files.json_bytes(rows) / files.MB / 200
    n = files.compact_json(rows, out, min_mb=target * 6 / 7, max_mb=target * 8 / 7)
    sizes = sorted(os.path.getsize(p) / files.MB for p in glob.glob(f"{out}/part-*.json"))
    assert n == len(sizes) >= 200
    assert all(target * 6 / 7 <= size <= target * 8 / 7 for size in sizes[1:])


def test_compacted_rows_are_the_clean_rows(spark, small):
    assert _same(catalog.compact_clean_posts(spark, small), catalog.clean_posts(spark, small))


def test_publish_partitions_by_utc_day(spark, small):
    published = catalog.publish_posts(spark, small)
    assert published.count() == catalog.clean_posts(spark, small).count()
    check = published.where(
        F.col("created_date") != F.to_date(F.substring("created_at", 1, 10))
    )
    assert check.count() == 0
    assert spark.sql("SELECT count(*) FROM posts").first()[0] == published.count()


def test_upsert_equals_cleaning_everything(spark, odd):
    merged = catalog.upsert_clean_posts(spark, odd)
    clean = catalog._clean(spark, odd).select("id", "last_modified", "author_id", "public_metrics")
    assert _same(merged, clean)


def test_merging_an_older_copy_changes_nothing(spark, small):
    run = tempfile.mkdtemp(prefix="skein-upsert-")
    raw = spark.read.parquet(f"{small}/raw_posts.parquet")
    users = catalog._users(spark, small)
    path = f"{run}/clean"
    maintenance.init_clean_table(raw, users, path)
    columns = ["id", "last_modified", "text", "username"]
    before = sorted(maintenance.read_clean_table(spark, path).select(*columns).collect())
    # Every readable copy again, now stamped older than anything stored.
    older = raw.where(cast_long("last_modified").isNotNull()).withColumn("last_modified", F.lit("1"))
    maintenance.merge_clean(spark, path, older, users, "old", f"{run}/staging")
    after = sorted(maintenance.read_clean_table(spark, path).select(*columns).collect())
    assert before == after


def test_ids_merge_as_numbers_in_any_bucket(spark):
    # Made-up copies: each id is stored again, written with spaces around it.
    run = tempfile.mkdtemp(prefix="skein-upsert-")
    path = f"{run}/clean"

    def copies(form, version):
        rows = [{"id": form.format(i), "author_id": "a", "last_modified": version} for i in range(40)]
        return spark.createDataFrame(rows, schemas.RAW_POST)

    users = spark.createDataFrame([("a", "ann", "Ann")], "id string, username string, name string")
    maintenance.init_clean_table(copies("{}", "1"), users, path, rows_per_bucket=5)
    assert len(glob.glob(f"{path}/buckets=9/bucket=*")) > 1
    for attempt in range(2):
        maintenance.merge_clean(spark, path, copies(" {} ", "2"), users, "next", f"{run}/staging-{attempt}")
        merged = maintenance.read_clean_table(spark, path).select("id", "last_modified").collect()
        assert sorted(merged) == sorted((f" {i} ", "2") for i in range(40))
    # An increment without readable copies touches no bucket.
    maintenance.merge_clean(spark, path, copies("none {}", "3"), users, "odd", f"{run}/staging-odd")
    assert sorted(maintenance.read_clean_table(spark, path).select("id", "last_modified").collect()) == sorted(merged)


def test_a_merge_reads_its_increment_three_times(spark):
    run = tempfile.mkdtemp(prefix="skein-upsert-")
    users = spark.createDataFrame([("a", "ann", "Ann")], "id string, username string, name string")
    rows_read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    def copies(version):
        rows = [{"id": str(i), "author_id": "a", "last_modified": version} for i in range(40)]
        return spark.createDataFrame(rows, schemas.RAW_POST)

    maintenance.init_clean_table(copies("1"), users, f"{run}/clean")
    # For the buckets, for the newest versions with their authors, and for the posts.
    increment = copies("2").mapInArrow(counted, copies("2").schema)
    maintenance.merge_clean(spark, f"{run}/clean", increment, users, "next", f"{run}/staging")
    assert rows_read.value == 3 * 40
    assert maintenance.read_clean_table(spark, f"{run}/clean").where("last_modified = '2'").count() == 40


def test_merging_copies_that_differ_in_their_author(spark):
    # Made-up copies: ties of several authors, a repeat, and newest copies without a known author.
    run = tempfile.mkdtemp(prefix="skein-upsert-")
    users = spark.createDataFrame([("a", "ann", "Ann"), ("b", "bob", None)], "id string, username string, name string")

    def copies(*rows):
        return spark.createDataFrame(
            [{"id": i, "last_modified": version, "author_id": author} for i, version, author in rows], schemas.RAW_POST
        )

    stored = copies(("1", "1", "a"), ("2", "1", "a"), ("2", "2", None), ("3", "5", "b"), ("4", "1", "a"), ("x", "9", "a"))
    maintenance.init_clean_table(stored, users, f"{run}/clean")
    newer = copies(
        ("1", "3", "a"), ("1", "3", "a"), ("1", "3", "b"), ("1", "3", None), ("1", "2", "b"),
        ("3", "4", "a"), ("4", "2", "unknown"), ("5", "1", "b"), ("6", None, "a"),
    )
    for attempt in range(2):
        maintenance.merge_clean(spark, f"{run}/clean", newer, users, "next", f"{run}/staging-{attempt}")
        merged = maintenance.read_clean_table(spark, f"{run}/clean").select("id", "last_modified", "username")
        assert sorted(map(tuple, merged.collect())) == [
            ("1", "3", "ann"), ("1", "3", "ann"), ("1", "3", "bob"), ("3", "5", "bob"), ("5", "1", "bob"),
        ]


def test_user_upsert_keeps_everyone_latest_batch_wins(spark, medium):
    users = catalog.upsert_users(spark, medium)
    assert users.count() == users.select("id").distinct().count()
    assert users.count() == catalog.extract_users(spark, medium).count()
    assert set(r.batch for r in users.select("batch").distinct().collect()) == {1, 2}


def test_language_identifier_quality(spark, medium):
    predicted = catalog.language_identifier(spark, medium)
    text = catalog.clean_posts(spark, medium).groupBy("id").agg(F.min("text").alias("text"))
    held = predicted.join(text, "id").where(
        classifiers.held_out(F.col("id"))
        & F.col("lang").isin(catalog.LANGUAGES)
        & ~F.col("text").startswith("RT @")
    )
    accuracy = held.agg(F.avg((F.col("lang") == F.col("predicted")).cast("double"))).first()[0]
    assert accuracy >= 0.85
    assert predicted.count() == predicted.select("id").distinct().count()
    assert predicted.where(~F.col("predicted").isin(catalog.LANGUAGES)).count() == 0


def test_learning_spreads_many_posts_over_tasks(spark, monkeypatch):
    # Made-up posts in one partition.
    posts = spark.createDataFrame(
        [{"id": str(i), "text": f"post {i}", "possibly_sensitive": i % 3 == 0} for i in range(1000)], schemas.POST
    ).coalesce(1)

    class Learning(Exception):
        """Raised in place of learning, with the number of tasks that would learn."""

    def learn(train, *_):
        raise Learning(train.rdd.getNumPartitions())

    monkeypatch.setattr(classifiers, "TextModel", learn)
    monkeypatch.setattr(classifiers, "POSTS_PER_TASK", 10)
    with pytest.raises(Learning) as learning:
        classifiers.sensitive_classifier(posts)
    assert learning.value.args[0] == 91
