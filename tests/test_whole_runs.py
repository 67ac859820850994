"""Runs from the collector's data to the reports, stopped and started again."""

from __future__ import annotations

import json
import os
import tempfile
from collections import Counter
from datetime import date, datetime, timezone

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from skein import schemas
from skein.operators import counts, dimensions, rules, search
from skein.plans import catalog, post_store, rollups, search_run
from skein.plans.clean import clean_posts
from skein.session import run_folder
from skein.sinks.tables import FolderTarget
from skein.sources.topic import stream_files
from skein.streaming import decode, jobs, landing


def _rows(df):
    return Counter((r["report"], tuple(r["key"]), r["count"]) for r in df.collect())


def _direct_counts(reports, posts):
    return _rows(search_run.keyed_counts({name: report(posts) for name, report in reports.items()}))


def test_search_run_equals_direct_counts_and_resumes(spark, medium, monkeypatch):
    pages = spark.read.schema(schemas.SEARCH_PAGE).parquet(f"{medium}/search_pages.parquet")
    copies, users = search.split_posts(pages), dimensions.extract_users(search.split_includes(pages))
    expected = _direct_counts(search_run.COUNT_REPORTS, clean_posts(copies.drop("response_id"), users))

    run = run_folder(spark, "search_run")
    target = FolderTarget(f"{run}/tables")

    def broken(*_):
        raise RuntimeError("made up for the test")

    with monkeypatch.context() as patched:
        patched.setattr(search_run, "clean_posts", broken)
        with pytest.raises(RuntimeError):
            search_run.run_search_reports(pages, run, target)
    clean, made = search_run.run_search_reports(pages, run, target)
    assert made == ["clean_posts", "reports"]
    assert search_run.run_search_reports(pages, run, target)[1] == []
    assert _direct_counts(search_run.COUNT_REPORTS, clean) == expected
    assert _rows(catalog.search_to_reports(spark, medium)) == expected
    # "withheld" is null in every row, and stays a column.
    assert set(copies.columns) - {"response_id"} <= set(clean.columns)
    assert len(os.listdir(f"{run}/tables".removeprefix("file:"))) == 17


def _landing(spark, folder, names):
    """Made-up landing files: posts with a hashtag and a point, one truncated, one with text after it."""
    post = '{{"data": {{"id": "{0}", "text": "line\\nbreak", "author_id": "a", "entities": {{"hashtags": [{{"tag": "t{0}"}}]}},'
    post += ' "geo": {{"coordinates": {{"coordinates": [1.5, 2.5]}}}}}}, "matching_rules": [{{"id": "1", "tag": "x"}}]}}'
    contents = {name: json.dumps(json.loads(post.format(name)), indent=1) for name in names}
    contents |= {f"{names[0]}-cut": post.format(7)[:-20], f"{names[0]}-more": post.format(8) + " {}", f"{names[0]}-blank": "\r\n"}
    rows = [(name, None, len(text), text) for name, text in contents.items()]
    spark.createDataFrame(rows, schemas.LANDING_FILE).coalesce(1).write.mode("append").parquet(folder)


def test_only_whole_landing_messages_are_posts(spark):
    folder = tempfile.mkdtemp(prefix="skein-landing-")
    _landing(spark, folder, ["1"])
    posts = landing.landing_posts(spark.read.parquet(folder)).select("path", "id", "tags").collect()
    assert [tuple(p) for p in posts] == [("1", "1", ["x"])]


def test_live_run_counts_once_though_both_halves_fail(spark):
    run = tempfile.mkdtemp(prefix="skein-live-")
    failures = [True]

    def publish():
        files = stream_files(spark, f"{run}/landing", schemas.LANDING_FILE)
        messages = jobs.to_messages(landing.landing_messages(files))
        jobs.write_topic(messages, f"{run}/publishing", archive=f"{run}/topic").awaitTermination()

    def fails_once(posts):
        # The schema of the report is asked for on no rows.
        if failures and not posts.isEmpty() and failures.pop():
            raise RuntimeError("made up for the test")
        return counts.mention_counts(posts)

    def report(reports):
        jobs.fan_out(jobs.read_archive(spark, f"{run}/topic"), reports, f"{run}/tables", f"{run}/reporting").awaitTermination()

    _landing(spark, f"{run}/landing", ["1", "2"])
    publish()
    with pytest.raises(PySparkException):
        # The hashtag table is written before the failure; the batch then runs again as a whole.
        report({"hashtag_counts": counts.hashtag_counts, "mention_counts": fails_once})
    _landing(spark, f"{run}/landing", ["2", "3"])
    publish()
    publish()
    for _ in range(2):
        report(jobs.LIVE_REPORTS)
    tags = jobs.totals(jobs.read_report(spark, f"{run}/tables", "hashtag_counts", counts.hashtag_counts), ["tag"])
    assert sorted(map(tuple, tags.collect())) == [("t1", 1), ("t2", 2), ("t3", 1)]
    assert jobs.read_report(spark, f"{run}/tables", "geo_points", jobs.geo_points).count() == 4


def test_live_run_equals_batch_counts(spark, medium):
    posts = landing.landing_messages(spark.read.parquet(f"{medium}/landing_files.parquet"))
    reports = {f"stream_{n}": r for n, r in jobs.LIVE_REPORTS.items() if n != "geo_points"}
    found = _rows(catalog.landing_to_reports(spark, medium))
    points = Counter((r.author_id, r.text) for r in jobs.geo_points(posts).collect())
    expected = _direct_counts(reports, posts) + Counter(("stream_geo_points", key, n) for key, n in points.items())
    assert found == expected


def test_catch_up_goes_on_where_it_stopped(spark, small):
    run = run_folder(spark, "catch_up")
    first, again = (Counter(map(tuple, catalog.catch_up_stream(spark, small, run).collect())) for _ in range(2))
    assert first == again and first
    batches = jobs.read_report(spark, f"{run}/tables", "hashtag_counts", counts.hashtag_counts)
    assert batches.select("batch_id").distinct().count() == 1


def _newest(observed):
    """The greatest observation of each id, by time, side and likes."""
    best = {}
    for post, *order in observed:
        key = (order[0], order[1], order[2] is not None, order[2] or 0)
        if post not in best or key > best[post][0]:
            best[post] = (key, ("batch" if order[1] else "stream", order[0], order[2]))
    return {(post, *row) for post, (_, row) in best.items()}


def test_post_store_does_not_depend_on_the_order(spark, odd):
    batch = post_store.from_clean_posts(catalog.clean_table(spark, odd))
    decoded = decode.decode_records(spark.read.schema(schemas.TOPIC_RECORD).parquet(f"{odd}/post_records.parquet"))
    stream = post_store.from_records(decoded)
    columns = ["id", "observed_ms", "from_batch", "like_count"]
    expected = _newest(tuple(r) for r in batch.select(columns).union(stream.select(columns)).collect())
    everything = []
    for order in ([batch, stream, stream], [stream, batch, stream.limit(0)]):
        run = run_folder(spark, "post_store")
        store = post_store.PostStore(spark, f"{run}/store")
        for number, side in enumerate(order):
            store.merge(side, f"{run}/staging-{number}")
        rows = store.posts("made_posts")
        found = [tuple(r) for r in rows.select("id", "origin", "observed_ms", "like_count").collect()]
        assert len(found) == len(expected) and set(found) == expected
        assert spark.sql("SELECT count(DISTINCT created_date) FROM made_posts").first()[0] > 1
        everything.append(sorted(map(str, rows.select(sorted(rows.columns)).collect())))
    assert everything[0] == everything[1]
    assert {tuple(r) for r in catalog.all_posts_store(spark, odd).collect()} == expected


def test_post_store_shuffles_posts_of_repeated_ids_only(spark, monkeypatch):
    # Made-up observations: repeats and ties in one load, and newer, older and redated copies in the next.
    day = "2026-03-0{}T10:00:00.000Z"

    def observed(*rows):
        posts = [
            {"id": i, "last_modified": ms, "created_at": at and day.format(at), "text": text, "author_id": "a"}
            for i, ms, at, text in rows
        ]
        return post_store.from_clean_posts(spark.createDataFrame(posts, f"{schemas.STREAM_POST}, last_modified STRING"))

    first = observed(("1", "5", 1, "a"), ("1", "5", 1, "a"), ("2", "5", 1, "b"), ("2", "5", 2, "c"), ("3", "5", 3, "d"), ("x", "5", 1, "e"))
    second = observed(("1", "4", 2, "old"), ("3", "6", None, "new"), ("4", "1", 4, "f"), (" 4", "2", 4, "g"), ("5", None, 1, "h"))
    for few in (post_store.FEW_IDS, 0):
        monkeypatch.setattr(post_store, "FEW_IDS", few)
        run = run_folder(spark, "post_store")
        store = post_store.PostStore(spark, f"{run}/store")
        for number, load in enumerate((first, second, second)):
            store.merge(load, f"{run}/staging-{number}")
        rows = store.posts().select("id", "observed_ms", "text", F.col("created_date").cast("string"))
        assert sorted(map(tuple, rows.collect())) == [
            (1, 5, "a", "2026-03-01"), (2, 5, "c", "2026-03-02"), (3, 6, "new", None), (4, 2, "g", "2026-03-04"),
        ]
    monkeypatch.undo()
    plan = post_store.newest_among(first, spark.createDataFrame([(1,), (2,)], "id long"))._jdf.queryExecution().executedPlan()
    others, _, repeated = plan.toString().partition("SortAggregate")
    assert "LeftAnti" in others and "Exchange hashpartitioning" not in others
    assert repeated.count("Exchange hashpartitioning") == 1 and "LeftSemi" in repeated


def test_rollups_estimate_authors_of_any_span(spark):
    # Made-up posts: two hashtags share a third of their authors.
    posts = spark.range(9000).select(
        F.concat(F.lit("2026-03-0"), (F.col("id") % 9 + 1).cast("string"), F.lit("T10:00:00.000Z")).alias("created_at"),
        (F.col("id") % 3000).cast("string").alias("author_id"),
        F.expr(
            "named_struct('hashtags', transform(filter(array(if(id % 3000 < 2000, 'a', null), if(id % 3000 >= 1000, 'b', null)),"
            " t -> t is not null), t -> named_struct('tag', t)))"
        ).alias("entities"),
    )
    store = rollups.RollupStore(spark, f"{run_folder(spark, 'rollups')}/store")
    for part in ("id", "day 3 again"):
        store.load(posts if part == "id" else posts.where(F.col("created_at").startswith("2026-03-03")))
    assert abs(rollups.shared_authors(store.rollups(), "a", "b") - 1000) < 100
    tagged = posts.select("author_id", F.col("created_at").substr(1, 10).alias("d"), F.explode("entities.hashtags.tag").alias("tag"))
    exact = {}
    for r in tagged.collect():
        exact.setdefault((r.tag, date.fromisoformat(r.d)), set()).add(r.author_id)
    estimated = {(r.tag, r.day): r.authors for r in rollups.authors_by_day(store.rollups()).collect()}
    assert estimated.keys() == exact.keys()
    for (tag, day), authors in estimated.items():
        true = len(set().union(*(held for (t, d), held in exact.items() if t == tag and 0 <= (day - d).days < 7)))
        assert abs(authors - true) <= max(1, 0.05 * true)


def test_rule_versions_follow_their_changes(spark):
    at = [datetime(2026, 3, day, tzinfo=timezone.utc) for day in range(1, 6)]
    log = [("r", at[0], False, "x"), ("r", at[2], True, "x"), ("r", at[2], False, "y"), ("q", at[1], False, "z")]
    changes = spark.createDataFrame(log, "rule_id string, changed_at timestamp, is_deleted boolean, tag string")
    found = rules.rule_periods(changes).select("rule_id", "tag", "version", F.day("since"), F.day("until")).collect()
    assert sorted(map(tuple, found), key=str) == [("q", "z", 1, 2, None), ("r", "x", 1, 1, 3), ("r", "y", 2, 3, None)]


EMPTY_RUNS = [name for name in vars(catalog) if not name.startswith("_") and getattr(vars(catalog)[name], "__module__", "") == catalog.__name__]


def test_every_job_runs_on_empty_tables(spark):
    folder = tempfile.mkdtemp(prefix="skein-empty-")
    for name, schema in schemas.TABLE_SCHEMAS.items():
        spark.createDataFrame([], schema).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    failed = {}
    for name in EMPTY_RUNS:
        try:
            rows = getattr(catalog, name)(spark, folder).collect()
        except Exception as error:  # all failing jobs are listed at once
            failed[name] = str(error)[:300]
        else:
            counting = {"batch_post_reports", "user_video_reports", "duplicate_profile", "approx_distinct_texts"}
            assert name in counting or not rows, name
    assert not failed
