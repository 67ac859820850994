"""Stream jobs: several micro-batches, restarts and replays give the batch answer."""

from __future__ import annotations

import os
import shutil
import tempfile
from datetime import datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from skein import schemas
from skein.operators import counts
from skein.session import many_small_files
from skein.sources import read_topic_files
from skein.streaming import compaction, decode, jobs, sinks


def _split_topic(source: str, parts: int) -> str:
    """Copy the stored topic into ``parts`` files in publish order, in a new folder.

    Offsets grow with publish time within a partition, so consecutive slices
    by time are what consecutive micro-batches of the live topic hold.
    """
    folder = tempfile.mkdtemp(prefix="skein-topic-")
    table = pq.read_table(source).sort_by(
        [("timestamp", "ascending"), ("partition", "ascending"), ("offset", "ascending")]
    )
    step = -(-table.num_rows // parts)
    for i in range(parts):
        pq.write_table(table.slice(i * step, step), os.path.join(folder, f"part-{i:03d}.parquet"))
    return folder


def _batch_hashtags(spark, source):
    return counts.hashtag_counts(decode.decode_records(spark.read.parquet(source)))


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_fan_out_over_many_batches_sums_to_batch_counts(spark, medium):
    source = f"{medium}/post_records.parquet"
    topic = _split_topic(source, 5)
    run = tempfile.mkdtemp(prefix="skein-run-")
    records = read_topic_files(spark, topic, max_files_per_trigger=1)
    jobs.fan_out(records, jobs.LIVE_REPORTS, f"{run}/out", f"{run}/ck").awaitTermination()
    tables = jobs.read_report(spark, f"{run}/out", "hashtag_counts", counts.hashtag_counts)
    assert tables.select("batch_id").distinct().count() == 5
    assert _same(jobs.totals(tables, ["tag"]), _batch_hashtags(spark, source))


def test_restart_continues_and_replay_adds_nothing(spark, medium):
    source = f"{medium}/post_records.parquet"
    parts = _split_topic(source, 4)
    topic = tempfile.mkdtemp(prefix="skein-topic-")
    run = tempfile.mkdtemp(prefix="skein-run-")
    reports = {"hashtag_counts": counts.hashtag_counts}
    for arrived in (("part-000", "part-001"), ("part-002", "part-003")):
        for part in arrived:
            shutil.copy(f"{parts}/{part}.parquet", topic)
        records = read_topic_files(spark, topic, max_files_per_trigger=2)
        jobs.fan_out(records, reports, f"{run}/out", f"{run}/ck").awaitTermination()
    batches = jobs.read_report(spark, f"{run}/out", "hashtag_counts", counts.hashtag_counts)
    # A replayed batch rewrites its own partition instead of appending again.
    first = batches.where("batch_id = 0").drop("batch_id")
    sinks.write_batch(first, f"{run}/out/hashtag_counts", 0)
    again = jobs.read_report(spark, f"{run}/out", "hashtag_counts", counts.hashtag_counts)
    assert _same(jobs.totals(again, ["tag"]), _batch_hashtags(spark, source))


def test_running_totals_match_batch_counts(spark, medium):
    source = f"{medium}/post_records.parquet"
    topic = _split_topic(source, 3)
    run = tempfile.mkdtemp(prefix="skein-run-")
    records = read_topic_files(spark, topic, max_files_per_trigger=1)
    jobs.hashtag_totals(records, f"{run}/totals", f"{run}/ck").awaitTermination()
    written = jobs.read_totals(spark, f"{run}/totals")
    assert written.count() == written.select("tag").distinct().count()
    assert _same(jobs.read_totals(spark, f"{run}/totals"), _batch_hashtags(spark, source))


def test_first_delivery_kept_across_batches(spark, medium):
    source = f"{medium}/post_records.parquet"
    topic = _split_topic(source, 3)
    run = tempfile.mkdtemp(prefix="skein-run-")
    records = read_topic_files(spark, topic, max_files_per_trigger=1)
    jobs.dedup_posts(records, f"{run}/firsts", f"{run}/ck").awaitTermination()
    firsts = jobs.read_first_deliveries(spark, f"{run}/firsts")
    decoded = decode.decode_records(spark.read.parquet(source))
    assert firsts.count() == decoded.select("id").distinct().count()
    earliest = decoded.groupBy("id").agg(F.min(F.struct("timestamp", "partition", "offset")).alias("m")).select(
        "id", "m.partition", "m.offset", "m.timestamp"
    )
    assert _same(firsts, earliest)


def _records(spark, rows):
    # Made-up topic records: (value, partition, offset, publish time).
    return spark.createDataFrame(
        [(None, value, "t", partition, offset, datetime.fromisoformat(at) if at else None, 0) for value, partition, offset, at in rows],
        schemas.TOPIC_RECORD,
    )


def test_earlier_delivery_wins_though_it_arrives_after_a_restart(spark):
    topic = tempfile.mkdtemp(prefix="skein-topic-")
    run = tempfile.mkdtemp(prefix="skein-run-")
    for row in ((b'{"id": "1"}', 0, 5, "2026-03-02T10:00:00"), (b'{"id": "1"}', 1, 2, "2026-03-02T09:00:00")):
        _records(spark, [row]).coalesce(1).write.mode("append").parquet(topic)
        jobs.dedup_posts(read_topic_files(spark, topic), f"{run}/firsts", f"{run}/ck").awaitTermination()
    firsts = jobs.read_first_deliveries(spark, f"{run}/firsts").collect()
    assert [(r.id, r.partition, r.offset) for r in firsts] == [("1", 1, 2)]


def test_only_whole_values_with_a_text_id_are_posts(spark):
    values = [
        b'{"id": 123}',
        b'{"id": "5"} trailing',
        b'{"id": "5"}, {"id": "6"}',
        b'{"id": "5"}]}',
        b'[{"id": "5"}]',
        b'{"id": null, "data": {"id": 7}}',
        b'{"id": null, "data": {"id": "8", "text": "kept", "new_field": 1}}',
        b' {"id": "9", "public_metrics": {"like_count": 3}} ',
    ]
    records = _records(spark, [(value, 0, at, None) for at, value in enumerate(values)])
    found = decode.decode_records(records).orderBy("offset").select("offset", "id", "text", "public_metrics.like_count")
    assert [tuple(r) for r in found.collect()] == [(6, "8", "kept", None), (7, "9", None, 3)]
    assert decode.quarantine(records).count() == 6


def test_decode_sets_apart_bad_records(spark):
    # Made-up topic records: a bare post, a wrapped post, truncated JSON, blank and null values.
    rows = [
        (b"1", b'{"id": "1", "text": "a"}', 0, 0),
        (None, b'{"data": {"id": "2", "text": "b"}, "matching_rules": []}', 0, 1),
        (b"3", b'{"id": "3", "te', 0, 2),
        (b"4", b"", 0, 3),
        (b"5", None, 0, 4),
        (b"6", b'{"errors": [{"title": "x"}]}', 0, 5),
    ]
    records = spark.createDataFrame(
        [(k, v, "t", p, o, None, 0) for k, v, p, o in rows], "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, timestampType int"
    )
    posts = decode.decode_records(records).select("offset", "id", "text").orderBy("offset").collect()
    assert [tuple(r) for r in posts] == [(0, "1", "a"), (1, "2", "b")]
    bad = decode.quarantine(records).select("offset", "reason").orderBy("offset").collect()
    assert [tuple(r) for r in bad] == [(2, "not_a_post"), (3, "empty_value"), (4, "null_value"), (5, "not_a_post")]


def test_compaction_keeps_every_record_while_the_stream_goes_on(spark, medium, monkeypatch):
    source = f"{medium}/post_records.parquet"
    parts = _split_topic(source, 6)
    topic, run = tempfile.mkdtemp(prefix="skein-topic-"), tempfile.mkdtemp(prefix="skein-run-")
    store = compaction.StreamStore(spark, f"{run}/lake", jobs.lake_schema(spark))

    def arrive(*numbers):
        for number in numbers:
            shutil.copy(f"{parts}/part-00{number}.parquet", topic)
        records = read_topic_files(spark, topic, max_files_per_trigger=1)
        jobs.to_lake(records, f"{run}/lake", f"{run}/ck").awaitTermination()

    def files(rows):
        return {(r.d, r.f) for r in rows.select(F.col("created_date").alias("d"), F.input_file_name().alias("f")).collect()}

    arrive(0, 1, 2)
    before = store.read()
    expected = {str(r) for r in before.collect()}
    with monkeypatch.context() as patched:
        # A run that fails after writing its files, before the snapshot.
        patched.setattr(compaction, "_key", lambda path: 1 / 0 if "part-" in path and "-merged" in path else "/" + path.split(":")[-1].lstrip("/"))
        with pytest.raises(ZeroDivisionError):
            store.compact()
    assert {str(r) for r in store.read().collect()} == expected
    assert store.compact() > 0 and store.compact() == 0
    assert {str(r) for r in store.read().collect()} == {str(r) for r in before.collect()} == expected
    merged = files(store.read())
    assert len(merged) == len({day for day, _ in merged})
    arrive(3, 4, 5)
    assert store.compact() > 0 and store.compact() == 0
    everything = decode.decode_records(spark.read.parquet(source))
    assert _same(store.read().drop("created_date"), everything.select(store.read().drop("created_date").columns))


def test_many_response_files_take_few_tasks(spark, tmp_path):
    (tmp_path / "files").mkdir()
    for n in range(200):
        (tmp_path / "files" / f"{n}.json").write_text(f'{{"id": "{n}"}}\n')
    names = ["spark.sql.sources.parallelPartitionDiscovery.parallelism", "spark.sql.files.openCostInBytes"]
    before = [spark.conf.get(name, None) for name in names]
    with many_small_files(spark):
        run = jobs.load_response_files(spark, str(tmp_path / "files"), str(tmp_path / "out"), str(tmp_path / "state"))
        run.awaitTermination()
    assert [spark.conf.get(name, None) for name in names] == before
    tracker = spark.sparkContext.statusTracker()
    stages = [s for job in tracker.getJobIdsForGroup(str(run.runId)) for s in tracker.getJobInfo(job).stageIds]
    assert len(stages) == 2  # one lists the files, one reads them
    assert max(tracker.getStageInfo(s).numTasks for s in stages) <= 16
    assert {r.id for r in jobs.read_response_copies(spark, str(tmp_path / "out")).collect()} == {str(n) for n in range(200)}
