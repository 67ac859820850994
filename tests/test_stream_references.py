"""References between streamed posts, against a plain version over the whole topic."""

from __future__ import annotations

import json
import tempfile
from datetime import datetime, timedelta

import pytest

from skein import schemas
from skein.plans import catalog
from skein.sources import read_table, read_topic_files
from skein.streaming import decode, resolve

START = datetime(2026, 3, 1, 12)
WEEK = timedelta(days=7)


def _plain(records):
    """The expected rows, from all records at once."""
    columns = ["id", "timestamp", "partition", "offset", "author_id", "referenced_tweets"]
    firsts = {}
    for row in decode.decode_records(records).select(*columns).collect():
        if row.id not in firsts or tuple(row[1:4]) < tuple(firsts[row.id][1:4]):
            firsts[row.id] = row
    rows = set()
    for post in firsts.values():
        for ref in post.referenced_tweets or []:
            if ref is None or ref.id is None:
                continue
            other = firsts.get(ref.id)
            found = other is not None and abs(other.timestamp - post.timestamp) <= WEEK
            rows.add((post.id, ref.type, ref.id, found, other.author_id if found else None))
    return rows


def _rows(resolved):
    rows = [tuple(r) for r in resolved.collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


@pytest.mark.parametrize("tables", ["medium", "odd"])
def test_references_of_a_whole_topic(spark, request, tables):
    folder = request.getfixturevalue(tables)
    expected = _plain(read_table(spark, folder, "post_records"))
    assert expected
    assert _rows(catalog.stream_references(spark, folder)) == expected


def _record(offset, after, post, author="a", refs=()):
    # A made-up record of the topic.
    value = {"id": post, "author_id": author, "referenced_tweets": [{"type": t, "id": i} for t, i in refs]}
    return (None, json.dumps(value).encode(), "t", 0, offset, START + after, 0)


def test_rows_come_once_whatever_the_batches_and_restarts(spark):
    day, second = timedelta(days=1), timedelta(seconds=1)
    batches = [
        [
            _record(0, 0 * day, "reply", refs=[("replied_to", "late parent"), ("quoted", "nowhere"), (None, "reply")]),
            _record(1, second, "early reply", refs=[("replied_to", "late parent")]),
            _record(2, second, "twice", "first", refs=[("quoted", "reply"), ("quoted", "reply")]),
        ],
        # The earlier delivery of a post arrives later.
        [_record(3, 0 * day, "twice", "really first", refs=[("retweeted", "reply")])],
        [_record(4, WEEK + second, "late parent", "p")],
        # A second delivery, long after the post was resolved, and one reply just in time.
        [_record(5, 12 * day, "reply", refs=[("quoted", "twice")])],
        [_record(6, 2 * WEEK + second, "last", refs=[("replied_to", "late parent"), ("quoted", "twice")])],
    ]
    topic, run = tempfile.mkdtemp(prefix="skein-topic-"), tempfile.mkdtemp(prefix="skein-run-")
    sizes = []
    for number, batch in enumerate([*batches, None]):
        if batch is None:
            resolve.end_topic(spark, run)
        else:
            spark.createDataFrame(batch, schemas.TOPIC_RECORD).coalesce(1).write.mode("append").parquet(topic)
        resolve.store_first_posts(read_topic_files(spark, topic), run).awaitTermination()
        if number in (0, 1, 3):
            continue  # The second stream may fall behind.
        resolve.resolve_references(spark, run).awaitTermination()
        sizes.append(resolve.read_references(spark, run).count())
    expected = {
        ("reply", "replied_to", "late parent", False, None),
        ("reply", "quoted", "nowhere", False, None),
        ("reply", None, "reply", True, "a"),
        ("early reply", "replied_to", "late parent", True, "p"),
        ("twice", "retweeted", "reply", True, "a"),
        ("last", "replied_to", "late parent", True, "p"),
        ("last", "quoted", "twice", False, None),
    }
    assert _plain(spark.read.parquet(topic)) == expected
    assert _rows(resolve.read_references(spark, run)) == expected
    # Rows come out as soon as they are final, not only at the end.
    assert 0 < sizes[-2] < sizes[-1]


def test_state_forgets_posts_that_are_stored(spark):
    topic, run = tempfile.mkdtemp(prefix="skein-topic-"), tempfile.mkdtemp(prefix="skein-run-")
    posts = [_record(n, timedelta(seconds=n), f"post {n}") for n in range(50)]
    posts.append(_record(50, timedelta(days=3), "later"))
    spark.createDataFrame(posts, schemas.TOPIC_RECORD).coalesce(1).write.mode("append").parquet(topic)
    query = resolve.store_first_posts(read_topic_files(spark, topic), run)
    query.awaitTermination()
    assert spark.read.parquet(f"{run}/first_posts").count() == 50
    assert query.lastProgress["stateOperators"][0]["numRowsTotal"] == 1
