"""Stream reports over topic records made up for the tests."""

from __future__ import annotations

import json
from datetime import datetime, timedelta

import pytest

from skein import schemas
from skein.streaming import decode, jobs

PUBLISHED = datetime(2026, 3, 2, 12)


def located(coordinates):
    return {"geo": {"coordinates": {"type": "Point", "coordinates": coordinates}}}


POSTS = [
    {"text": "both", **located([13.4, 52.5]), "public_metrics": {"like_count": 50, "quote_count": 1, "reply_count": 0}},
    {"text": "half", **located([7.0]), "public_metrics": {"like_count": 49, "quote_count": 0, "reply_count": 3}},
    {"text": "none", **located(None), "public_metrics": {"like_count": 90}},
    {"text": "place", "geo": {"place_id": "p1"}},
]


@pytest.fixture(scope="module")
def posts(spark):
    """The posts in one partition of a topic, each an hour older than the one before."""
    rows = []
    for i, post in enumerate(POSTS):
        created = PUBLISHED - timedelta(hours=i)
        value = {"id": str(i), "author_id": "7", "created_at": f"{created.isoformat()}.000Z", **post}
        rows.append((None, bytearray(json.dumps(value).encode()), "posts", 0, i, PUBLISHED, 0))
    return decode.decode_records(spark.createDataFrame(rows, schemas.TOPIC_RECORD))


def rows_of(report):
    return sorted(tuple(row) for row in report.collect())


def test_located_posts(posts):
    assert rows_of(jobs.geo_points(posts)) == [("7", "both", 13.4, 52.5), ("7", "half", 7.0, None)]


def test_located_texts_keep_missing_coordinates(posts):
    assert rows_of(jobs.geo_text(posts)) == [("both", 13.4, 52.5), ("half", 7.0, None), ("none", None, None)]


def test_posts_with_quotes_replies_and_likes(posts):
    assert [row[1:] for row in rows_of(jobs.quoted_posts(posts))] == [("both", 1)]
    assert [row[1:] for row in rows_of(jobs.replied_posts(posts))] == [("half", 3)]
    assert rows_of(jobs.popular_posts(posts)) == [("both", 50), ("none", 90)]


def test_late_records_are_later_than_the_limit(posts):
    assert rows_of(jobs.late_records(posts)) == [(0, 2, "2", 7200), (0, 3, "3", 10800)]


def test_authors_are_named_where_known(spark, posts):
    users = spark.createDataFrame([("7", "ana")], "id string, username string")
    assert {row.username for row in jobs.enrich_authors(posts, users).collect()} == {"ana"}
    assert {row.username for row in jobs.enrich_authors(posts, users.limit(0)).collect()} == {None}
