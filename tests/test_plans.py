"""Physical plans: built-in expressions only, and pruned scans."""

from __future__ import annotations

import re

import pytest

from skein.plans import catalog
from skein.sources import read_table
from skein.streaming import decode

BATCH_REPORTS = [
    "clean_posts",
    "hashtag_report",
    "domain_counts",
    "mention_counts",
    "geo_points",
    "posts_by_likes",
    "top_liked_posts_per_day",
    "hashtag_cooccurrence",
    "expand_references",
    "match_rules",
    "approx_distinct_authors_per_hashtag",
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", BATCH_REPORTS)
def test_no_python_in_batch_reports(spark, small, name):
    plan = _plan(getattr(catalog, name)(spark, small))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_records_are_parsed_once(spark, small):
    posts = decode.decode_records(read_table(spark, small, "post_records"))
    assert sum("from_json" in step for step in _plan(posts.select("id", "author_id")).splitlines()) == 1


def test_hashtag_report_reads_only_needed_leaves(spark, small):
    plan = _plan(catalog.hashtag_report(spark, small))
    schemas = re.findall(r"ReadSchema: (struct<[^ ]*)", plan)
    raw = [s for s in schemas if "last_modified" in s]
    assert raw and all("text" not in s and "annotations" not in s for s in raw)
    users = [s for s in schemas if "users" in s]
    assert users and all("description" not in s and "public_metrics" not in s for s in users)
