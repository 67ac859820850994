"""Joining rows with the first place of their key."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from skein.llm.first_places import join_first


def test_first_places_equal_a_plain_search(spark):
    random.seed(5)
    # Half of the rows have one key; null is an id like others, and rows repeat.
    rows = [
        (0 if random.random() < 0.5 else random.randrange(1, 400), random.choice([None, *range(50)]), random.randrange(9))
        for _ in range(2_000)
    ]
    df = spark.createDataFrame(rows, "key long, doc_id long, at int")
    found = join_first(df, "key", F.struct("doc_id", "at"))
    places = {}
    for key, *place in rows:
        places.setdefault(key, set()).add((place[0] is not None, place[0] or 0, place[1]))
    expected = sorted(
        (key, *map(str, place), min(places[key])) for key, *place in rows if len(places[key]) > 1
    )
    got = sorted(
        (r.key, str(r.doc_id), str(r["at"]), (r.first.doc_id is not None, r.first.doc_id or 0, r.first["at"]))
        for r in found.collect()
    )
    assert got == expected
    assert join_first(df.limit(0), "key", F.struct("doc_id", "at")).count() == 0
