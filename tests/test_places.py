"""Places whose area holds a point, against all pairs of posts and boxes."""

from __future__ import annotations

import math
import random

from skein import schemas
from skein.operators import places
from skein.plans import catalog

GEO = "id string, geo struct<coordinates: struct<coordinates: array<double>>, place_id: string>"
PLACE = "id string, geo struct<bbox: array<double>>"


def is_number(x):
    return x is not None and not math.isnan(x)


def plain(posts, known):
    """All pairs, tested one by one."""
    boxes = {(p, tuple(b)) for p, b in known if p is not None and b is not None and len(b) == 4 and all(map(is_number, b))}
    found = set()
    for post, point, _ in posts:
        if point is None or len(point) < 2 or not all(map(is_number, point[:2])):
            continue
        x, y = point[:2]
        for place, (west, south, east, north) in boxes:
            across = west <= x <= east if west <= east else x >= west or x <= east
            if across and south <= y <= north:
                found.add((post, place))
    tags = {(post, place) for post, _, place in posts}
    return {(post, place, (post, place) in tags) for post, place in found}


def searched(spark, posts, known):
    points = spark.createDataFrame([(i, ((c,), p)) for i, c, p in posts], GEO)
    found = places.places_of_points(points, spark.createDataFrame([(p, (b,)) for p, b in known], PLACE)).collect()
    assert len(found) == len(set(found))
    return set(map(tuple, found))


def test_grid_join_equals_all_pairs(spark):
    # Made-up places of all sizes, some over the 180th meridian, some on cell borders or off the map.
    pick = random.Random(4)
    known = [("world", [-180.0, -90.0, 180.0, 90.0]), ("pacific", [170.0, -20.0, -170.0, 20.0]), ("dot", [0.0, 0.0, 0.0, 0.0])]
    known += [("world", [-180.0, -90.0, 180.0, 90.0]), (None, [0.0, 0.0, 1.0, 1.0]), ("none", None), ("short", [1.0, 2.0])]
    known += [("bad", [0.0, math.nan, 9.0, 9.0]), ("upside down", [0.0, 9.0, 9.0, 0.0]), ("far", [175.0, 80.0, 400.0, 95.0])]
    for i in range(150):
        size = 10 ** pick.uniform(-3, 2)
        west, south = pick.uniform(-180, 180), pick.uniform(-90, 90)
        known.append((f"p{i % 120}", [west, south, (west + size + 180) % 360 - 180, south + size / 2]))
        known.append((f"q{i}", [i * 1.40625 - 90, 0.0, i * 1.40625 - 88.59375, 22.5]))
    posts = [(f"{i % 350}", [pick.uniform(-180, 180), pick.uniform(-90, 90)], pick.choice(["world", "p3", None])) for i in range(400)]
    posts += [("a", [0.0, 0.0], "dot"), ("b", [-180.0, 0.0], None), ("c", [180.0, 0.0], None), ("d", [200.0, 85.0], None)]
    posts += [("e", None, "world"), ("f", [1.0], None), ("g", [math.nan, 1.0], None), ("h", [1.0, None], None), (None, [0.0, 0.0], None)]
    expected = {row for row in plain(posts, known) if row[0] is not None}
    assert {row for row in searched(spark, posts, known) if row[0] is not None} == expected
    assert searched(spark, [], known) == searched(spark, posts, []) == set()


def test_every_box_has_few_cells(spark):
    known = spark.createDataFrame([("world", ([-180.0, -90.0, 180.0, 90.0],)), ("city", ([2.2, 48.8, 2.5, 48.9],))], PLACE)
    filed = places._filed(places.boxes(known)).groupBy("place_id").count().collect()
    assert all(row["count"] <= 4 for row in filed)


def test_stored_tables_equal_all_pairs(spark, odd, medium):
    for tables in (odd, medium):
        posts = [
            (r.id, r.geo.coordinates.coordinates if r.geo and r.geo.coordinates else None, r.geo.place_id if r.geo else None)
            for r in catalog.clean_table(spark, tables).select("id", "geo").collect()
        ]
        pages = spark.read.schema(schemas.PAGE_INCLUDES).parquet(f"{tables}/page_includes.parquet").select("places").collect()
        known = [(p.id, p.geo.bbox if p.geo else None) for page in pages for p in page.places or [] if p]
        found = catalog.places_of_points(spark, tables).collect()
        assert len(found) == len(set(found)) and set(map(tuple, found)) == plain(posts, known)
