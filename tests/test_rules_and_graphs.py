"""Rule matching edge cases, and graph jobs against brute-force answers."""

from __future__ import annotations

import re
from collections import defaultdict
from pathlib import Path

import pytest

from skein import schemas
from skein.operators import graph, rules
from skein.plans import catalog
from skein.session import checkpoint_root


def _posts(spark, rows):
    # Made-up posts: (id, text, hashtags, coordinates, place_id, media_keys).
    data = [
        {
            "id": i,
            "text": t,
            "entities": {"hashtags": [{"tag": h} for h in tags]} if tags is not None else None,
            "geo": {"coordinates": {"coordinates": c}, "place_id": p} if (c is not None or p is not None) else None,
            "attachments": {"media_keys": m} if m is not None else None,
        }
        for i, t, tags, c, p, m in rows
    ]
    return spark.createDataFrame(data, schemas.POST)


def _rules(spark, rows):
    return spark.createDataFrame(rows, schemas.FILTER_RULE)


def test_whole_word_any_case(spark):
    posts = _posts(
        spark,
        [
            ("1", "Sport!", None, None, None, None),
            ("2", "love #sport", None, None, None, None),
            ("3", "transport news", None, None, None, None),
            ("4", "sports day", None, None, None, None),
            ("5", "Café SPORT", None, None, None, None),
        ],
    )
    r = _rules(spark, [("r1", "sport", "sport", ["sport"], None, False, False)])
    media = spark.createDataFrame([], "media_key string, type string")
    got = sorted(row.id for row in rules.match_rules(posts, r, media).collect())
    assert got == ["1", "2", "5"]


def test_all_terms_must_hold(spark):
    posts = _posts(
        spark,
        [
            ("1", "tram stop", None, None, None, ["m1"]),
            ("2", "tram stop", None, None, None, ["m2"]),
            ("3", "tram", ["Matchday"], [1.0, 2.0], None, None),
            ("4", "no", ["matchday"], None, "p1", None),
            ("5", "no", None, None, None, None),
        ],
    )
    r = _rules(
        spark,
        [
            ("img", "tram has:images", "tram", ["tram"], None, False, True),
            ("tag", "#matchday has:geo", "md", None, ["MATCHDAY"], True, False),
            ("geo", "has:geo", "located", None, None, True, False),
        ],
    )
    media = spark.createDataFrame(
        [("m1", "photo"), ("m2", "video")], "media_key string, type string"
    )
    got = sorted(tuple(row) for row in rules.match_rules(posts, r, media).select("id", "rule_id").collect())
    assert got == [("1", "img"), ("3", "geo"), ("3", "tag"), ("4", "geo"), ("4", "tag")]


def test_copies_of_a_post_never_match_together(spark):
    posts = _posts(
        spark,
        [
            ("1", "tram stop", None, None, None, None),
            ("1", "bus stop", None, None, None, ["m1"]),
            ("2", "tram stop", None, None, None, ["m1", "m2"]),
        ],
    )
    r = _rules(spark, [("r", "tram has:images", "tram", ["tram"], None, False, True)])
    media = spark.createDataFrame([("m1", "photo"), ("m2", "photo")], "media_key string, type string")
    assert [row.id for row in rules.match_rules(posts, r, media).collect()] == ["2"]


def test_many_rules(spark):
    posts = _posts(
        spark,
        [
            ("1", "word7 and WORD1499!", None, None, None, None),
            ("2", None, ["tag3"], None, None, None),
            ("3", "word70", None, None, None, None),
        ],
    )
    r = _rules(
        spark,
        [(f"w{i}", "", f"t{i}", [f"word{i}"], None, None, None) for i in range(1500)]
        + [("h3", "", None, None, ["TAG3"], None, None), ("all", "", "any", None, None, None, None)],
    )
    media = spark.createDataFrame([], "media_key string, type string")
    got = sorted(tuple(row)[:2] for row in rules.match_rules(posts, r, media).collect())
    assert got == [("1", "all"), ("1", "w1499"), ("1", "w7"), ("2", "all"), ("2", "h3"), ("3", "all"), ("3", "w70")]


def test_rules_agree_with_checking_every_pair(spark, odd):
    pages = spark.read.parquet(f"{odd}/search_pages.parquet").collect()
    terms = spark.read.parquet(f"{odd}/filter_rules.parquet").collect()
    photos = {m.media_key for p in pages for m in (p.includes and p.includes.media) or [] if m and m.type == "photo"}

    def holds(post, rule):
        text, geo = post.text or "", post.geo
        tags = {h.tag.lower() for h in (post.entities and post.entities.hashtags) or [] if h and h.tag}
        keys = (post.attachments and post.attachments.media_keys) or []
        located = geo and (geo.place_id is not None or (geo.coordinates and geo.coordinates.coordinates is not None))
        return (
            all(re.search(rf"(?<!\w){re.escape(w)}(?!\w)", text, re.IGNORECASE) for w in rule.words or [])
            and all(h.lower() in tags for h in rule.hashtags or [])
            and (not rule.has_geo or located)
            and (not rule.has_images or any(k in photos for k in keys))
        )

    expected = {(post.id, r.rule_id, r.tag) for p in pages for post in p.data or [] if post for r in terms if holds(post, r)}
    assert {tuple(row) for row in catalog.match_rules(spark, odd).collect()} == expected


def test_search_window_bounds(spark):
    from pyspark.sql import functions as F

    df = spark.createDataFrame(
        [("2026-03-30T00:00:00.000Z",), ("2026-03-23T00:00:00.000Z",), ("2026-03-23T00:00:00.001Z",), ("bad",)],
        "created_at string",
    )
    flags = [r[0] for r in df.select(rules.within_days(F.col("created_at"), "2026-03-30T00:00:00Z", 7)).collect()]
    assert flags == [True, False, True, False]


def _components_brute(edges):
    adj = defaultdict(set)
    for a, b in edges:
        adj[a].add(b)
        adj[b].add(a)
    comp = {}
    for start in sorted(adj):
        if start in comp:
            continue
        stack, seen = [start], {start}
        while stack:
            v = stack.pop()
            for w in adj[v]:
                if w not in seen:
                    seen.add(w)
                    stack.append(w)
        label = min(seen)
        for v in seen:
            comp[v] = (label, len(seen))
    return comp


def test_components_match_brute_force(spark, medium):
    edges = catalog.mention_graph(spark, medium).collect()
    want = _components_brute([(e.author_id, e.mentioned_id) for e in edges])
    got = {r.id: (r.component, r.size) for r in catalog.mention_communities(spark, medium).collect()}
    assert got == want


def test_components_of_a_long_chain(spark):
    # A path much longer than the round count of label propagation would allow.
    ids = [f"n{i:04d}" for i in range(300)]
    edges = spark.createDataFrame(list(zip(ids[1:], ids[:-1])), "src string, dst string")
    got = {r.component for r in graph.connected_components(edges).collect()}
    assert got == {"n0000"}


def _pagerank_brute(edges, damping=0.85, rounds=500):
    nodes = sorted({a for a, _, _ in edges} | {b for _, b, _ in edges})
    out = defaultdict(float)
    for a, _, w in edges:
        out[a] += w
    n = len(nodes)
    rank = {v: 1.0 / n for v in nodes}
    for _ in range(rounds):
        dangling = sum(rank[v] for v in nodes if out[v] == 0)
        new = {v: (1 - damping) / n + damping * dangling / n for v in nodes}
        for a, b, w in edges:
            new[b] += damping * rank[a] * w / out[a]
        rank = new
    return rank


def test_pagerank_matches_power_iteration(spark, small):
    edges = catalog.mention_graph(spark, small).collect()
    want = _pagerank_brute([(e.author_id, e.mentioned_id, e.edges) for e in edges])
    got = {r.id: r.rank for r in catalog.mention_influence_rank(spark, small).collect()}
    assert set(got) == set(want)
    assert sum(got.values()) == pytest.approx(1.0, abs=1e-6)
    for k, v in want.items():
        assert got[k] == pytest.approx(v, rel=1e-4)


def test_rank_rounds_do_not_carry_ids(spark):
    def stored():
        folder = Path(checkpoint_root(spark).removeprefix("file:"))
        return sum(p.stat().st_size for p in folder.glob("**/rdd-*/part-*"))

    # Long ids that hardly compress.
    node = "concat_ws('', transform(sequence(1, 80), k -> sha2(concat_ws('-', {}, k), 256)))"
    edges = spark.range(100).selectExpr(
        f"{node.format('id')} AS src", f"explode(array({node.format('id * 7 % 50')}, {node.format('id + 1')})) AS dst", "1L AS weight"
    )
    before = stored()
    assert graph.pagerank(edges, tolerance=0.05).count() == 101
    # The ids are 0.5 MB before compression, stored once and not in each round.
    assert 200_000 < stored() - before < 1_000_000


def test_reply_depth_with_chain_and_cycle(spark):
    parents = spark.createDataFrame(
        [("a", None), ("b", "a"), ("c", "b"), ("d", "c"), ("x", "y"), ("y", "x"), ("z", "x")],
        "id string, parent string",
    )
    got = {r.id: (r.depth, r.root_id) for r in graph.chain_depth(parents).collect()}
    assert got == {
        "a": (0, "a"),
        "b": (1, "a"),
        "c": (2, "a"),
        "d": (3, "a"),
        "x": (None, None),
        "y": (None, None),
        "z": (None, None),
    }
