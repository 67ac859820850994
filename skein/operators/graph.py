"""Iterative graph jobs over post and mention relations.

Each algorithm keeps its state as a DataFrame and runs join/aggregate rounds until
it has converged. State is checkpointed every round to the session's
reliable checkpoint folder, which cuts the lineage (plans stay small) and lets a
round that loses an executor recompute from the last checkpoint instead of from
the raw input. The only values brought to the driver are per-round scalars for
the convergence test.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skein.session import checkpoint_root


def _checkpoint(df: DataFrame) -> DataFrame:
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def pagerank(
    edges: DataFrame,
    src: str = "src",
    dst: str = "dst",
    weight: str = "weight",
    damping: float = 0.85,
    tolerance: float = 1e-7,
) -> DataFrame:
    """Stationary weighted PageRank; rank mass of nodes without out-edges is spread evenly.

    ``rank(v) = (1-d)/N + d * (sum_{u->v} rank(u) * w(u,v) / W(u) + dangling / N)``.
    Iterates until no rank changes by more than ``tolerance`` of itself.
    """
    e = edges.select(F.col(src).alias("src"), F.col(dst).alias("dst"), F.col(weight).cast("double").alias("w"))
    out_weight = e.groupBy("src").agg(F.sum("w").alias("total"))
    ids = e.select(F.col("src").alias("id")).union(e.select(F.col("dst").alias("id"))).distinct()
    has_out = out_weight.select(F.col("src").alias("id"), F.lit(True).alias("has_out"))
    # The rounds shuffle numbers of nodes, which take less room than their ids.
    nodes = _checkpoint(
        ids.join(has_out, "id", "left").select(
            "id", F.coalesce("has_out", F.lit(False)).alias("has_out"), F.monotonically_increasing_id().alias("node")
        )
    )
    n = nodes.count()
    if n == 0:
        return nodes.select("id", F.lit(None).cast("double").alias("rank"))
    # Spread by both ends, so that the edges of one busy source are in many tasks.
    share = _checkpoint(
        e.join(out_weight, "src")
        .join(nodes.select(F.col("id").alias("src"), F.col("node").alias("from")), "src")
        .join(nodes.select(F.col("id").alias("dst"), F.col("node").alias("to")), "dst")
        .select(F.col("from").alias("src"), F.col("to").alias("dst"), (F.col("w") / F.col("total")).alias("p"))
        .repartition("src", "dst")
    )
    ranks = _checkpoint(nodes.select("node", "has_out", F.lit(1.0 / n).alias("rank")).repartition("node"))
    dangling = ranks.where(~F.col("has_out")).agg(F.sum("rank")).first()[0] or 0.0
    while True:
        base = (1.0 - damping) / n + damping * dangling / n
        contrib = (
            share.join(ranks.select(F.col("node").alias("src"), "rank"), "src")
            .groupBy(F.col("dst").alias("node"))
            .agg(F.sum(F.col("rank") * F.col("p")).alias("c"))
        )
        updated = F.lit(base) + F.lit(damping) * F.coalesce("c", F.lit(0.0))
        new = ranks.join(contrib, "node", "left").select(
            "node", "has_out", updated.alias("rank"), F.abs(updated / F.col("rank") - 1).alias("change")
        )
        new = _checkpoint(new)
        # One pass gives both the change and the next round's dangling mass.
        stats = new.agg(F.max("change"), F.sum(F.when(~F.col("has_out"), F.col("rank")))).first()
        change, dangling = stats[0] or 0.0, stats[1] or 0.0
        ranks = new.drop("change")
        if change < tolerance:
            break
    return nodes.join(ranks, "node").select("id", "rank")


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Undirected connected components; a component is named by its smallest id.

    Alternates the large-star and small-star rounds of Kiveris et al.,
    "Connected Components in MapReduce and Beyond" (SoCC 2014), which converge
    in O(log^2 n) rounds whatever the graph's diameter. Every round is a
    grouped ``min`` and a join on the node id. Returns (id, component, size).
    """
    e = (
        edges.select(F.least(src, dst).alias("a"), F.greatest(src, dst).alias("b"))
        .where(F.col("a").isNotNull() & (F.col("a") != F.col("b")))
        .distinct()
    )
    nodes = edges.select(F.col(src).alias("id")).union(edges.select(F.col(dst).alias("id"))).where(
        F.col("id").isNotNull()
    ).distinct()
    e = _checkpoint(e)
    signature = None
    while True:
        e = _checkpoint(_small_star(_large_star(e)))
        stats = e.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        current = (stats[0], stats[1])
        if current == signature:
            break
        signature = current
    # Converged: every edge joins a node to its component's smallest id.
    label = e.groupBy(F.col("b").alias("id")).agg(F.min("a").alias("component"))
    labelled = nodes.join(label, "id", "left").select("id", F.coalesce("component", "id").alias("component"))
    sizes = labelled.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return labelled.join(sizes, "component").select("id", "component", "size")


def _both_ways(e: DataFrame) -> DataFrame:
    return e.select(F.col("a").alias("u"), F.col("b").alias("v")).union(
        e.select(F.col("b").alias("u"), F.col("a").alias("v"))
    )


def _large_star(e: DataFrame) -> DataFrame:
    # Every neighbour larger than u is linked to the smallest node of u's closed neighbourhood.
    d = _both_ways(e)
    smallest = d.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    linked = d.where(F.col("v") > F.col("u")).join(smallest, "u").select(F.col("v").alias("x"), F.col("m").alias("y"))
    return linked.select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).where(
        F.col("a") != F.col("b")
    ).distinct()


def _small_star(e: DataFrame) -> DataFrame:
    # u and its smaller neighbours are linked to the smallest of them.
    d = _both_ways(e).where(F.col("v") < F.col("u"))
    smallest = d.groupBy("u").agg(F.min("v").alias("m"))
    members = d.select("u", F.col("v").alias("x")).union(d.select("u", F.col("u").alias("x")))
    linked = members.join(smallest, "u").select("x", F.col("m").alias("y"))
    return linked.select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).where(
        F.col("a") != F.col("b")
    ).distinct()


def chain_depth(parents: DataFrame) -> DataFrame:
    """Depth and root of every node of a forest given (id, parent) with unique ids.

    Pointer jumping: each round replaces a node's pointer by its pointer's
    pointer and adds up the hops, so a chain of length L resolves in log2(L)
    rounds. Nodes that never reach a root lie on or below a cycle and get null
    depth and root. Returns (id, depth, root_id).
    """
    state = _checkpoint(
        parents.select(
            "id",
            F.col("parent").alias("ptr"),
            F.when(F.col("parent").isNull(), 0).otherwise(1).alias("hops"),
            F.when(F.col("parent").isNull(), F.col("id")).alias("root"),
        )
    )
    remaining = state.where(F.col("root").isNull()).count()
    while True:
        if remaining == 0:
            break
        target = state.select(
            F.col("id").alias("ptr"),
            F.col("ptr").alias("ptr2"),
            F.col("hops").alias("hops2"),
            F.col("root").alias("root2"),
        )
        active = state.where(F.col("root").isNull())
        done = state.where(F.col("root").isNotNull())
        advanced = active.join(target, "ptr", "left").select(
            "id",
            F.col("ptr2").alias("ptr"),
            (F.col("hops") + F.coalesce("hops2", F.lit(0))).alias("hops"),
            F.col("root2").alias("root"),
        )
        state = _checkpoint(done.unionByName(advanced))
        still = state.where(F.col("root").isNull()).count()
        if still == remaining:
            break
        remaining = still
    return state.select(
        "id",
        F.when(F.col("root").isNotNull(), F.col("hops")).cast("int").alias("depth"),
        F.col("root").alias("root_id"),
    )
