"""Find all documents whose sets of word shingles are alike, and count the links.

A forest of MinHash prefix trees finds the candidates. Each tree sorts documents by a
row of minimum hashes; two documents meet in a tree if they share a prefix of it. Long
prefixes find near copies only, so they are shortened until similar pairs meet in at
least one tree with the wanted recall. Documents that meet form clusters. In a cluster
every pair is compared exactly, block by block, so that a task holds two blocks however
large the cluster is, and only counts leave it, never pairs.

Documents with the same shingles are one class, which is compared once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skein.llm.batches import groups
from skein.llm.words import mix, pieces, shingles_in_pieces, shingles_of, words_of
from skein.operators.graph import connected_components
from skein.session import checkpoint_root

SHINGLE_WORDS = 5
SIMILARITY = 0.8
TREES = 16
LONGEST_PREFIX = 8
RECALL = 0.999

#: A block of a cluster has about this many classes and words; a task compares two blocks.
BLOCK_CLASSES = 1_000
BLOCK_WORDS = 500_000


def prefix_length(similarity: float, trees: int, longest: int, recall: float) -> int:
    """The longest prefix at which pairs of this similarity still meet with this recall."""
    for length in range(longest, 1, -1):
        if 1 - (1 - similarity**length) ** trees >= recall:
            return length
    return 1


def _signatures(texts: pa.Array, size: int, trees: int, length: int) -> pa.StructArray:
    """For each text a hash of its shingles, its number of words and a prefix per tree."""
    words = words_of(texts)
    hashes, bounds = shingles_of(words.hashes, words.bounds, size)
    filled = np.diff(bounds) > 0
    begins = bounds[:-1][filled]
    factors = np.random.default_rng(11).integers(1, 2**63, (trees, length), dtype=np.uint64)
    prefixes = np.zeros((len(begins), trees), dtype=np.uint64)
    sets = np.zeros(len(begins), dtype=np.uint64)
    if len(begins):
        sets = mix(np.add.reduceat(mix(hashes), begins))
        for tree, row in enumerate(factors | np.uint64(1)):
            for factor in row:
                least = np.minimum.reduceat(hashes * factor, begins)
                prefixes[:, tree] = mix(prefixes[:, tree] + least)
    at = pa.array(np.maximum(np.cumsum(filled) - 1, 0), mask=~filled)
    rows = pa.ListArray.from_arrays(
        pa.array(np.arange(0, prefixes.size + 1, trees, dtype=np.int32)),
        pa.array(prefixes.view(np.int64).ravel()),
    )
    return pa.StructArray.from_arrays(
        [pa.array(sets.view(np.int64)).take(at), pa.array(np.diff(words.bounds)), rows.take(at)],
        names=["set_id", "n_words", "prefixes"],
    )


def _alike(texts: pa.Array, left: np.ndarray, right: np.ndarray, size: int, least: float) -> np.ndarray:
    """For each text of ``left`` and of ``right`` (positions), whether their similarity reaches ``least``."""
    hashes, owner = shingles_in_pieces(texts, size)
    _, codes = np.unique(hashes, return_inverse=True)
    order = np.argsort(codes, kind="stable")
    codes, owner = codes[order], owner[order]
    shared = np.zeros((len(left), len(right)), dtype=np.float32)
    sizes = np.zeros(len(texts), dtype=np.float64)
    width = 2048
    for low in range(0, int(codes[-1]) + 1 if len(codes) else 0, width):
        part = slice(*np.searchsorted(codes, [low, low + width]))
        held = np.zeros((len(texts), width), dtype=np.float32)
        held[owner[part], codes[part] - low] = 1
        sizes += held.sum(axis=1)
        shared += held[left] @ held[right].T
    either = sizes[left][:, None] + sizes[right][None, :] - shared
    return shared >= least * either - 1e-6


def _compare(
    batches: Iterator[pa.RecordBatch], size: int, least: float
) -> Iterator[pa.RecordBatch]:
    """Links of the classes in each group of two blocks; rows come sorted by group."""

    def links(group: pa.Table) -> dict[str, np.ndarray]:
        ids, first = np.unique(group["set_id"].to_numpy(), return_index=True)
        group = group.take(pa.array(first))
        copies, block = group["copies"].to_numpy(), group["block"].to_numpy()
        low, high = group["low"][0].as_py(), group["high"][0].as_py()
        left, right = np.flatnonzero(block == low), np.flatnonzero(block == high)
        alike = _alike(group["text"].combine_chunks(), left, right, size, least)
        if low == high:
            np.fill_diagonal(alike, False)
        count = np.zeros(len(ids), dtype=np.int64)
        count[left] = alike @ copies[right]
        nearest = np.arange(len(ids))
        if low != high:
            count[right] = copies[left] @ alike
        # The smallest position that a class is connected to within the group.
        while True:
            before = nearest.copy()
            far = np.where(alike, nearest[right][None, :], len(ids)).min(axis=1, initial=len(ids))
            nearest[left] = np.minimum(nearest[left], far)
            far = np.where(alike, nearest[left][:, None], len(ids)).min(axis=0, initial=len(ids))
            nearest[right] = np.minimum(nearest[right], far)
            nearest = nearest[nearest]
            if (nearest == before).all():
                break
        return {"set_id": ids, "n_links": count, "linked_to": ids[nearest]}

    for group in groups(batches, ["cluster", "low", "high"]):
        yield pa.RecordBatch.from_pydict(links(group))


def similar_documents(
    documents: DataFrame,
    similarity: float = SIMILARITY,
    shingle_words: int = SHINGLE_WORDS,
    recall: float = RECALL,
) -> DataFrame:
    """One row per document: its class of similar ones and its number of links.

    ``n_links`` counts the other documents whose similarity reaches the bound, copies
    included; documents linked through others share a class. ``class_id`` is the smallest
    ``doc_id`` of the class, and ``is_first`` marks the document that has it (by text hash
    among equal ids). A text of fewer than ``shingle_words`` words is one shingle. A null
    text or one without words has no links and is a class of its own.
    """
    length = prefix_length(similarity, TREES, LONGEST_PREFIX, recall)
    checkpoint_root(documents.sparkSession)

    @F.arrow_udf("set_id long, n_words long, prefixes array<long>")
    def sign(texts: pa.Array) -> pa.Array:
        parts = [_signatures(p, shingle_words, TREES, length) for p in pieces(texts)]
        return pa.concat_arrays(parts or [_signatures(texts, shingle_words, TREES, length)])

    signed = (
        documents.select("doc_id", F.xxhash64("text").alias("text_hash"), sign("text").alias("s"))
        .select("doc_id", "text_hash", "s.*")
        .checkpoint()
    )
    document = F.struct("doc_id", "text_hash")
    classes = (
        signed.where("set_id IS NOT NULL")
        .groupBy("set_id")
        .agg(
            F.count("*").alias("copies"),
            F.min(document).alias("first"),
            F.min(F.struct("doc_id", "text_hash", "n_words", "prefixes")).alias("s"),
        )
    )
    clusters = _clusters(classes.select("set_id", "s.prefixes"))
    linked = _linked_classes(documents, classes, clusters, similarity, shingle_words).checkpoint()

    joined = connected_components(linked.where("set_id <> linked_to"), "set_id", "linked_to")
    per_class = (
        classes.select("set_id", "copies", "first")
        .join(joined.select(F.col("id").alias("set_id"), "component"), "set_id", "left")
        .join(linked.groupBy("set_id").agg(F.sum("n_links").alias("others")), "set_id", "left")
        .withColumn("component", F.coalesce("component", "set_id"))
    )
    firsts = per_class.groupBy("component").agg(F.min("first").alias("class_first"))
    results = per_class.join(firsts, "component").select(
        "set_id",
        "class_first",
        (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
    )
    alone = F.col("class_first").isNull()
    return signed.join(results, "set_id", "left").select(
        "doc_id",
        F.when(alone, F.col("doc_id")).otherwise(F.col("class_first.doc_id")).alias("class_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        (alone | document.eqNullSafe(F.col("class_first"))).alias("is_first"),
        "text_hash",
    )


def _clusters(classes: DataFrame) -> DataFrame:
    """Classes that share a prefix in some tree, directly or through others: set_id, cluster."""
    nodes = classes.select("set_id", F.posexplode("prefixes").alias("tree", "prefix"))
    crowded = (
        nodes.groupBy("tree", "prefix")
        .agg(F.min("set_id").alias("lowest"), F.max("set_id").alias("highest"))
        .where("lowest <> highest")
        .select("tree", "prefix", "lowest")
    )
    edges = nodes.join(crowded, ["tree", "prefix"]).where("set_id <> lowest")
    found = connected_components(edges.select("set_id", "lowest"), "set_id", "lowest")
    return found.select(F.col("id").alias("set_id"), F.col("component").alias("cluster"))


def _linked_classes(
    documents: DataFrame, classes: DataFrame, clusters: DataFrame, least: float, size: int
) -> DataFrame:
    """Exact links within clusters: set_id, n_links and a class that it is linked to, or itself."""
    members = clusters.join(classes, "set_id").select("set_id", "cluster", "copies", "first", "s.n_words")
    blocks = members.groupBy("cluster").agg(
        F.greatest(
            F.ceil(F.count("*") / BLOCK_CLASSES), F.ceil(F.sum("n_words") / BLOCK_WORDS)
        ).alias("blocks")
    )
    placed = (
        members.join(blocks, "cluster")
        .withColumn("block", F.expr("pmod(xxhash64(set_id), blocks)"))
        .select(
            "set_id", "cluster", "copies", "block", "blocks",
            F.col("first.doc_id").alias("member_id"),
            F.col("first.text_hash").alias("member_hash"),
        )
    )
    texts = documents.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    same = F.col("doc_id").eqNullSafe(F.col("member_id")) & (F.col("text_hash") == F.col("member_hash"))
    pairs = (
        texts.join(placed, same)
        .withColumn("other", F.explode(F.expr("sequence(0L, blocks - 1)")))
        .select(
            "cluster",
            F.least("block", "other").alias("low"),
            F.greatest("block", "other").alias("high"),
            "set_id", "copies", "block", "text",
        )
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _compare(batches, size, least)

    keys = ["cluster", "low", "high"]
    return (
        pairs.repartition(*keys)
        .sortWithinPartitions(*keys)
        .mapInArrow(compare, "set_id long, n_links long, linked_to long")
    )


def drop_similar(documents: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """The documents without those that are similar to an earlier one of their class.

    The document with the smallest id of each class stays, once if its row repeats.
    """
    first = (
        similar_documents(documents, similarity)
        .where("is_first")
        .select(F.col("doc_id").alias("first_id"), F.col("text_hash").alias("first_hash"))
        .distinct()
    )
    rows = documents.select(
        F.struct("*").alias("document"),
        F.col("doc_id").alias("own_id"),
        F.xxhash64("text").alias("own_hash"),
    )
    same = F.col("own_id").eqNullSafe(F.col("first_id")) & (F.col("own_hash") == F.col("first_hash"))
    return (
        rows.join(first, same, "left_semi")
        .dropDuplicates(["own_id", "own_hash"])
        .select("document.*")
    )
