"""The tree of all beginnings that conversations share.

Every distinct sequence of first turns is a node; the root is the empty sequence. A
model that reads each node once, instead of each conversation, saves the tokens of the
repeats, and the leaves are the conversations that no other one continues.

A prefix is named by a hash chained from turn to turn, so a conversation of n turns
costs n short rows, and no list of turns is ever held in memory. Identical conversations
are first collapsed into one sequence with a weight. Only distinct sequences are then
spread over their prefixes, so thousands of copies cost as much as one. Everything on a
node is a sum or minimum over these, combined before the shuffle.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skein.session import run_folder

#: Ids joined in one row before the list of a sequence is hashed from such rows.
_IDS_PER_BLOCK = 4096
#: Copies of each branching node in the lookup of parents, to spread a node with many children.
_SALTS = 8
_ROOT = bytes(16)
_WORDS = r"[^\x20\x09-\x0D]+"

_STEPS = pa.schema(
    [
        ("conv_id", pa.int64()),
        ("depth", pa.int64()),
        ("parent", pa.binary()),
        ("node", pa.binary()),
        ("before", pa.int64()),
        ("reached", pa.int64()),
        ("is_last", pa.bool_()),
    ]
)


def _turn_name(role: Column, text: Column) -> Column:
    """16 bytes that name a turn; the length keeps role and text apart."""
    joined = F.concat(F.length(role).cast("string"), F.lit(":"), role, text)
    return F.unhex(F.md5(joined))


def _steps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every prefix of every conversation, from turns sorted by conversation and place.

    ``before`` and ``reached`` count the words up to the last turn, without and with it.
    A row waits until the next one shows whether its conversation goes on.
    """
    waiting: tuple | None = None
    for batch in batches:
        done = []
        columns = (batch.column(name).to_pylist() for name in ("conv_id", "turn_name", "words"))
        for conv, name, words in zip(*columns, strict=True):
            if waiting is None or waiting[0] != conv:
                if waiting:
                    done.append((*waiting, True))
                waiting = (conv, 0, None, _ROOT, 0, 0)
            if name is None:
                continue
            done.append((*waiting, False))
            _, depth, _, parent, _, reached = waiting
            node = hashlib.blake2b(parent + name, digest_size=16).digest()
            waiting = (conv, depth + 1, parent, node, reached, reached + words)
        yield _step_batch(done)
    if waiting:
        yield _step_batch([(*waiting, True)])


def _step_batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else [[] for _ in _STEPS]
    return pa.record_batch([pa.array(c, f.type) for c, f in zip(columns, _STEPS, strict=True)], schema=_STEPS)


def _hash_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The SHA-256 of each node's id list, fed block by block in order."""
    open_node, running = None, None
    for batch in batches:
        nodes, hashes = [], []
        for node, ids in zip(batch.column("node").to_pylist(), batch.column("ids").to_pylist(), strict=True):
            if node == open_node:
                running.update(b"," + ids.encode())
                continue
            if running:
                nodes.append(open_node)
                hashes.append(running.hexdigest())
            open_node, running = node, hashlib.sha256(ids.encode())
        yield pa.record_batch([pa.array(nodes, pa.binary()), pa.array(hashes, pa.string())], names=["node", "ends_sha256"])
    if running:
        yield pa.record_batch([[open_node], [running.hexdigest()]], names=["node", "ends_sha256"])


def _stored(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def prefix_steps(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """A row for each conversation and number of first turns, named by the hash of these turns."""
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    words = F.regexp_count(text, F.lit(_WORDS)).cast("long")
    rows = turns.select("conv_id", "turn", _turn_name(role, text).alias("turn_name"), words.alias("words"))
    if conversations is not None:
        nothing = F.lit(None)
        ids = conversations.select("conv_id").distinct()
        rows = rows.unionByName(
            ids.select("conv_id", nothing.cast("long").alias("turn"), nothing.cast("binary").alias("turn_name"), F.lit(0).cast("long").alias("words"))
        )
    ordered = rows.where(F.col("conv_id").isNotNull()).repartition("conv_id").sortWithinPartitions("conv_id", "turn", "turn_name")
    return ordered.mapInArrow(_steps, "conv_id long, depth long, parent binary, node binary, before long, reached long, is_last boolean")


def end_lists(steps: DataFrame) -> DataFrame:
    """For each whole sequence, the hash of the ids of the conversations that equal it.

    Ids are joined in blocks by tasks of their own, so only short rows of a sequence with
    very many copies meet in one task.
    """
    block = F.floor(F.col("conv_id") / F.lit(_IDS_PER_BLOCK)).alias("block")
    ids = F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids")
    blocks = steps.where("is_last").groupBy("node", block).agg(ids)
    ordered = blocks.repartition("node").sortWithinPartitions("node", "block")
    return ordered.mapInArrow(_hash_lists, "node binary, ends_sha256 string")


def conversation_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per node of the tree of shared beginnings.

    ``turns`` has ``conv_id`` (a whole number), ``turn``, ``role`` and ``text``; the order
    is that of ``turn``, null first. ``conversations`` may name ids that have no turns.
    Null roles and texts are empty, rows without ``conv_id`` are left out, and repeated
    rows are turns of their own. Turns with the same number are ordered by a hash of their
    content. No conversations give no rows; other columns are ignored.

    Returns ``conv_id`` (the smallest that begins so), ``depth``, ``parent_conv_id``,
    ``n_convs``, ``n_children``, ``n_leaves``, ``saved_tokens`` (words that reading each
    node of the subtree once saves) and ``ends_sha256`` (of the ids that end here).
    """
    spark = turns.sparkSession
    run = run_folder(spark, "conversation_tree")
    steps = _stored(prefix_steps(turns, conversations), f"{run}/steps")

    whole = steps.where("is_last").groupBy("node")
    sequences = whole.agg(
        F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("weight"), F.max("reached").alias("total")
    )
    # The prefixes of one conversation for each distinct sequence.
    prefixes = _stored(
        steps.drop("is_last", "reached").join(sequences.withColumnRenamed("node", "sequence"), "conv_id"),
        f"{run}/prefixes",
    )
    inner = prefixes.where(F.col("node") != F.col("sequence")).select(F.col("node").alias("sequence")).distinct()
    leaves = prefixes.select("sequence").distinct().join(inner, "sequence", "left_anti")

    # The smallest member owns a node. Once a sequence owns a node, it owns all further ones on
    # its path, so the words before its first own node tell which it is the one to count. A
    # sequence that others continue may own none.
    owners = prefixes.groupBy("node", "parent", "depth", "before").agg(F.min("conv_id").alias("conv_id"))
    owners = _stored(owners, f"{run}/owners")
    first_own = owners.groupBy("conv_id").agg(F.min("before").alias("own_before"), F.min("depth").alias("own_depth"))
    read_once = F.col("total") - F.greatest("before", F.coalesce("own_before", "total"))
    sums = (
        prefixes.join(first_own, "conv_id", "left")
        .join(leaves.withColumn("is_leaf", F.lit(1)), "sequence", "left")
        .groupBy("node")
        .agg(
            F.sum("weight").alias("n_convs"),
            F.coalesce(F.sum("is_leaf"), F.lit(0)).alias("n_leaves"),
            F.sum(F.col("weight") * (F.col("total") - F.col("before")) - read_once).alias("saved_tokens"),
        )
    )
    children = owners.where(F.col("parent").isNotNull()).groupBy(F.col("parent").alias("node")).agg(
        F.count(F.lit(1)).alias("n_children")
    )
    nodes = (
        owners.join(sums, "node")
        .join(children, "node", "left")
        .join(end_lists(steps), "node", "left")
        .join(first_own.select("conv_id", "own_depth"), "conv_id")
    )
    return _with_parents(_stored(nodes, f"{run}/nodes")).select(
        "conv_id",
        "depth",
        "parent_conv_id",
        "n_convs",
        F.coalesce("n_children", F.lit(0)).cast("long").alias("n_children"),
        F.col("n_leaves").cast("long").alias("n_leaves"),
        "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )


def _with_parents(nodes: DataFrame) -> DataFrame:
    """Add the owner of each node's parent.

    It is the node's own one, but for the first node that a sequence owns. Only those are
    looked up, among the nodes where a sequence ends or parts from others.
    """
    branching = nodes.where("n_children > 1 OR n_children = 1 AND ends_sha256 IS NOT NULL")
    looked_up = F.when(F.col("depth") == F.col("own_depth"), F.col("parent"))
    salt = F.pmod(F.xxhash64("node"), F.lit(_SALTS))
    parents = branching.select(
        F.col("node").alias("_parent"),
        F.col("conv_id").alias("_owner"),
        F.explode(F.array(*[F.lit(salt).cast("long") for salt in range(_SALTS)])).alias("_salt"),
    )
    found = nodes.withColumns({"_parent": looked_up, "_salt": salt}).join(parents, ["_parent", "_salt"], "left")
    own = F.when(F.col("depth") > F.col("own_depth"), F.col("conv_id"))
    return found.withColumn("parent_conv_id", F.coalesce("_owner", own))
