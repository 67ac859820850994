"""Find short benchmark items inside long documents.

An item and the document around it have almost nothing in common as sets, so plain
MinHash cannot find one in the other. Items are therefore partitioned by size, and for
each partition documents are cut into overlapping passages not much longer than its
items: a whole item lies in some passage, and its similarity to that passage has a lower
bound. The number of minimum hashes follows from that bound and the wanted recall.
Candidates are verified exactly, by the share of the item's shingles in the document.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skein.llm.words import pieces, shingles_of, words_of

SHINGLE_WORDS = 5
CONTAINMENT = 0.8
RECALL = 0.999

#: Sizes of the items in a partition differ by this factor at most.
SIZE_STEP = 1.5

#: Items whose hashes are sent to the tasks at once; more are searched in further passes.
ITEMS_PER_PASS = 20_000


@dataclass
class Partition:
    """Items of similar size: their minimum hashes, sorted for each hash function."""

    largest: int
    hashes: list[np.ndarray]
    items: list[np.ndarray]


@dataclass
class ItemIndex:
    """The distinct shingles of each item, and the partitions to search them by."""

    ids: list[int]
    shingles: list[np.ndarray]
    factors: np.ndarray
    partitions: list[Partition]


def hash_count(containment: float, recall: float, size_step: float) -> int:
    """How many minimum hashes find a contained item with this recall.

    A passage is up to 1.5 times as long as the largest item of a partition. So of a
    smallest item and its passage, at least the returned share of hashes agrees.
    """
    held = containment / size_step
    similarity = held / (1.5 + 1 / size_step - held)
    return math.ceil(math.log(1 - recall) / math.log(1 - similarity))


def index_items(
    ids: list[int], texts: pa.Array, containment: float, recall: float, size: int
) -> ItemIndex:
    """Index items; those without words can't be found and are left out."""
    words = words_of(texts)
    hashes, bounds = shingles_of(words.hashes, words.bounds, size)
    sets = [np.unique(hashes[a:b]) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
    filled = sorted((len(s), i) for i, s in enumerate(sets) if len(s))
    shingles = [sets[i] for _, i in filled]
    count = hash_count(containment, recall, SIZE_STEP)
    factors = np.random.default_rng(5).integers(1, 2**63, count, dtype=np.uint64) | np.uint64(1)
    partitions = []
    begin = 0
    while begin < len(filled):
        end = begin
        while end < len(filled) and filled[end][0] <= filled[begin][0] * SIZE_STEP:
            end += 1
        columns, owners = [], []
        for factor in factors:
            least = np.array([(s * factor).min() for s in shingles[begin:end]], dtype=np.uint64)
            order = np.argsort(least, kind="stable")
            columns.append(least[order])
            owners.append(order + begin)
        partitions.append(Partition(filled[end - 1][0], columns, owners))
        begin = end
    return ItemIndex([ids[i] for _, i in filled], shingles, factors, partitions)


def _candidates(index: ItemIndex, hashes: np.ndarray, bounds: np.ndarray) -> set[tuple[int, int]]:
    """Pairs of a text and an item that agree in a minimum hash of some passage."""
    found: set[tuple[int, int]] = set()
    sizes = np.diff(bounds)
    for partition in index.partitions:
        # Passages are two or three steps long and begin at every step.
        step = max(1, partition.largest // 2)
        steps = -(-sizes // step)
        owner = np.repeat(np.arange(len(sizes)), steps)
        place = np.arange(len(owner)) - np.repeat(np.cumsum(steps) - steps, steps)
        begins = bounds[:-1][owner] + place * step
        last = np.append(owner[1:] != owner[:-1], True)
        for factor, values, items in zip(
            index.factors, partition.hashes, partition.items, strict=True
        ):
            least = np.minimum.reduceat(hashes * factor, begins)
            passage = least
            for _ in range(2):
                after = np.append(passage[1:], passage[-1:])
                passage = np.minimum(least, np.where(last, least, after))
            low = np.searchsorted(values, passage, side="left")
            for at in np.flatnonzero(values[np.minimum(low, len(values) - 1)] == passage):
                high = np.searchsorted(values, passage[at], side="right")
                found.update((int(owner[at]), int(i)) for i in items[low[at] : high])
    return found


def _search(texts: pa.Array, index: ItemIndex, containment: float, size: int) -> Iterator[tuple]:
    """(text, item id, containment) of every item found in a text."""
    words = words_of(texts)
    hashes, bounds = shingles_of(words.hashes, words.bounds, size)
    if not len(hashes):
        return
    filled = np.flatnonzero(np.diff(bounds))
    packed = np.append(bounds[:-1][filled], bounds[-1])
    held: dict[int, np.ndarray] = {}
    for text, item in sorted(_candidates(index, hashes, packed)):
        if text not in held:
            held = {text: np.unique(hashes[packed[text] : packed[text + 1]])}
        wanted = index.shingles[item]
        share = float(np.isin(wanted, held[text], assume_unique=True).mean())
        if share >= containment - 1e-9:
            yield int(filled[text]), index.ids[item], share


def find_items(
    documents: DataFrame,
    items: DataFrame,
    containment: float = CONTAINMENT,
    shingle_words: int = SHINGLE_WORDS,
    recall: float = RECALL,
) -> DataFrame:
    """Which documents contain which items: ``doc_id``, ``text_hash``, ``item_id`` and ``share``.

    ``items`` has ``item_id`` and ``text``. An item is found if the document has at least
    this share of its distinct word shingles. Null and empty texts, of either kind, match
    nothing; an item of fewer than ``shingle_words`` words matches only a text
    that consists of the same words. Items are read in passes of a fixed number.
    """
    numbered = (
        items.where("text IS NOT NULL").select("item_id", "text").distinct().orderBy("item_id", "text")
    )
    found = None
    rows: list[tuple[int, str]] = []

    def search(rows: list[tuple[int, str]]) -> DataFrame:
        ids, texts = [r[0] for r in rows], pa.array([r[1] for r in rows], pa.string())
        index = index_items(ids, texts, containment, recall, shingle_words)

        @F.arrow_udf("array<struct<item_id: long, share: double>>")
        def contained(texts: pa.Array) -> pa.Array:
            lists: list[list[dict]] = [[] for _ in range(len(texts))]
            begin = 0
            for piece in pieces(texts):
                for text, item, share in _search(piece, index, containment, shingle_words):
                    lists[begin + text].append({"item_id": item, "share": share})
                begin += len(piece)
            return pa.array(lists, pa.list_(pa.struct([("item_id", pa.int64()), ("share", pa.float64())])))

        return documents.select(
            "doc_id", F.xxhash64("text").alias("text_hash"), F.inline(contained("text"))
        )

    for row in numbered.toLocalIterator():
        rows.append((row["item_id"], row["text"]))
        if len(rows) == ITEMS_PER_PASS:
            part = search(rows)
            found, rows = part if found is None else found.union(part), []
    if rows or found is None:
        part = search(rows)
        found = part if found is None else found.union(part)
    return found


def drop_contaminated(
    documents: DataFrame, items: DataFrame, containment: float = CONTAINMENT
) -> DataFrame:
    """The documents in which no item is found; all columns stay."""
    found = find_items(documents, items, containment).select(
        F.col("doc_id").alias("found_id"), F.col("text_hash").alias("found_hash")
    )
    rows = documents.select(
        F.struct("*").alias("document"),
        F.col("doc_id").alias("own_id"),
        F.xxhash64("text").alias("own_hash"),
    )
    same = F.col("own_id").eqNullSafe(F.col("found_id")) & (F.col("own_hash") == F.col("found_hash"))
    return rows.join(found, same, "left_anti").select("document.*")
