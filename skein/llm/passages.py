"""Find passages that documents share, word for word or nearly so.

Documents are reduced to seeds: runs of a few words chosen so that any longer shared run
contains a common one. All documents that share a seed are paired. A seed at more than
MANY_PLACES is too frequent for that: longer runs of such seeds take its place, up to about
the length of a passage. What is still frequent then are copies in great number, each
paired with the first one, spread over many tasks. The seeds that two documents share
are chained in the order of both texts. A Fenwick tree finds the best predecessor of
each, and gaps cost. The texts around each chain are then aligned to find where the
passage begins and ends and how much of it agrees.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skein.llm.batches import groups
from skein.llm.first_places import join_count, join_first
from skein.llm.words import Words, pieces, shingles_of, words_of
from skein.session import checkpoint_root, run_folder

#: Short and dense enough that passages of 60 words with every seventh one changed share two
#: in 19 of 20 cases.
SEED_WORDS = 5
#: Of each so many neighbouring seeds one is kept at least.
SEED_WINDOW = 10
#: Documents are all paired by a seed, or a run of seeds, that is found at so many places at most.
MANY_PLACES = 16
#: Lengths of the runs that replace more frequent seeds; eight seeds span some 45 words.
RUN_LENGTHS = (3, 8)

LEAST_WORDS = 40
LEAST_AGREEMENT = 0.8

#: In characters: what a shared seed is worth, and what each character between seeds costs.
SEED_WORTH = 40.0
GAP_COST = 0.05

#: Characters before and after a chain in which the passage may go on.
MARGIN = 250
#: Words without agreement that end a passage.
LONGEST_BREAK = 12

_ALIGN_WORDS = 3


def select_seeds(texts: pa.Array) -> pa.ListArray:
    """For each text its seeds: hash, of 40 bits to be short, and place, in code points.

    A seed is a run of SEED_WORDS words whose hash is the least of SEED_WINDOW runs in a
    row. Shorter texts have none.
    """
    words = words_of(texts)
    hashes, bounds = shingles_of(words.hashes, words.bounds, SEED_WORDS)
    chosen = np.zeros(len(hashes), dtype=bool)
    if len(hashes) >= SEED_WINDOW:
        runs = np.lib.stride_tricks.sliding_window_view(hashes, SEED_WINDOW)
        least = runs.argmin(axis=1) + np.arange(len(runs))
        owner = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
        inside = owner[: len(runs)] == owner[SEED_WINDOW - 1 :]
        chosen[least[inside]] = True
    places = np.flatnonzero(chosen)
    owner = np.searchsorted(bounds, places, side="right") - 1
    chars = np.cumsum((words.data & 0xC0) != 0x80)
    text_begins = np.concatenate(([0], chars))[words.edges[:-1]]
    first_word = places - bounds[owner] + words.bounds[owner]
    at = chars[words.starts[first_word]] - 1 - text_begins[owner] if len(places) else places
    found = pa.StructArray.from_arrays(
        [pa.array((hashes[places].view(np.uint64) >> np.uint64(24)).view(np.int64)), pa.array(at.astype(np.int32))], names=["seed", "at"]
    )
    return pa.ListArray.from_arrays(
        pa.array(np.searchsorted(places, bounds).astype(np.int32)), found
    )


class FenwickMax:
    """The greatest value, and its owner, among all places up to one; values only grow."""

    def __init__(self, size: int):
        self.best = [(0.0, -1)] * (size + 1)

    def raise_to(self, place: int, value: float, owner: int) -> None:
        place += 1
        while place < len(self.best):
            if value > self.best[place][0]:
                self.best[place] = (value, owner)
            place += place & -place

    def greatest_before(self, place: int) -> tuple[float, int]:
        found = (0.0, -1)
        while place > 0:
            found = max(found, self.best[place])
            place -= place & -place
        return found


def chain(xs: list[int], ys: list[int]) -> list[list[int]]:
    """Collinear chains of the points (x, y), best first; each point is in one at most.

    In a chain both x and y increase. A chain is worth SEED_WORTH for each point, less
    GAP_COST for each step between neighbours in x and in y.
    """
    order = sorted(range(len(xs)), key=lambda i: (xs[i], -ys[i]))
    ranks = sorted(set(ys))
    # Values in the tree are relative: the gap to a later point is taken off on reading.
    offset = GAP_COST * (max(xs) + max(ys) + 2)
    tree = FenwickMax(len(ranks))
    worth, before = [0.0] * len(xs), [-1] * len(xs)
    for i in order:
        rank = bisect_left(ranks, ys[i])
        best, owner = tree.greatest_before(rank)
        gain = best - offset - GAP_COST * (xs[i] + ys[i]) if owner >= 0 else 0.0
        if gain > 0:
            before[i] = owner
        worth[i] = SEED_WORTH + max(0.0, gain)
        tree.raise_to(rank, worth[i] + GAP_COST * (xs[i] + ys[i]) + offset, i)
    used = [False] * len(xs)
    chains = []
    for i in sorted(order, key=lambda i: -worth[i]):
        found = []
        while i >= 0 and not used[i]:
            used[i] = True
            found.append(i)
            i = before[i]
        if len(found) > 1:
            chains.append(found[::-1])
    return chains


def _chain_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Chains of the seeds shared by each two documents; rows come sorted by document pair."""
    names = ["doc_id", "other_id", "begin", "end", "other_begin", "other_end"]
    rows: list[tuple] = []
    schema = pa.schema([(name, pa.int64()) for name in names])
    for group in groups(batches, ["doc_id", "other_id"]):
        points = set(zip(group["at"].to_pylist(), group["other_at"].to_pylist(), strict=True))
        if len(points) < 2:
            continue
        xs, ys = map(list, zip(*sorted(points), strict=True))
        pair = group["doc_id"][0].as_py(), group["other_id"][0].as_py()
        for found in chain(xs, ys):
            rows.append((*pair, xs[found[0]], xs[found[-1]], ys[found[0]], ys[found[-1]]))
        if len(rows) >= 10_000:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows, strict=True)], schema=schema)
            rows = []
    if rows:
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows, strict=True)], schema=schema)


def align(lefts: pa.Array, rights: pa.Array) -> list[list[tuple[int, int, int, int, int, float]]]:
    """The passages that each two texts share: borders in both, words, and the share that agrees.

    Runs of three words that occur once in each text anchor the alignment; the longest
    sequence of them in the order of both is kept. A passage ends where LONGEST_BREAK words
    in a row do not agree. Borders are code points.
    """
    words = words_of(pa.concat_arrays([lefts, rights]))
    runs = shingles_of(words.hashes, words.bounds, _ALIGN_WORDS)
    chars = np.concatenate(([0], np.cumsum((words.data & 0xC0) != 0x80)))
    return [_align_two(words, runs, chars, i, i + len(lefts)) for i in range(len(lefts))]


def _align_two(
    words: Words, run_hashes: tuple[np.ndarray, np.ndarray], chars: np.ndarray, left: int, right: int
) -> list[tuple[int, int, int, int, int, float]]:
    cuts = words.bounds[left], words.bounds[right]
    parts = tuple(words.hashes[words.bounds[text] : words.bounds[text + 1]] for text in (left, right))
    if min(map(len, parts)) < _ALIGN_WORDS:
        return []
    hashes, bounds = run_hashes
    runs = []
    for text in (left, right):
        values, at, counts = np.unique(hashes[bounds[text] : bounds[text + 1]], return_index=True, return_counts=True)
        runs.append((values[counts == 1], at[counts == 1]))
    _, in_left, in_right = np.intersect1d(runs[0][0], runs[1][0], assume_unique=True, return_indices=True)
    xs, ys = runs[0][1][in_left], runs[1][1][in_right]
    order = np.argsort(xs)
    xs, ys = xs[order], ys[order]
    kept = _longest_increasing(ys)
    xs, ys = xs[kept], ys[kept]
    if not len(xs):
        return []
    breaks = np.flatnonzero((np.diff(xs) > LONGEST_BREAK) | (np.diff(ys) > LONGEST_BREAK)) + 1
    begins = [int(chars[words.edges[text]]) for text in (left, left, right, right)]
    found = []
    for begin, end in zip([0, *breaks], [*breaks, len(xs)], strict=True):
        first_x, first_y = xs[begin], ys[begin]
        last_x, last_y = xs[end - 1] + _ALIGN_WORDS - 1, ys[end - 1] + _ALIGN_WORDS - 1
        agreeing = _agreeing_words(parts, xs[begin:end], ys[begin:end], last_x)
        longest = max(last_x - first_x, last_y - first_y) + 1
        edges = (
            words.starts[cuts[0] + first_x],
            words.ends[cuts[0] + last_x],
            words.starts[cuts[1] + first_y],
            words.ends[cuts[1] + last_y],
        )
        borders = [int(chars[edge]) - begin for edge, begin in zip(edges, begins, strict=True)]
        found.append((*borders, int(last_x - first_x + 1), float(agreeing / longest)))
    return found


def _agreeing_words(parts: tuple[np.ndarray, np.ndarray], xs: np.ndarray, ys: np.ndarray, last: int) -> int:
    """How many words from the first anchor to ``last`` stand in both texts.

    Between two anchors, a word is compared with the ones at its distance from either.
    """
    places = np.arange(xs[0], last + 1)
    before = np.searchsorted(xs, places, side="right") - 1
    agree = np.zeros(len(places), dtype=bool)
    for anchor in (before, np.minimum(before + 1, len(xs) - 1)):
        other = places + (ys - xs)[anchor]
        inside = (other >= 0) & (other < len(parts[1]))
        agree |= inside & (parts[0][places] == parts[1][np.where(inside, other, 0)])
    return int(agree.sum())


def _longest_increasing(values: np.ndarray) -> np.ndarray:
    """Positions of a longest strictly increasing subsequence."""
    if (np.diff(values) > 0).all():
        return np.arange(len(values))
    tails: list[int] = []
    owners: list[int] = []
    before = [-1] * len(values)
    for i, value in enumerate(values.tolist()):
        at = bisect_left(tails, value)
        before[i] = owners[at - 1] if at else -1
        tails[at : at + 1] = [value]
        owners[at : at + 1] = [i]
    found, i = [], owners[-1]
    while i >= 0:
        found.append(i)
        i = before[i]
    return np.array(found[::-1])


def _align_texts(lefts: pa.Array, rights: pa.Array) -> pa.Array:
    names = ["begin", "end", "other_begin", "other_end", "n_words", "agreement"]
    rows = []
    for some in pieces(lefts):
        for found in align(some, rights.slice(len(rows), len(some))):
            rows.append([dict(zip(names, passage, strict=True)) for passage in found])
    passage = pa.struct([(n, pa.float64() if n == "agreement" else pa.int32()) for n in names])
    return pa.array(rows, pa.list_(passage))


def _widest(found: Column) -> Column:
    """The passages of two documents that lie in no other one of them; chains can overlap."""

    def holds(outer: Column, inner: Column) -> Column:
        return (
            (outer != inner)
            & (outer.begin <= inner.begin)
            & (outer.end >= inner.end)
            & (outer.other_begin <= inner.other_begin)
            & (outer.other_end >= inner.other_end)
        )

    return F.filter(found, lambda inner: ~F.exists(found, lambda outer: holds(outer, inner)))


def _runs_of(frequent: DataFrame) -> DataFrame:
    """The runs of frequent seeds in each text."""
    ahead = Window.partitionBy("doc_id").orderBy("at", "key").rowsBetween(0, RUN_LENGTHS[-1] - 1)
    following = F.collect_list(F.struct("key", "at")).over(ahead)
    runs = F.array(
        *[
            F.when(
                F.size("following") >= n,
                F.struct(
                    F.lit(n).alias("length"),
                    F.xxhash64(F.slice("following.key", 1, n)).alias("key"),
                    F.col("following")[n - 1]["at"].alias("end_at"),
                ),
            )
            for n in RUN_LENGTHS
        ]
    )
    # Repeated rows of a document would break its runs.
    once = frequent.select("doc_id", "at", "key").repartition("doc_id").distinct()
    return (
        once.withColumn("following", following)
        .select("doc_id", "at", F.explode(F.array_compact(runs)).alias("run"))
        .select("doc_id", "at", "run.*")
    )


def _shared_seeds(seeds: DataFrame) -> DataFrame:
    """Places of equal seeds in two documents; ``other_id`` is the smaller id."""
    spark = seeds.sparkSession
    folder = run_folder(spark, "shared_passages")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{name}")

    repeated = stored(join_count(seeds, "key"), "seeds")
    runs = stored(join_count(_runs_of(repeated.where(F.col("n_places") > MANY_PLACES)), "key"), "runs")
    few = F.col("n_places") <= MANY_PLACES
    # Who shares a longer run from a place shares the shortest rare one, too.
    shortest = runs.where(few).groupBy("doc_id", "at").agg(F.min(F.struct("length", "key", "end_at")).alias("run"))
    place = F.struct("doc_id", "at", "end_at")
    begin = F.struct("doc_id", "at", F.col("at").alias("end_at"))
    paired = (
        repeated.where(few)
        .select("key", "doc_id", "at", F.col("at").alias("end_at"))
        .unionByName(shortest.select("run.key", "doc_id", "at", "run.end_at"))
        .groupBy("key")
        .agg(F.sort_array(F.collect_list(place)).alias("places"))
        .withColumn("firsts", F.expr("filter(places, (p, i) -> i = 0 OR places[i - 1].doc_id < p.doc_id)"))
        .select("firsts", F.explode("places").alias("later"))
        .select("later", F.explode(F.expr("filter(firsts, p -> p.doc_id < later.doc_id)")).alias("earlier"))
    )
    frequent = repeated.where(~few).select("key", "doc_id", "at")
    longest = runs.where(~few & (F.col("length") == RUN_LENGTHS[-1])).select("key", "doc_id", "at")
    copies = (
        join_first(frequent.unionByName(longest), "key", begin)
        .where("doc_id > first.doc_id")
        .select(begin.alias("later"), F.col("first").alias("earlier"))
    )
    ends = F.array(
        *[F.struct(F.col(f"later.{at}").alias("at"), F.col(f"earlier.{at}").alias("other_at")) for at in ("at", "end_at")]
    )
    return (
        paired.unionByName(copies)
        .select(
            F.col("later.doc_id").alias("doc_id"),
            F.col("earlier.doc_id").alias("other_id"),
            F.explode(F.array_distinct(ends)).alias("place"),
        )
        .select("doc_id", "other_id", "place.*")
    )


def _likely(documents: DataFrame, ids: DataFrame) -> DataFrame:
    """The documents with one of ``ids``, and one in sixteen of the others.

    Spares the shuffle of most texts that a join would drop. The ids are hashed into a bitmap,
    sent to all tasks, of about two bytes for each.
    """
    bits = 16 * max(ids.count(), 1 << 12)

    def spot(name: str) -> Column:
        return F.pmod(F.xxhash64(name), F.lit(bits)) + 1

    bitmap = ids.groupBy(F.bitmap_bucket_number(spot("id")).alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(spot("id"))).alias("bitmap")
    )
    at = F.bitmap_bit_position(spot("doc_id"))
    byte = F.conv(F.hex(F.substring("bitmap", (at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return (
        documents.withColumn("bucket", F.bitmap_bucket_number(spot("doc_id")))
        .join(F.broadcast(bitmap), "bucket")
        .where(F.getbit(byte, (at % 8).cast("int")) == 1)
        .select(*documents.columns)
    )


def shared_passages(
    documents: DataFrame, least_words: int = LEAST_WORDS, least_agreement: float = LEAST_AGREEMENT
) -> DataFrame:
    """Passages that a document shares with earlier ones, a row for each.

    ``begin`` and ``end`` are code points of the text of ``doc_id``, ``other_begin`` and
    ``other_end`` of that of ``other_id``, the smaller id. ``n_words`` is the passage's
    length and ``agreement`` the share of its words that agree. Passages have at least
    ``least_words`` words. Where more than MANY_PLACES hold a passage, each is paired with the
    first that has its seeds, which stands for all. Rows without an id or a text, and repeats within a text, are
    left out. Rows of one id count as one document, whose smallest text is read.
    """
    checkpoint_root(documents.sparkSession)

    @F.arrow_udf("array<struct<seed: long, at: int>>")
    def seeds_of(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([select_seeds(p) for p in pieces(texts)] or [select_seeds(texts)])

    named = documents.where("doc_id IS NOT NULL AND text IS NOT NULL").select("doc_id", "text")
    seeds = named.select("doc_id", F.explode(seeds_of("text")).alias("s")).select(
        "doc_id", F.col("s.seed").alias("key"), "s.at"
    )
    pair = ["doc_id", "other_id"]
    chains = (
        _shared_seeds(seeds)
        .repartition(*pair)
        .sortWithinPartitions(*pair)
        .mapInArrow(
            _chain_pairs,
            "doc_id long, other_id long, begin long, end long, other_begin long, other_end long",
        )
        .withColumn("chain", F.xxhash64("doc_id", "other_id", "begin", "other_begin"))
        .checkpoint()
    )
    # One pass over the documents cuts out both texts of every chain.
    wanted = chains.select(
        "chain",
        F.explode(
            F.array(
                F.struct(F.col("doc_id").alias("id"), "begin", "end", F.lit(0).alias("side")),
                F.struct(
                    F.col("other_id").alias("id"),
                    F.col("other_begin").alias("begin"),
                    F.col("other_end").alias("end"),
                    F.lit(1).alias("side"),
                ),
            )
        ).alias("part"),
    ).select("chain", "part.*")
    start = F.greatest(F.col("begin") - MARGIN, F.lit(0))
    cut = _likely(named, wanted.select("id").distinct()).join(wanted, F.col("doc_id") == F.col("id")).select(
        "chain",
        "side",
        F.substring(F.col("text"), start + 1, F.col("end") - start + 2 * MARGIN).alias("text"),
    )
    texts = cut.groupBy("chain").agg(
        F.min(F.when(F.col("side") == 0, F.col("text"))).alias("left"),
        F.min(F.when(F.col("side") == 1, F.col("text"))).alias("right"),
    )
    align_texts = F.arrow_udf(
        _align_texts,
        "array<struct<begin: int, end: int, other_begin: int, other_end: int, n_words: int, agreement: double>>",
    )
    aligned = texts.select("chain", F.explode(align_texts("left", "right")).alias("a")).where(
        (F.col("a.n_words") >= least_words) & (F.col("a.agreement") >= least_agreement)
    )
    before = F.greatest(F.col("begin") - MARGIN, F.lit(0))
    other_before = F.greatest(F.col("other_begin") - MARGIN, F.lit(0))
    passage = F.struct(
        (before + F.col("a.begin")).alias("begin"),
        (before + F.col("a.end")).alias("end"),
        (other_before + F.col("a.other_begin")).alias("other_begin"),
        (other_before + F.col("a.other_end")).alias("other_end"),
        F.col("a.n_words").alias("n_words"),
        F.col("a.agreement").alias("agreement"),
    )
    return (
        chains.join(aligned, "chain")
        .groupBy(*pair)
        .agg(F.collect_set(passage).alias("found"))
        .select(*pair, F.explode(_widest(F.col("found"))).alias("a"))
        .select(*pair, "a.*")
    )
