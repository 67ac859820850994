"""Mine phrases of two to four words that occur together more often than their parts do.

Each task counts phrases in a trie of word ids whose leaves are hash tables. A table
that grows too large bursts into one for each next word, and when the trie holds too many
phrases, its largest subtrees leave it as sorted runs. Spark partitions the runs by prefix
and last word, so that a prefix of very many phrases is spread, and adds them up.

Most phrases are rare, and a phrase is never more frequent than its parts. So words
and pairs are counted first, and longer phrases are only counted if all their pairs may be
frequent. A bit table of fixed size tells that; pairs that share a bit cost time, but
never change a result. Counts are exact at every size.
"""

from __future__ import annotations

import itertools
import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skein.llm.words import mix, pieces, utf8, words_of
from skein.session import run_folder

LONGEST = 4
#: The table of frequent pairs has so many bits, 8 MB, whatever the size of the corpus.
PAIR_BITS = 1 << 26
_BITMAP_BITS = 32768

_WORD, _BLANK, _BREAK = 0, 1, 2
_KIND = np.zeros(256, dtype=np.uint8)
_KIND[[0x20, 0x09]] = _BLANK
_KIND[[*range(0x0A, 0x0E), *b".,;:!?"]] = _BREAK
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32

_ID_BITS = 21
_ID_MASK = (1 << _ID_BITS) - 1
_PAIR_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_RUN_SCHEMA = "lang string, prefix string, last string, n long"
_SALTS = 8


class PhraseTrie:
    """Counts of phrases, each given as its first word's id and the packed ids of the others.

    The ids of the others take 21 bits each, the second word's lowest; 0 stands for no word.
    """

    def __init__(self, most: int = 400_000, burst: int = 4096) -> None:
        self.root: dict[int, dict] = {}
        self.sizes: dict[int, int] = {}
        self.burst_words: set[int] = set()
        self.most, self.burst = most, burst

    def add(self, first: np.ndarray, rest: np.ndarray) -> None:
        """Count each phrase once for every place in the arrays."""
        if len(rest) and rest.max() <= _ID_MASK:
            packed = np.sort((first << _ID_BITS) | rest)
            first, rest = packed >> _ID_BITS, packed & _ID_MASK
        else:
            order = np.lexsort((rest, first))
            first, rest = first[order], rest[order]
        new = np.ones(len(first), dtype=bool)
        new[1:] = (first[1:] != first[:-1]) | (rest[1:] != rest[:-1])
        at = np.flatnonzero(new)
        counts = np.diff(np.append(at, len(first))).tolist()
        first, rest = first[at], rest[at].tolist()
        begins = np.flatnonzero(np.append(True, first[1:] != first[:-1])) if len(first) else np.zeros(0, np.int64)
        ends = [*begins[1:].tolist(), len(rest)]
        for word, begin, end in zip(first[begins].tolist(), begins.tolist(), ends, strict=False):
            self._add_to(word, rest[begin:end], counts[begin:end])

    def _add_to(self, word: int, rest: list[int], counts: list[int]) -> None:
        table = self.root.setdefault(word, {})
        grown = 0
        if word in self.burst_words:
            for key, n in zip(rest, counts, strict=True):
                leaf = table.setdefault(key & _ID_MASK, {})
                grown -= len(leaf)
                leaf[key >> _ID_BITS] = leaf.get(key >> _ID_BITS, 0) + n
                grown += len(leaf)
        else:
            grown -= len(table)
            for key, n in zip(rest, counts, strict=True):
                table[key] = table.get(key, 0) + n
            grown += len(table)
            # Pairs alone don't burst: each would become a table of its own.
            if len(table) > self.burst and max(table) > _ID_MASK:
                self._burst(word, table)
        self.sizes[word] = self.sizes.get(word, 0) + grown

    def _burst(self, word: int, table: dict[int, int]) -> None:
        children: dict[int, dict] = {}
        for key, n in table.items():
            children.setdefault(key & _ID_MASK, {})[key >> _ID_BITS] = n
        self.root[word] = children
        self.burst_words.add(word)

    def spill(self, everything: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Take out the largest subtrees, half of all phrases, or all of them, as one sorted run."""
        held = sum(self.sizes.values())
        leaving, left = [], 0 if everything else held // 2
        for word in sorted(self.sizes, key=self.sizes.get, reverse=True):
            if not everything and held <= left:
                break
            leaving.append(word)
            held -= self.sizes.pop(word)
        first, rest, counts = [], [], []
        for word in sorted(leaving):
            table = self.root.pop(word)
            if word in self.burst_words:
                self.burst_words.discard(word)
                table = {(key << _ID_BITS) | second: n for second, leaf in table.items() for key, n in leaf.items()}
            keys = sorted(table)
            first.extend([word] * len(keys))
            rest.extend(keys)
            counts.extend(map(table.__getitem__, keys))
        return np.array(first, np.int64), np.array(rest, np.int64), np.array(counts, np.int64)

    def is_full(self) -> bool:
        return sum(self.sizes.values()) > self.most


class Vocabulary:
    """Ids from 1 for the words of each language that a task has met, with a hash for each."""

    def __init__(self) -> None:
        new_id = itertools.count(1).__next__
        self.ids: dict[str, dict[str, int]] = defaultdict(lambda: defaultdict(new_id))
        self.langs: list[str] = [""]
        self.words: list[str] = [""]
        self.hashes = np.zeros(1, np.uint64)

    def ids_of(self, langs: list[str], words: pa.Array) -> np.ndarray:
        """The ids of words given with the language of each; no word is given twice."""
        texts = words.to_pylist()
        found = np.array([self.ids[lang][word] for lang, word in zip(langs, texts, strict=True)], np.int64)
        # New ids rise in the order of the words.
        added = np.flatnonzero(found >= len(self.words))
        new_langs = [langs[i] for i in added]
        self.words.extend(texts[i] for i in added)
        self.langs.extend(new_langs)
        self.hashes = np.concatenate((self.hashes, _lang_hashes(new_langs) + words_of(words.take(pa.array(added))).hashes))
        return found

    def is_full(self) -> bool:
        return len(self.words) > 250_000


def _lang_hashes(langs: list[str]) -> np.ndarray:
    return mix(np.array([zlib.crc32(lang.encode()) for lang in langs], np.uint64))


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """All words with A-Z in lower case, the text that each is in, and a number for its piece.

    Pieces end at line breaks and at ``. , ; : ! ?``; words at spaces and tabs, too.
    """
    data, edges = utf8(texts)
    kind = _KIND[data]
    inside = kind == _WORD
    new_text = np.zeros(len(data) + 1, dtype=bool)
    new_text[edges] = True
    begins = inside.copy()
    begins[1:] &= ~inside[:-1] | new_text[1:-1]
    starts = np.flatnonzero(begins)
    letters = _LOWER[data[inside]]
    offsets = np.append(np.cumsum(inside)[starts] - 1, len(letters)).astype(np.int64)
    words = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(letters))
    piece = np.cumsum((kind == _BREAK) | new_text[:-1])[starts]
    return words, np.searchsorted(edges, starts, side="right") - 1, piece


def _pair_slots(hashes: np.ndarray) -> np.ndarray:
    """The bit of each word and the one after it in the table of frequent pairs."""
    return (mix(hashes[:-1] * _PAIR_FACTOR + hashes[1:]) % np.uint64(PAIR_BITS)).astype(np.int64)


def _phrases(ids: np.ndarray, piece: np.ndarray, sizes: tuple[int, ...], frequent: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
    """First ids and packed other ids of all phrases of these sizes within pieces.

    ``frequent`` tells for each word whether the pair that it begins may be frequent.
    """
    firsts, rests = [], []
    for size in sizes:
        begins = len(ids) - size + 1
        if begins <= 0:
            continue
        whole = piece[:begins] == piece[size - 1 :]
        if frequent is not None:
            for step in range(size - 1):
                whole &= frequent[step : step + begins]
        at = np.flatnonzero(whole)
        rest = np.zeros(len(at), np.int64)
        for step in range(1, size):
            rest |= ids[at + step] << (_ID_BITS * (step - 1))
        firsts.append(ids[at])
        rests.append(rest)
    return np.concatenate(firsts or [ids[:0]]), np.concatenate(rests or [ids[:0]])


def _run_batch(run: tuple[np.ndarray, np.ndarray, np.ndarray], vocabulary: Vocabulary) -> pa.RecordBatch:
    """A spilled run as text: all words but the last, and the last, null for a single word."""
    first, rest, counts = run
    words = pa.array(vocabulary.words, pa.large_string())
    columns = [first] + [(rest >> (_ID_BITS * step)) & _ID_MASK for step in range(LONGEST - 1)]
    prefix = words.take(pa.array(first))
    last = pa.nulls(len(first), pa.large_string())
    for column in columns[1:]:
        here = pa.array(column > 0)
        longer = pc.binary_join_element_wise(prefix, last, pa.scalar(" ", pa.large_string()))
        prefix = pc.if_else(pc.and_(here, last.is_valid()), longer, prefix)
        last = pc.if_else(here, words.take(pa.array(column)), last)
    langs = pa.array(vocabulary.langs, pa.string()).take(pa.array(first))
    return pa.record_batch(
        [langs, prefix.cast(pa.string()), last.cast(pa.string()), pa.array(counts)], names=["lang", "prefix", "last", "n"]
    )


def _runs(sizes: tuple[int, ...], pair_bits: np.ndarray | None):
    """A function from batches of (lang, text) to the runs of phrase counts of these sizes."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie, vocabulary = PhraseTrie(), Vocabulary()
        for batch in batches:
            begin = 0
            for texts in pieces(batch.column("text"), 1_000_000):
                langs = batch.column("lang").slice(begin, len(texts)).dictionary_encode()
                begin += len(texts)
                words, text, piece = split_words(texts)
                if not len(words):
                    continue
                coded = words.dictionary_encode()
                codes = coded.indices.to_numpy().astype(np.int64)
                lang = langs.indices.to_numpy().astype(np.int64)[text]
                places, kinds = pd.factorize(lang * len(coded.dictionary) + codes)
                names = langs.dictionary.to_pylist()
                of_lang, of_word = np.divmod(kinds, len(coded.dictionary))
                ids = vocabulary.ids_of([names[i] for i in of_lang], coded.dictionary.take(pa.array(of_word)))[places]
                frequent = None
                if pair_bits is not None:
                    slots = _pair_slots(vocabulary.hashes[ids])
                    frequent = (pair_bits[slots >> 3] >> (slots & 7).astype(np.uint8)) & 1 == 1
                trie.add(*_phrases(ids, piece, sizes, frequent))
                if vocabulary.is_full():
                    yield _run_batch(trie.spill(everything=True), vocabulary)
                    vocabulary = Vocabulary()
                elif trie.is_full():
                    yield _run_batch(trie.spill(), vocabulary)
        yield _run_batch(trie.spill(everything=True), vocabulary)

    return count


def _merged(documents: DataFrame, sizes: tuple[int, ...], pair_bits: np.ndarray | None) -> DataFrame:
    """The exact count of every phrase of these sizes in each language."""
    runs = documents.mapInArrow(_runs(sizes, pair_bits), _RUN_SCHEMA)
    keys = ["lang", "prefix", "last"]
    # Tasks have added up what they can: shuffle first, then add.
    return runs.repartition(*keys).groupBy(*keys).agg(F.sum("n").alias("n"))


def _slots_of_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        hashes = words_of(batch.column("phrase")).hashes + np.repeat(_lang_hashes(batch.column("lang").to_pylist()), 2)
        yield pa.record_batch([pa.array(_pair_slots(hashes)[::2])], names=["slot"])


def _bit_table(pairs: DataFrame) -> np.ndarray:
    """A table of PAIR_BITS bits with those of all pairs set; each row that comes here holds 4 KB of it."""
    place = F.col("slot") + 1
    slots = pairs.select("lang", "phrase").mapInArrow(_slots_of_pairs, "slot long")
    maps = slots.groupBy(F.bitmap_bucket_number(place).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    table = np.zeros(PAIR_BITS // 8, dtype=np.uint8)
    for part, bits in maps.toLocalIterator():
        begin = (part - 1) * _BITMAP_BITS // 8
        table[begin : begin + len(bits)] = np.frombuffer(bits, np.uint8)
    return table


def phrase_counts(documents: DataFrame, least: int) -> tuple[DataFrame, DataFrame]:
    """All phrases of one to four words that occur ``least`` times in a language, and its number of words.

    The first has ``lang``, ``phrase`` and ``n``, the second ``lang`` and ``n``.
    """
    run = run_folder(documents.sparkSession, "collocations")
    read = documents.sparkSession.read
    texts = documents.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    is_frequent = F.col("n") >= least
    phrase = F.concat_ws(" ", "prefix", "last")
    short = _merged(texts, (1, 2), None)
    # All words count for a language, so the rare ones are kept as one number.
    words_and_pairs = short.where(F.col("last").isNull() | is_frequent).select(
        "lang", F.when(is_frequent, phrase).alias("phrase"), F.col("last").isNull().alias("is_word"), "n"
    )
    words_and_pairs.groupBy("lang", "phrase", "is_word").agg(F.sum("n").alias("n")).write.parquet(f"{run}/short")
    short = read.parquet(f"{run}/short")
    pair_bits = _bit_table(short.where("NOT is_word"))
    long = _merged(texts, tuple(range(3, LONGEST + 1)), pair_bits).where(is_frequent)
    long.select("lang", phrase.alias("phrase"), "n").write.parquet(f"{run}/long")
    found = short.where("phrase IS NOT NULL").drop("is_word").unionByName(read.parquet(f"{run}/long"))
    return found, short.where("is_word").groupBy("lang").agg(F.sum("n").alias("n"))


def _exact(n: Column | str) -> Column:
    """A count as a decimal, as products of counts may pass 64 bits."""
    return F.col(n).cast("decimal(19,0)") if isinstance(n, str) else n.cast("decimal(19,0)")


def _weakest_cut(candidates: DataFrame, counts: DataFrame) -> DataFrame:
    """Each candidate with the cut where its parts hold together least: ``l``, ``r``, ``score``.

    Counts are repeated for each salt, so that the candidates with one frequent part are
    looked up by several tasks.
    """
    words = F.split("phrase", " ", -1)
    part = [
        F.struct(F.lit(k).alias("k"), F.lit(side).alias("side"), F.array_join(cut, " ").alias("part"))
        for k in range(1, LONGEST)
        for side, cut in (("l", F.slice(words, 1, k)), ("r", F.slice(words, k + 1, LONGEST)))
    ]
    cuts = F.filter(F.array(*part), lambda p: p["k"] < F.size(words))
    salt = F.pmod(F.xxhash64("phrase"), F.lit(_SALTS)).cast("int").alias("salt")
    parts = candidates.select("lang", "phrase", F.col("n").alias("a"), salt, F.inline(cuts))
    lookup = counts.select(
        "lang", F.col("phrase").alias("part"), "n", F.explode(F.array(*map(F.lit, range(_SALTS)))).alias("salt")
    )
    sides = parts.join(lookup, ["lang", "part", "salt"]).groupBy("lang", "phrase", "a", "k").agg(
        *[F.max(F.when(F.col("side") == side, F.col("n"))).alias(side) for side in "lr"]
    )
    scored = sides.withColumn("million_fold", _exact("a") * F.lit(2_000_000).cast("decimal(7,0)")).withColumn(
        "both", _exact("l") + _exact("r")
    )
    weakest = F.min(F.struct(F.expr("million_fold div both").alias("score"), "k", "l", "r")).alias("cut")
    return scored.groupBy("lang", "phrase", "a").agg(weakest).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")


def _most_of_a_longer_one(candidates: DataFrame, share: int) -> DataFrame:
    """Candidates that occur inside one longer candidate in ``share`` percent of cases or more."""
    words = F.split("phrase", " ", -1)
    inner = F.array(
        *[
            F.when(F.size(words) >= begin + size - 1, F.array_join(F.slice(words, begin, size), " "))
            for size in range(2, LONGEST)
            for begin in range(1, LONGEST - size + 2)
        ]
    )
    longer = candidates.where(F.size(words) > 2).select("lang", F.col("phrase").alias("_longer"), "n", F.explode(F.array_compact(inner)).alias("phrase"))
    most = longer.where("phrase <> _longer").groupBy("lang", "phrase").agg(F.max("n").alias("_within"))
    return candidates.join(most, ["lang", "phrase"]).where(_exact("_within") * 100 >= _exact("n") * share)


def collocations(documents: DataFrame, least: int = 30, inside: int = 80, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language by how strongly their words hold together.

    A phrase of two to four words counts from ``least`` occurrences. Its score is
    2,000,000 times its occurrences over the sum of those of its two parts, at the cut
    where that is least, rounded down. A phrase that occurs within one longer phrase in
    ``inside`` percent of cases is left out. A null language is ``und``, a null text is
    empty. Repeated rows count again; no words give no rows; other columns are ignored.

    Returns ``lang``, ``rank`` from 1, ``phrase``, its count ``a``, those of its parts
    ``l`` and ``r``, the language's words ``n`` and ``score``. Equal scores are ordered
    by count, then by the bytes of the phrase.
    """
    counts, totals = phrase_counts(documents, least)
    candidates = counts.where(F.contains("phrase", F.lit(" ")))
    dropped = _most_of_a_longer_one(candidates, inside).select("lang", "phrase")
    scored = _weakest_cut(candidates.join(dropped, ["lang", "phrase"], "left_anti"), counts)
    best_first = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    # A language may hold most phrases: its best are found in several tasks, then ranked.
    slice_of = F.pmod(F.xxhash64("phrase"), F.lit(64))
    in_slice = F.row_number().over(Window.partitionBy("lang", slice_of).orderBy(*best_first))
    ranked = F.row_number().over(Window.partitionBy("lang").orderBy(*best_first))
    best = scored.withColumn("_in_slice", in_slice).where(F.col("_in_slice") <= top)
    return (
        best.withColumn("rank", ranked.cast("long"))
        .where(F.col("rank") <= top)
        .join(totals, "lang")
        .select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
    )
