"""Encode texts with a byte-level BPE vocabulary, and decode them again.

A text is split into words by a pattern. The bytes of each distinct word are merged in
the order of the vocabulary's ranks until no neighbouring pieces have a common rank.
Words repeat, so a task keeps the result of each. Decoding joins the bytes of the ids.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

#: English contractions, then letters, numbers and other characters, each with a space
#: before them, then white space. The last space before a word belongs to the word.
WORDS = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)

#: Words whose ids a task keeps; they are dropped all at once when there are more.
KEPT_WORDS = 400_000

#: Bytes up to which searching all pairs of a word again is faster than a heap.
SHORT_WORD = 100


def read_ranks(path: str) -> dict[bytes, int]:
    """The ranks in a file of lines ``<base64 of the bytes> <rank>``, read on the driver."""
    with open(path, encoding="ascii") as lines:
        pairs = (line.split() for line in lines if line.strip())
        return {base64.b64decode(piece): int(rank) for piece, rank in pairs}


def merge_word(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The ids of a word: the neighbours of the lowest common rank are merged first, from the left."""
    if word in ranks:
        return [ranks[word]]
    return _merge_short(word, ranks) if len(word) <= SHORT_WORD else _merge_long(word, ranks)


def _merge_short(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    none = len(ranks) + 1_000_000
    pieces = [word[i : i + 1] for i in range(len(word))]
    pairs = [ranks.get(word[i : i + 2], none) for i in range(len(word) - 1)]
    while pairs and (lowest := min(pairs)) < none:
        at = pairs.index(lowest)
        pieces[at] += pieces.pop(at + 1)
        del pairs[at]
        if at < len(pairs):
            pairs[at] = ranks.get(pieces[at] + pieces[at + 1], none)
        if at:
            pairs[at - 1] = ranks.get(pieces[at - 1] + pieces[at], none)
    return [ranks[piece] for piece in pieces]


def _merge_long(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The same in n log n steps."""
    # A linked list of pieces, and a heap of the pairs that may be merged.
    pieces: list[bytes | None] = [word[i : i + 1] for i in range(len(word))]
    after = list(range(1, len(word) + 1))
    before = list(range(-1, len(word) - 1))
    pairs = []
    for i in range(len(word) - 1):
        rank = ranks.get(word[i : i + 2])
        if rank is not None:
            pairs.append((rank, i, 2))
    heapq.heapify(pairs)
    while pairs:
        _, left, size = heapq.heappop(pairs)
        first, right = pieces[left], after[left]
        if first is None or right >= len(word) or len(first) + len(pieces[right]) != size:
            continue  # one of the two has been merged since
        joined = first + pieces[right]
        pieces[left], pieces[right] = joined, None
        after[left] = after[right]
        if after[left] < len(word):
            before[after[left]] = left
            rank = ranks.get(joined + pieces[after[left]])
            if rank is not None:
                heapq.heappush(pairs, (rank, left, size + len(pieces[after[left]])))
        if before[left] >= 0:
            rank = ranks.get(pieces[before[left]] + joined)
            if rank is not None:
                heapq.heappush(pairs, (rank, before[left], size + len(pieces[before[left]])))
    return [ranks[piece] for piece in pieces if piece is not None]


class WordIds(dict):
    """The ids of each distinct word, as decimal numbers joined by spaces."""

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        self.ranks = ranks

    def __missing__(self, word: str) -> str:
        if len(self) >= KEPT_WORDS:
            self.clear()
        ids = " ".join(map(str, merge_word(word.encode(), self.ranks)))
        self[word] = ids
        return ids


class IdBytes(dict):
    """What runs of ids, as WordIds writes them, decode to: the joined pieces."""

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        self.pieces = {str(rank): piece for piece, rank in ranks.items()}

    def __missing__(self, ids: str) -> bytes:
        if len(self) >= KEPT_WORDS:
            self.clear()
        decoded = b"".join(self.pieces[i] for i in ids.split(" ") if i)
        self[ids] = decoded
        return decoded


def encode(text: Column, ranks: dict[bytes, int]) -> Column:
    """The ids of a text as decimal numbers joined by spaces; null and empty texts have none."""

    @F.arrow_udf("string")
    def encoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        split, known = regex.compile(WORDS).findall, WordIds(ranks)
        for texts in batches:
            yield pa.array(
                [" ".join(map(known.__getitem__, split(t.as_py() or ""))) for t in texts], pa.string()
            )

    return encoded(text)


def decode(ids: Column, ranks: dict[bytes, int]) -> Column:
    """The bytes that the ids stand for."""

    @F.arrow_udf("binary")
    def decoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pieces = {str(rank): piece for piece, rank in ranks.items()} | {"": b""}
        for lists in batches:
            yield pa.array(
                [b"".join(map(pieces.__getitem__, i.as_py().split(" "))) for i in lists], pa.binary()
            )

    return decoded(ids)


def token_digests(text: Column, ranks: dict[bytes, int]) -> Column:
    """A struct of ``n_tokens`` and of hashes of the ids and of what they decode to.

    ``ids_sha256`` is the hash of the decimal ids joined by spaces, ``decoded_sha256`` that
    of the decoded bytes, which are those of the text. A null text is empty.
    """

    @F.arrow_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digests(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        split, known, bytes_of = regex.compile(WORDS).findall, WordIds(ranks), IdBytes(ranks)
        for texts in batches:
            counts, hashes, decoded = [], [], []
            for value in texts:
                words = list(map(known.__getitem__, split(value.as_py() or "")))
                ids = " ".join(words)
                counts.append(ids.count(" ") + 1 if ids else 0)
                hashes.append(hashlib.sha256(ids.encode()).hexdigest())
                decoded.append(hashlib.sha256(b"".join(map(bytes_of.__getitem__, words))).hexdigest())
            yield pa.StructArray.from_arrays(
                [pa.array(counts, pa.int64()), pa.array(hashes, pa.string()), pa.array(decoded, pa.string())],
                names=["n_tokens", "ids_sha256", "decoded_sha256"],
            )

    return digests(text)
