"""Hashes of words and word shingles for whole batches of texts, in numpy.

A word is a run of bytes other than ASCII white space (space, tab, line feed,
vertical tab, form feed, carriage return). Each word gets a 64-bit hash, computed
from the UTF-8 bytes of a whole Arrow batch at once, so no Python object is made
per word. Two words or shingles count as equal when their hashes are.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_SPACES = np.zeros(256, dtype=bool)
_SPACES[[0x20, *range(0x09, 0x0E)]] = True
_RANDOM = np.random.default_rng(20_240_607)
_BYTE_VALUES = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64)
_BYTE_VALUES[_SPACES] = 0
_FOLDED_VALUES = _BYTE_VALUES.copy()
_FOLDED_VALUES[ord("A") : ord("Z") + 1] = _BYTE_VALUES[ord("a") : ord("z") + 1]
_BASE = 0x5851F42D4C957F2D
_SHINGLE_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


_powers = np.ones((2, 1), dtype=np.uint64)


def _place_values(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the hash base and of its inverse, modulo 2**64."""
    global _powers
    if _powers.shape[1] < n:
        grown = np.empty((2, n), dtype=np.uint64)
        for row, base in zip(grown, (_BASE, pow(_BASE, -1, 2**64)), strict=True):
            row[0] = 1
            row[1:] = np.uint64(base)
            np.multiply.accumulate(row, out=row)
        _powers = grown
    return _powers[0, :n], _powers[1, :n]


@dataclass
class Words:
    """The words of a batch: ``hashes[bounds[i]:bounds[i + 1]]`` are those of text i.

    ``starts`` and ``ends`` are byte positions in ``data``, the joined UTF-8 texts;
    text i is ``data[edges[i]:edges[i + 1]]``.
    """

    hashes: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    data: np.ndarray
    edges: np.ndarray


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The joined bytes of an Arrow string array and the n + 1 edges of its texts; null is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    edges = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if not len(texts):
        edges = np.zeros(1, dtype=np.int64)
    held = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    return held[edges[0] : edges[-1]], edges - edges[0]


def words_of(texts: pa.Array, fold_case: bool = True) -> Words:
    """Hash every word of every text; ``fold_case`` makes A-Z equal to a-z."""
    data, edges = utf8(texts)
    if not len(data):
        none = np.zeros(0, dtype=np.int64)
        return Words(none.astype(np.uint64), np.zeros(len(edges), np.int64), none, none, data, edges)
    inside = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    first = np.zeros(len(data) + 1, dtype=bool)
    first[edges] = True
    begins = inside.copy()
    begins[1:] &= ~inside[:-1] | first[1:-1]
    starts = np.flatnonzero(begins)
    if not len(starts):
        none = np.zeros(0, dtype=np.int64)
        return Words(none.astype(np.uint64), np.zeros(len(edges), np.int64), none, none, data, edges)
    ends_here = inside
    ends_here[:-1] &= ~inside[1:] | first[1:-1]
    ends = np.flatnonzero(ends_here) + 1
    # A word's hash is a polynomial in its bytes, shifted to begin with power 0.
    powers, inverse = _place_values(len(data))
    values = (_FOLDED_VALUES if fold_case else _BYTE_VALUES).take(data)
    values *= powers
    sums = np.add.reduceat(values, starts) * inverse.take(starts)
    hashes = mix(sums + (ends - starts).astype(np.uint64))
    return Words(hashes, np.searchsorted(starts, edges), starts, ends, data, edges)


def shingles_of(hashes: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words and their bounds per text.

    A text of fewer words has one shingle, its whole word list; a text without words has none.
    """
    counts = np.diff(bounds)
    n = len(hashes)
    if not n:
        return hashes, np.zeros(len(bounds), dtype=np.int64)
    rolled = np.zeros(n, dtype=np.uint64)
    left = np.repeat(bounds[1:], counts) - np.arange(n)
    whole = left >= size
    short = np.repeat(counts < size, counts)
    for step in range(size):
        rolled *= _SHINGLE_FACTOR
        reached = hashes[step:]
        rolled[: len(reached)] += np.where(left[: len(reached)] > step, reached, np.uint64(0))
    kept = whole | (short & (left == np.repeat(counts, counts)))
    per_text = np.where(counts >= size, counts - size + 1, (counts > 0).astype(np.int64))
    return mix(rolled[kept]), np.concatenate(([0], np.cumsum(per_text)))


def pieces(texts: pa.Array, most_bytes: int = 500_000) -> Iterator[pa.Array]:
    """Cut a string array into slices of about ``most_bytes`` at most, or one text.

    The numpy work on a slice takes some 50 bytes of memory for each byte of text.
    """
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    total = np.cumsum(sizes, dtype=np.int64)
    begin, done = 0, 0
    while begin < len(texts):
        end = max(begin + 1, int(np.searchsorted(total, done + most_bytes, side="right")))
        yield texts.slice(begin, end - begin)
        done, begin = int(total[end - 1]), end


def counts_per_text(marked: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """How many True values of ``marked`` lie between each two neighbouring edges."""
    running = np.concatenate(([0], np.cumsum(marked, dtype=np.int64)))
    return running[edges[1:]] - running[edges[:-1]]


def shingles_in_pieces(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The shingles of all texts and the text of each, hashed piece by piece to save memory."""
    hashes, owners, begin = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], 0
    for piece in pieces(texts):
        words = words_of(piece)
        found, bounds = shingles_of(words.hashes, words.bounds, size)
        hashes.append(found)
        owners.append(np.repeat(np.arange(begin, begin + len(piece)), np.diff(bounds)))
        begin += len(piece)
    return np.concatenate(hashes), np.concatenate(owners)
