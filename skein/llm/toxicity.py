"""Predict toxic categories of documents with a chain of linear classifiers.

The categories are learned one after the other. Each model sees the words of a text and
the probabilities of all earlier categories. In training these come from models that did
not see the text (out-of-fold), so later models learn how far earlier ones can be
trusted. The models are fitted on a bounded sample of labelled documents and applied to
all documents.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skein.llm.words import mix, pieces, utf8, words_of

#: Labelled documents that the models are fitted on at most.
MOST_LABELLED = 20_000

FOLDS = 3
BUCKETS = 2**18

#: Words are also known by their beginnings, as most languages inflect the ends.
STEM_BYTES = 5

#: A word counts if it is in so many documents, and this many standard deviations off.
LEAST_SEEN = 3
LEAST_DEVIATION = 4.0

_STEPS = 100
_RATE = 0.1
_PENALTY = 1e-3


def features_of(texts: pa.Array, wanted: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The distinct feature buckets of each text, of the ``wanted`` ones only, and their bounds per text."""
    words = words_of(_letters_only(texts))
    owner = np.repeat(np.arange(len(texts)), np.diff(words.bounds))
    found = []
    for hashes in (words.hashes, _stem_hashes(words.data, words.starts, words.ends)):
        buckets = (hashes & np.uint64(BUCKETS - 1)).astype(np.int64)
        chosen = slice(None) if wanted is None else wanted.take(buckets)
        found.append(owner[chosen] * BUCKETS + buckets[chosen])
    keys = np.unique(np.concatenate(found))
    return (keys % BUCKETS).astype(np.int32), np.searchsorted(keys, np.arange(len(texts) + 1) * BUCKETS)


def _letters_only(texts: pa.Array) -> pa.Array:
    """The texts with ASCII signs and digits as spaces and A-Z in lower case."""
    table = np.arange(256, dtype=np.uint8)
    for byte in range(128):
        char = chr(byte)
        table[byte] = ord(char.lower()) if char.isalpha() else 32
    data, edges = utf8(texts)  # of this slice only
    buffers = pa.py_buffer(np.ascontiguousarray(edges)), pa.py_buffer(table.take(data))
    return pa.LargeStringArray.from_buffers(len(texts), *buffers)


def _stem_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the first STEM_BYTES bytes of each word, or of all if it is shorter."""
    padded = np.append(data, np.zeros(8, np.uint8))
    eight_bytes = np.ndarray(len(data), dtype="<u8", buffer=padded, strides=(1,))
    masks = np.array([256**n - 1 for n in range(STEM_BYTES + 1)], dtype=np.uint64)
    return mix(eight_bytes[starts] & masks[np.minimum(ends - starts, STEM_BYTES)])


@dataclass
class LinearModel:
    """Weights of the feature buckets, of the earlier categories, and a constant."""

    words: np.ndarray
    earlier: np.ndarray
    constant: float

    def probabilities(self, buckets: np.ndarray, bounds: np.ndarray, earlier: np.ndarray) -> np.ndarray:
        sums = np.concatenate(([0.0], np.cumsum(self.words[buckets], dtype=np.float64)))
        scores = sums[bounds[1:]] - sums[bounds[:-1]] + earlier @ self.earlier + self.constant
        return 1 / (1 + np.exp(-np.clip(scores, -30, 30)))


def _telling_words(buckets: np.ndarray, bounds: np.ndarray, marked: np.ndarray) -> np.ndarray:
    """Buckets that are in marked texts far more, or far less, often than chance explains."""
    share = marked.mean() if len(marked) else 0.0
    seen, hits = np.zeros(BUCKETS), np.zeros(BUCKETS)
    for begin in range(0, len(marked), 1_000):  # in parts, to save memory
        part = slice(begin, begin + 1_000)
        edges = bounds[begin : begin + 1_001]
        held = buckets[edges[0] : edges[-1]]
        seen += np.bincount(held, minlength=BUCKETS)
        hits += np.bincount(held[np.repeat(marked[part] > 0, np.diff(edges))], minlength=BUCKETS)
    spread = np.sqrt(np.maximum(seen, 1) * max(share * (1 - share), 1e-9))
    return np.flatnonzero((seen >= LEAST_SEEN) & (np.abs(hits - seen * share) > LEAST_DEVIATION * spread))


def fit_linear(
    buckets: np.ndarray, bounds: np.ndarray, earlier: np.ndarray, marked: np.ndarray
) -> LinearModel:
    """Logistic regression on the telling words, by full gradient steps with a rate per weight (Adam)."""
    known = _telling_words(buckets, bounds, marked)
    code = np.full(BUCKETS, -1, dtype=np.int32)
    code[known] = np.arange(len(known))
    codes = code[buckets]
    at = np.flatnonzero(codes >= 0)
    bounds, codes = np.searchsorted(at, bounds), codes[at]
    counts = np.diff(bounds)
    width = len(known) + earlier.shape[1] + 1
    weights, mean, square = np.zeros(width), np.zeros(width), np.zeros(width)
    share = np.clip(marked.mean(), 1e-3, 1 - 1e-3) if len(marked) else 0.5
    weights[-1] = np.log(share / (1 - share))
    for step in range(1, _STEPS + 1):
        sums = np.concatenate(([0.0], np.cumsum(weights[codes])))
        scores = sums[bounds[1:]] - sums[bounds[:-1]] + earlier @ weights[len(known) : -1] + weights[-1]
        errors = 1 / (1 + np.exp(-np.clip(scores, -30, 30))) - marked
        slope = np.concatenate(
            [
                np.bincount(codes, weights=np.repeat(errors, counts), minlength=len(known)),
                errors @ earlier,
                [errors.sum()],
            ]
        ) / max(1, len(marked))
        slope[:-1] += _PENALTY * weights[:-1]
        mean = 0.9 * mean + 0.1 * slope
        square = 0.99 * square + 0.01 * slope**2
        weights -= _RATE * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-6)
    words = np.zeros(BUCKETS, dtype=np.float32)
    words[known] = weights[: len(known)]
    return LinearModel(words, weights[len(known) : -1], float(weights[-1]))


@dataclass
class ClassifierChain:
    """One model and one probability threshold for each category, in order."""

    categories: tuple[str, ...]
    models: list[LinearModel]
    thresholds: list[float]

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """A row for each text and a column for each category."""
        weighted = np.any([model.words != 0 for model in self.models], axis=0)
        buckets, bounds = features_of(texts, weighted)
        found = np.zeros((len(texts), 0))
        for model in self.models:
            found = np.column_stack([found, model.probabilities(buckets, bounds, found)])
        return found


def _rows(buckets: np.ndarray, bounds: np.ndarray, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    counts = np.diff(bounds)
    return buckets[np.repeat(chosen, counts)], np.concatenate(([0], np.cumsum(counts[chosen])))


def _best_threshold(probabilities: np.ndarray, marked: np.ndarray) -> float:
    """The threshold with the best F1 score, in the middle between two probabilities."""
    order = np.argsort(-probabilities)
    hits = np.cumsum(marked[order])
    scores = 2 * hits / (np.arange(1, len(order) + 1) + marked.sum())
    at = int(scores.argmax())
    below = probabilities[order[at + 1]] if at + 1 < len(order) else 0.0
    return float((probabilities[order[at]] + below) / 2)


def fit_chain(
    buckets: np.ndarray, bounds: np.ndarray, marks: np.ndarray, categories: tuple[str, ...]
) -> ClassifierChain:
    """Fit the models in order on rows of features; ``marks`` has a 0/1 column per category.

    A category without any marked row, or with no other, is never predicted.
    """
    fold = np.random.default_rng(3).permutation(len(marks)) % FOLDS
    earlier = np.zeros((len(marks), 0))
    models, thresholds = [], []
    for column in range(len(categories)):
        marked = marks[:, column].astype(np.float64)
        outside = np.zeros(len(marks))
        for held in range(FOLDS):
            rest = fold != held
            model = fit_linear(*_rows(buckets, bounds, rest), earlier[rest], marked[rest])
            outside[~rest] = model.probabilities(*_rows(buckets, bounds, ~rest), earlier[~rest])
        models.append(fit_linear(buckets, bounds, earlier, marked))
        mixed = 0 < marked.sum() < len(marked)
        thresholds.append(_best_threshold(outside, marked) if mixed else 2.0)
        earlier = np.column_stack([earlier, outside])
    return ClassifierChain(categories, models, thresholds)


def learn_toxicity(
    documents: DataFrame, marks: DataFrame, categories: tuple[str, ...], most: int = MOST_LABELLED
) -> ClassifierChain:
    """Fit a chain on up to ``most`` labelled documents, the same ones in each run.

    ``marks`` has ``doc_id`` and a 0/1 column for each category; rows with nulls are left out.
    """

    @F.arrow_udf("array<int>")
    def buckets_of(texts: pa.Array) -> pa.Array:
        parts = [features_of(piece) for piece in pieces(texts)]
        lists = [pa.ListArray.from_arrays(pa.array(b.astype(np.int32)), pa.array(f)) for f, b in parts]
        return pa.concat_arrays(lists or [pa.array([], pa.list_(pa.int32()))])

    chosen = (
        marks.select("doc_id", *categories)
        .dropna()
        .orderBy(F.xxhash64("doc_id"), "doc_id", *categories)
        .limit(most)
    )
    rows = (
        documents.select("doc_id", "text")
        .join(F.broadcast(chosen), "doc_id")
        .select(*categories, buckets_of("text").alias("buckets"))
        .toArrow()
    )
    sizes = pc.list_value_length(rows["buckets"]).to_numpy()
    bounds = np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))
    buckets = np.concatenate([np.zeros(0, np.int32), *(c.flatten().to_numpy() for c in rows["buckets"].chunks)])
    marked = np.column_stack([rows[c].to_numpy() for c in categories]) if len(rows) else np.zeros((0, len(categories)))
    del rows
    return fit_chain(buckets, bounds, marked, categories)


def predict(text: Column, chain: ClassifierChain) -> Column:
    """A struct with the probability of each category; a null text has no words."""

    @F.arrow_udf(", ".join(f"{name} double" for name in chain.categories))
    def score(texts: pa.Array) -> pa.Array:
        parts = [chain.probabilities(piece) for piece in pieces(texts)]
        table = np.concatenate(parts or [np.zeros((0, len(chain.categories)))])
        return pa.StructArray.from_arrays([pa.array(c) for c in table.T], names=list(chain.categories))

    return score(text)


def judge_toxicity(documents: DataFrame, chain: ClassifierChain, category: str) -> DataFrame:
    """All documents with ``toxicity``, the probabilities, and ``is_toxic`` by the given category."""
    threshold = chain.thresholds[chain.categories.index(category)]
    kept = [c for c in documents.columns if c not in ("toxicity", "is_toxic")]
    return documents.select(*kept, predict(F.col("text"), chain).alias("toxicity")).withColumn(
        "is_toxic", F.col("toxicity").getField(category) > threshold
    )
