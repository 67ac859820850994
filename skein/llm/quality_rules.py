"""Keep or drop documents by statistics, with rules learned from labelled ones.

The learner builds a decision list by sequential covering. It grows a conjunction of
thresholds that singles out bad documents, prunes it on held-out rows, removes what it
covers, and starts over until no rule is precise enough. The list becomes one Spark
conditional expression, which can be read, stored and applied without the learner.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skein.llm.words import counts_per_text, pieces, shingles_of, words_of

REPEAT_WINDOW = 8
LEAST_WORDS = 20
MOST_REPEATED_PERCENT = 30

#: Documents that rules are learned from at most; a fixed number suffices for thresholds.
MOST_LABELLED = 20_000

#: What rules may test: shares that do not depend on a document's length, and its words.
FEATURES = {
    "n_words": "n_words",
    "word_length": "word_chars / n_words",
    "symbol_share": "n_symbols / n_words",
    "mark_share": "n_marks / n_words",
    "upper_share": "n_upper / word_chars",
    "digit_share": "n_digits / word_chars",
    "repeated_share": "n_repeat_words / n_words",
    "distinct_share": "n_distinct_words / n_words",
    "repeated_lines": "n_dup_lines",
}

_WHITE = " \t\n\v\f\r"


def _byte_set(chars: str) -> np.ndarray:
    table = np.zeros(256, dtype=bool)
    table[list(chars.encode())] = True
    return table


_SYMBOLS = _byte_set("#*$%&|<>")
_MARKS = _byte_set("!\"'()+-/:;=?@[\\]^_`{}~")
_UPPER = _byte_set("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
_DIGITS = _byte_set("0123456789")

_STATISTICS = (
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
    "n_distinct_words", "n_marks", "n_upper", "n_digits",
)


def _repeated_lines(text: str) -> int:
    seen: set[str] = set()
    repeated = 0
    for line in text.split("\n"):
        if line.strip(_WHITE):
            repeated += line in seen
            seen.add(line)
    return repeated


def measure(texts: pa.Array) -> dict[str, np.ndarray]:
    """The statistics of each text of an Arrow array."""
    words = words_of(texts, fold_case=False)
    counts = np.diff(words.bounds)
    owner = np.repeat(np.arange(len(counts)), counts)
    char_begins = (words.data & 0xC0) != 0x80
    white = np.isin(words.data, np.frombuffer(_WHITE.encode(), dtype=np.uint8))

    order = np.lexsort((words.hashes, owner))
    fresh = np.ones(len(order), dtype=bool)
    fresh[1:] = (np.diff(words.hashes[order]) != 0) | (np.diff(owner[order]) != 0)

    hashes, bounds = shingles_of(words.hashes, words.bounds, REPEAT_WINDOW)
    text_of = np.repeat(np.arange(len(counts)), np.diff(bounds))
    order_w = np.lexsort((hashes, text_of))
    same = (np.diff(hashes[order_w]) == 0) & (np.diff(text_of[order_w]) == 0)
    twice = np.zeros(len(hashes), dtype=bool)
    twice[order_w[1:][same]] = True
    twice[order_w[:-1][same]] = True
    first_word = np.flatnonzero(twice) - bounds[text_of[twice]] + words.bounds[text_of[twice]]
    cover = np.zeros(len(words.hashes) + REPEAT_WINDOW + 1, dtype=np.int64)
    np.add.at(cover, first_word, 1)
    np.add.at(cover, first_word + REPEAT_WINDOW, -1)
    covered = np.cumsum(cover)[: len(words.hashes)] > 0

    return {
        "n_words": counts,
        "word_chars": counts_per_text(char_begins & ~white, words.edges),
        "n_symbols": counts_per_text(_SYMBOLS[words.data], words.edges),
        "n_dup_lines": np.array([_repeated_lines(t.as_py() or "") for t in texts], dtype=np.int64),
        "n_repeat_words": counts_per_text(covered, words.bounds),
        "n_distinct_words": np.bincount(owner[order][fresh], minlength=len(counts)),
        "n_marks": counts_per_text(_MARKS[words.data], words.edges),
        "n_upper": counts_per_text(_UPPER[words.data], words.edges),
        "n_digits": counts_per_text(_DIGITS[words.data], words.edges),
    }


def statistics(text: Column) -> Column:
    """A struct of counts of a text; a null text has no words, and all counts are 0."""

    @F.arrow_udf(", ".join(f"{name} long" for name in _STATISTICS))
    def count(texts: pa.Array) -> pa.Array:
        parts = [measure(piece) for piece in pieces(texts)]
        columns = [
            np.concatenate([part[name] for part in parts] or [np.zeros(0)]).astype(np.int64)
            for name in _STATISTICS
        ]
        return pa.StructArray.from_arrays([pa.array(c) for c in columns], names=list(_STATISTICS))

    return count(text)


def base_failed() -> Column:
    """Too short, or too much of it in repeated word windows."""
    repeated = 100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words")
    return (F.col("n_words") < LEAST_WORDS) | repeated


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    threshold: float

    def holds(self, rows: pd.DataFrame) -> np.ndarray:
        values = rows[self.feature].to_numpy()
        return values > self.threshold if self.above else values <= self.threshold

    def sql(self) -> str:
        return f"{FEATURES[self.feature]} {'>' if self.above else '<='} {self.threshold!r}D"


Rule = tuple[Condition, ...]


def _covered(rule: Rule, rows: pd.DataFrame) -> np.ndarray:
    held = np.ones(len(rows), dtype=bool)
    for condition in rule:
        held &= condition.holds(rows)
    return held


def _best_condition(rows: pd.DataFrame, bad: np.ndarray) -> tuple[float, Condition] | None:
    """The threshold with the greatest FOIL information gain over the given rows."""
    now = np.log2(bad.mean())
    best = None
    for feature in FEATURES:
        values = rows[feature].to_numpy()
        order = np.argsort(values, kind="stable")
        ordered, hits = values[order], np.cumsum(bad[order])
        cuts = np.flatnonzero(np.diff(ordered) > 0)
        for above in (False, True):
            p = hits[-1] - hits[cuts] if above else hits[cuts]
            n = len(rows) - cuts - 1 if above else cuts + 1
            with np.errstate(divide="ignore", invalid="ignore"):
                gains = np.where(p > 0, p * (np.log2(p / n) - now), -np.inf)
            if len(gains) and (best is None or gains.max() > best[0]):
                at = cuts[int(gains.argmax())]
                middle = float((ordered[at] + ordered[at + 1]) / 2)
                best = float(gains.max()), Condition(feature, above, middle)
    return best


def _grow(rows: pd.DataFrame, bad: np.ndarray) -> Rule:
    rule: Rule = ()
    while 0 < bad.sum() < len(bad):
        found = _best_condition(rows, bad)
        if found is None or found[0] <= 1e-9:
            break
        rule += (found[1],)
        held = found[1].holds(rows)
        rows, bad = rows[held], bad[held]
    return rule


def _prune(rule: Rule, rows: pd.DataFrame, bad: np.ndarray) -> Rule:
    """The beginning of the rule that separates held-out rows best, the shortest among equals."""

    def worth(part: Rule) -> float:
        held = _covered(part, rows)
        return (2 * bad[held].sum() - held.sum()) / max(1, held.sum())

    return max((rule[:n] for n in range(1, len(rule) + 1)), key=worth, default=())


def learn_rules(
    rows: pd.DataFrame, bad: np.ndarray, least_precision: float = 0.9, least_rows: int = 5
) -> list[Rule]:
    """Rules that find bad rows, in the order in which they were learned.

    A rule stays if at least ``least_precision`` of the rows that it covers are bad, among
    all that are left, and it covers ``least_rows`` bad ones. Without rows of both kinds
    there are no rules.
    """
    rules: list[Rule] = []
    random = np.random.default_rng(7)
    while bad.any() and not bad.all():
        growing = random.random(len(rows)) < 2 / 3
        rule = _grow(rows[growing], bad[growing])
        rule = _prune(rule, rows[~growing], bad[~growing])
        held = _covered(rule, rows)
        hits = bad[held].sum()
        if not rule or hits < least_rows or hits < least_precision * held.sum():
            break
        rules.append(rule)
        rows, bad = rows[~held], bad[~held]
    return rules


def rules_expression(rules: list[Rule]) -> Column:
    """True unless a rule fires; the first that does decides."""
    verdict = F.when(F.lit(False), False)
    for rule in rules:
        verdict = verdict.when(F.expr(" AND ".join(c.sql() for c in rule)), False)
    return verdict.otherwise(True)


def labelled_statistics(
    documents: DataFrame, labels: DataFrame, most: int = MOST_LABELLED
) -> tuple[pd.DataFrame, np.ndarray]:
    """Features of up to ``most`` labelled documents that pass the base tests, and which are bad.

    ``labels`` has ``doc_id`` and ``quality``, 0 for bad. The sample is the same in each run.
    """
    chosen = (
        labels.select("doc_id", "quality")
        .dropna()
        .orderBy(F.xxhash64("doc_id"), "doc_id", "quality")
        .limit(most)
    )
    counted = (
        documents.select("doc_id", "text")
        .join(F.broadcast(chosen), "doc_id")
        .select("quality", statistics(F.col("text")).alias("counted"))
        .select("quality", "counted.*")
        .where(~base_failed())
        .select("quality", *(F.expr(sql).cast("double").alias(k) for k, sql in FEATURES.items()))
        .toPandas()
    )
    return counted[list(FEATURES)], (counted["quality"] == 0).to_numpy()


def filter_by_quality(documents: DataFrame, rules: list[Rule]) -> DataFrame:
    """Statistics and verdicts of all documents, one row for each.

    ``kept`` is false for documents that fail the base tests, and else what the rules say.
    """
    counted = documents.select("doc_id", statistics(F.col("text")).alias("counted"))
    return (
        counted.select("doc_id", "counted.*")
        .withColumn("base_failed", base_failed())
        .withColumn("kept", ~F.col("base_failed") & rules_expression(rules))
        .select("doc_id", *_STATISTICS[:5], "base_failed", "kept", *_STATISTICS[5:])
    )
