"""Phrase mining against a plain count of all phrases. All texts are made up."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np

from skein.llm import collocations

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain(rows, least, inside, top):
    """The same ranking from one table of all phrases."""
    counts, totals = Counter(), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            counts.update((lang, tuple(words[i : i + k])) for k in range(1, 5) for i in range(len(words) - k + 1))
    found = {key: n for key, n in counts.items() if n >= least and len(key[1]) > 1}
    dropped = {
        (lang, phrase[i : i + k])
        for (lang, phrase), n in found.items()
        for k in range(2, len(phrase))
        for i in range(len(phrase) - k + 1)
        if 100 * n >= inside * found[lang, phrase[i : i + k]]
    }
    ranked = defaultdict(list)
    for (lang, phrase), a in found.items():
        if (lang, phrase) not in dropped:
            sides = [(counts[lang, phrase[:k]], counts[lang, phrase[k:]]) for k in range(1, len(phrase))]
            score, _, left, right = min((2_000_000 * a // (x + y), k, x, y) for k, (x, y) in enumerate(sides))
            ranked[lang].append((-score, -a, " ".join(phrase).encode(), left, right))
    return {
        (lang, rank, phrase.decode(), -a, left, right, totals[lang], -score)
        for lang, best in ranked.items()
        for rank, (score, a, phrase, left, right) in enumerate(sorted(best)[:top], 1)
    }


def mined(spark, rows, **settings):
    df = spark.createDataFrame([(*row, "x", 1) for row in rows], "lang string, text string, phrase string, n int")
    found = [tuple(r) for r in collocations.collocations(df.repartition(3), **settings).collect()]
    assert len(found) == len(set(found))
    return set(found)


def test_ranking_equals_plain_counts(spark):
    pick = random.Random(3)
    marks = ["", "", "", ",", ".", "\n", "\t", "  ", "!?"]
    rows = [
        (pick.choice(["en", "de", None, "und"]), " ".join(pick.choice("Aa B c ÄÖ d\x00e f".split(" ")) + pick.choice(marks) for _ in range(60)))
        for _ in range(120)
    ]
    rows += rows[:20] + [("en", None), ("en", ""), ("xx", " \t\n"), ("xx", "one")]
    for settings in ({"least": 30, "inside": 80, "top": 2000}, {"least": 5, "inside": 50, "top": 7}):
        assert mined(spark, rows, **settings) == plain(rows, **settings)


def test_one_very_long_text_and_no_text(spark):
    rows = [("en", "red green blue " * 40_000)]
    assert mined(spark, rows) == plain(rows, 30, 80, 2000)
    assert mined(spark, []) == set()


def test_trie_keeps_counts_when_it_bursts_and_spills():
    trie = collocations.PhraseTrie(most=500, burst=20)
    pick = np.random.default_rng(1)
    expected, held = Counter(), Counter()
    for _ in range(30):
        first, second, third = pick.integers(1, 12, (3, 400))
        rest = second | (third << 21)
        expected.update(zip(first.tolist(), rest.tolist()))
        trie.add(first, rest)
        if trie.is_full():
            for word, others, n in zip(*trie.spill(), strict=True):
                held[int(word), int(others)] += int(n)
    run = [column.tolist() for column in trie.spill(everything=True)]
    assert list(zip(run[0], run[1])) == sorted(zip(run[0], run[1]))
    for word, others, n in zip(*run, strict=True):
        held[word, others] += n
    assert held == expected
