"""Judge urls by host and path rules and by wildcard patterns.

All patterns run at once as one bit-parallel automaton: every pattern character is
a bit, the bits of all patterns are packed into a row of 64-bit words, and one
shift and one AND move every pattern on by one character. The automaton steps
through a whole batch of urls together.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from skein.llm.words import utf8

ALLOW, BLOCK = "allow", "block"

#: Between host and path in the text that patterns are matched with; neither holds it.
SEPARATOR = "#"


@dataclass(frozen=True)
class Rule:
    """``verdict`` for ``host`` and all its subdomains where the path starts with ``path``."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path


SITE_RULES = (
    Rule(BLOCK, "net", "/"),
    Rule(ALLOW, "example.net", "/en/"),
    Rule(BLOCK, "example.com", "/de/"),
    Rule(ALLOW, "org", "/fr/"),
)

#: Hosts of no use in a corpus, by the words in their names. ``*`` is any text, ``?`` one byte.
UNWANTED_HOSTS = (
    "*.ads-*#*",
    "*.adult-*#*",
    "*.free-bets.*#*",
    "*-pills.*#*",
    "*casino*#*",
    "*.spam-*#*",
)


class WildcardAutomaton:
    """Shift-And masks of many wildcard patterns, each of which must match a whole text.

    A pattern of n characters besides ``*`` takes n + 1 bits: the first stands for its
    start, the last for a full match. A state before a ``*`` stays on at any character.
    """

    def __init__(self, patterns: tuple[str, ...]):
        bits = sum(len(p.replace("*", "").encode()) + 1 for p in patterns)
        self.words = max(1, -(-bits // 64))
        self.masks = np.zeros((256, self.words), dtype=np.uint64)
        self.loops = np.zeros(self.words, dtype=np.uint64)
        self.begin = np.zeros(self.words, dtype=np.uint64)
        self.accepts: list[tuple[int, np.uint64]] = []
        at = 0
        for pattern in patterns:
            self._set(self.begin, at)
            for byte in pattern.encode():
                if byte == ord("*"):
                    self._set(self.loops, at)
                    continue
                at += 1
                for row in self.masks if byte == ord("?") else (self.masks[byte],):
                    self._set(row, at)
            self.accepts.append((at // 64, np.uint64(1 << at % 64)))
            at += 1

    @staticmethod
    def _set(row: np.ndarray, bit: int) -> None:
        row[bit // 64] |= np.uint64(1 << bit % 64)

    def matches(self, texts: pa.Array) -> np.ndarray:
        """For each text and pattern, whether the pattern matches it."""
        data, edges = utf8(texts)
        sizes = np.diff(edges)
        order = np.argsort(-sizes, kind="stable")
        begins, sizes = edges[:-1][order], sizes[order]
        states = np.tile(self.begin, (len(sizes), 1))
        running = len(sizes)
        for step in range(int(sizes[0]) if len(sizes) else 0):
            while sizes[running - 1] <= step:
                running -= 1
            now = states[:running]
            moved = now << np.uint64(1)
            moved[:, 1:] |= now[:, :-1] >> np.uint64(63)
            moved &= self.masks[data[begins[:running] + step]]
            states[:running] = moved | (now & self.loops)
        found = np.zeros((len(sizes), len(self.accepts)), dtype=bool)
        for k, (word, bit) in enumerate(self.accepts):
            found[order, k] = (states[:, word] & bit) != 0
        return found


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, A-Z in lower case."""
    host = F.regexp_extract(_after_scheme(url), r"^([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end."""
    return F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1)


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.substr(url, at + 3)).otherwise("")


def judge(
    url: Column,
    rules: tuple[Rule, ...] = SITE_RULES,
    unwanted: tuple[str, ...] = UNWANTED_HOSTS,
) -> Column:
    """A struct of ``rule`` and ``verdict`` for a url.

    The longest of the fitting ``rules`` decides. Where none fits, ``rule`` is null and
    the verdict is block if one of the ``unwanted`` patterns matches ``.host#path``,
    else allow. A null url, or one without ``://``, has an empty host and path, which
    no rule fits.
    """
    ranked = sorted(rules, key=lambda rule: (-len(rule.name), rule.name))
    automaton = WildcardAutomaton(
        (*(f"*.{rule.host}{SEPARATOR}{rule.path}*" for rule in ranked), *unwanted)
    )

    @F.arrow_udf("int")
    def first_match(texts: pa.Array) -> pa.Array:
        found = automaton.matches(texts)
        none = np.ones((len(found), 1), dtype=bool)
        return pa.array(np.argmax(np.hstack([found, none]), axis=1), pa.int32())

    joined = F.concat(F.lit("."), url_host(url), F.lit(SEPARATOR), url_path(url))
    verdicts = [r.verdict for r in ranked] + [BLOCK] * len(unwanted) + [ALLOW]
    names = [r.name for r in ranked] + [None] * (len(unwanted) + 1)
    choices = F.array(
        *(
            F.struct(F.lit(name).cast("string").alias("rule"), F.lit(verdict).alias("verdict"))
            for name, verdict in zip(names, verdicts, strict=True)
        )
    )
    return F.get(choices, first_match(joined))
