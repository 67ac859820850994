"""Find personal data in texts by growing it from anchors.

One Aho-Corasick pass finds the anchors: at-signs, plus signs, url schemes and words
that announce an identifier. From each anchor a small parser moves to the borders of
the value and checks it. Numbers that need no cue (IP addresses, payment cards) are
found by their digits. Positions are code points, ends exclusive.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

Span = tuple[int, int]

#: In the order in which spans are listed. The first four follow fixed patterns.
FIXED_KINDS = ("email", "ip", "card", "phone")
CUED_KINDS = ("address", "account")

_LOCAL_CHARS = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
_EMAIL_HOST = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
#: Digits are never given back, so a long run of them is read once.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

#: A web address is personal if it carries a login or leads to a member's page.
_ADDRESS = re.compile(
    r"://(?:[^\s/?#@]+@[^\s/?#\"'<>]+|[^\s/?#\"'<>]+/(?:~|@|users?/|u/|profile/|members?/)\w)[^\s\"'<>]*"
)
_SCHEME = re.compile(r"[A-Za-z][A-Za-z0-9+.-]{0,15}$")

#: Words before a login secret.
SECRET_CUES = ("password", "passwd", "token", "api_key", "api key", "secret")
#: Words before the number of an account or document, or before a login secret.
ACCOUNT_CUES = (
    "iban", "account", "acct", "passport", "ssn", "social security", "tax id",
    "customer id", "user id", *SECRET_CUES,
)
_ACCOUNT = re.compile(
    r"(?: ?(?:no\.?|nr\.?|number|id))?(?: ?[:=#] ?| )[\"']?(?P<value>[A-Za-z0-9](?:[ _/+.-]?[A-Za-z0-9]){0,79})"
)
_LEAST_ACCOUNT_DIGITS = 6
#: A secret follows a colon or an equals sign, whatever its characters; in quotes it may hold spaces.
_SECRET = re.compile(
    r"""(?:[ _-]?key)?["']?[ \t]?(?::|=>?)[ \t]*"""
    r"""(?:"(?P<double>[^"\r\n]{6,})"|'(?P<single>[^'\r\n]{6,})'|(?P<bare>[^\s"'<>,;&]{5,}[^\s"'<>,;&.]))""",
    re.IGNORECASE,
)


def anchors() -> ahocorasick.Automaton:
    """The automaton of all anchors; identifier cues in lower, title and upper case."""
    found = ahocorasick.Automaton()
    found.add_word("@", ("email", 1))
    found.add_word("+", ("phone", 1))
    found.add_word("://", ("address", 3))
    for cue in ACCOUNT_CUES:
        for written in {cue, cue.capitalize(), cue.title(), cue.upper()}:
            found.add_word(written, ("account", len(written)))
    found.make_automaton()
    return found


def find_spans(text: str, automaton: ahocorasick.Automaton) -> dict[str, list[Span]]:
    """All spans of personal data in a text, by kind, each list ordered by start."""
    spans: dict[str, list[Span]] = {kind: [] for kind in (*FIXED_KINDS, *CUED_KINDS)}
    reached = dict.fromkeys(spans, 0)
    for last, (kind, size) in automaton.iter(text):
        start = last - size + 1
        if start < reached[kind]:
            continue
        span = _GROW[kind](text, start, last + 1, reached[kind])
        if span is None:
            continue
        reached[kind] = span[1]
        if kind != "phone" or 9 <= _digits(text[span[0] : span[1]]) <= 15:
            spans[kind].append(span)
    spans["ip"] = [m.span() for m in _IP.finditer(text) if _is_ip(m[0])]
    spans["card"] = [m.span() for m in _CARD.finditer(text) if _is_card(m[0])]
    return spans


def _grow_email(text: str, start: int, end: int, floor: int) -> Span | None:
    host = _EMAIL_HOST.match(text, start)
    if host is None:
        return None
    begin = start
    while begin > floor and text[begin - 1] in _LOCAL_CHARS:
        begin -= 1
    return (begin, host.end()) if begin < start else None


def _grow_phone(text: str, start: int, end: int, floor: int) -> Span | None:
    number = _PHONE.match(text, start)
    return number and number.span()


def _grow_address(text: str, start: int, end: int, floor: int) -> Span | None:
    rest = _ADDRESS.match(text, start)
    scheme = _SCHEME.search(text[max(floor, start - 16) : start])
    return (start - len(scheme[0]), rest.end()) if rest and scheme else None


def _grow_account(text: str, start: int, end: int, floor: int) -> Span | None:
    if start and text[start - 1].isalnum():
        return None
    number = _grow_number(text, end)
    secret = _SECRET.match(text, end) if text[start:end].lower() in SECRET_CUES else None
    if secret is None:
        return number
    # A number may go on behind a space, where a secret ends.
    return max(filter(None, (number, secret.span(secret.lastgroup))), key=lambda span: span[1])


def _grow_number(text: str, end: int) -> Span | None:
    """The number of an account or document behind a cue that ends here."""
    found = _ACCOUNT.match(text, end)
    if found is None:
        return None
    begin, stop = found.span("value")
    # A value ends before the first word without a digit.
    for word in re.finditer(r" ?[^ ]+", text[begin:stop]):
        if not _digits(word[0]):
            stop = begin + word.start()
            break
    return (begin, stop) if _digits(text[begin:stop]) >= _LEAST_ACCOUNT_DIGITS else None


_GROW = {
    "email": _grow_email,
    "phone": _grow_phone,
    "address": _grow_address,
    "account": _grow_account,
}


def _digits(text: str) -> int:
    return sum("0" <= c <= "9" for c in text)


def _is_ip(text: str) -> bool:
    parts = (part.lstrip("0") for part in text.split("."))
    return all(len(part) <= 3 and int(part or 0) <= 255 for part in parts)


def _is_card(text: str) -> bool:
    """13 to 19 digits whose Luhn sum is a multiple of ten."""
    if len(text) > 2 * 19:
        return False
    digits = [int(c) for c in text if c not in " -"]
    if not 13 <= len(digits) <= 19:
        return False
    doubled = (d * 2 - 9 if d > 4 else d * 2 for d in digits[-2::-2])
    return (sum(digits[-1::-2]) + sum(doubled)) % 10 == 0


def _listed(spans: dict[str, list[Span]], kinds: tuple[str, ...]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind in kinds for start, end in spans[kind])


def personal_data(text: Column) -> Column:
    """A struct with the number of spans of each fixed kind, their hash, and all spans.

    ``base_sha256`` is the hash of the spans of the fixed kinds as ``kind:start:end``,
    joined by commas; ``spans`` lists those of every kind in the same way. A null text is
    empty and has no spans.
    """

    @F.arrow_udf(
        "n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string"
    )
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        automaton = anchors()
        for texts in batches:
            rows = []
            for value in texts:
                spans = find_spans(value.as_py() or "", automaton)
                row = {f"n_{kind}": len(spans[kind]) for kind in FIXED_KINDS}
                row["base_sha256"] = hashlib.sha256(_listed(spans, FIXED_KINDS).encode()).hexdigest()
                row["spans"] = _listed(spans, (*FIXED_KINDS, *CUED_KINDS))
                rows.append(row)
            yield pa.array(rows, type=_SCANNED)

    return scan(text)


_SCANNED = pa.struct(
    [(f"n_{kind}", pa.int64()) for kind in FIXED_KINDS]
    + [("base_sha256", pa.string()), ("spans", pa.string())]
)
