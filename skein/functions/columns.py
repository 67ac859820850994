"""Scalar column helpers shared by the reports.

All of them are compositions of built-in Spark expressions, so they stay inside
whole-stage code generation and never call back into Python. Each one tolerates
bad input by returning null instead of failing the query, which matters with
ANSI mode on (Spark's default).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from skein import schemas

ColumnOrName = Column | str

# An ISO-8601 instant with an explicit zone: `2026-03-02T10:00:00.000Z` or `+01:00`.
_ISO_INSTANT = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:?\d{2})$"

_MICROS_PER_DAY = 86_400_000_000
_MICROS_PER_HOUR = 3_600_000_000


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def cast_long(c: ColumnOrName) -> Column:
    """Text to a 64-bit integer; surrounding white space is ignored.

    Anything that is not a whole number in range (blank, ``NaN``, ``1.5``,
    exponent form) gives null rather than an error.
    """
    return F.trim(_col(c).cast("string")).try_cast("long")


def cast_string(c: ColumnOrName) -> Column:
    """Bytes (a topic key or value) to UTF-8 text."""
    return _col(c).cast("string")


def parse_post_json(c: ColumnOrName, schema: str = schemas.STREAM_POST_STRUCT) -> Column:
    """JSON text to the post struct.

    Unknown keys are ignored and missing keys are null. Malformed text gives a
    null struct instead of failing the query.
    """
    return F.from_json(_col(c), schema, {"mode": "PERMISSIVE"})


def array_item(c: ColumnOrName, index: int) -> Column:
    """Zero-based array element; null when the array is null or too short."""
    return F.get(_col(c), F.lit(index))


def array_element(c: ColumnOrName, position: int) -> Column:
    """One-based array element; null when out of range."""
    return F.try_element_at(_col(c), F.lit(position))


def array_field(c: ColumnOrName, name: str) -> Column:
    """One field of each struct of an array, as an array in the same order."""
    return _col(c).getField(name)


def parse_instant(c: ColumnOrName) -> Column:
    """An ISO-8601 instant with a zone to a timestamp; null when it does not parse.

    Strings without a zone are rejected rather than read in the session time
    zone, so results never depend on where the job runs.
    """
    s = _col(c)
    return F.when(s.rlike(_ISO_INSTANT), F.try_to_timestamp(s))


def day_of(ts: ColumnOrName) -> Column:
    """UTC calendar date of a timestamp, independent of the session time zone."""
    micros = F.unix_micros(_col(ts))
    return F.date_from_unix_date(F.floor(micros / F.lit(_MICROS_PER_DAY)).cast("int"))


def hour_of(ts: ColumnOrName) -> Column:
    """A timestamp truncated to its UTC hour."""
    micros = F.unix_micros(_col(ts))
    return F.timestamp_micros(F.floor(micros / F.lit(_MICROS_PER_HOUR)) * F.lit(_MICROS_PER_HOUR))


def url_host(c: ColumnOrName) -> Column:
    """Lower-cased host of a URL, without user info or port; null when absent."""
    host = F.regexp_extract(_col(c), r"^[A-Za-z][A-Za-z0-9+.\-]*://(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:]*)", 1)
    return F.when(host != "", F.lower(host))


def contains_word(text: ColumnOrName, word: Column | str) -> Column:
    """True when ``word`` (a column, or the word itself) occurs in the text as a whole word, ignoring case.

    A word boundary is any change between a word character and a non-word
    character, Unicode-aware, so ``sport`` matches ``Sport!`` and ``#sport``
    but not ``transport`` or ``sports``.
    """
    word = F.lit(word) if isinstance(word, str) else word
    quoted = F.concat(F.lit(r"\Q"), F.replace(word, F.lit(r"\E"), F.lit(r"\E\\E\Q")), F.lit(r"\E"))
    pattern = F.concat(F.lit(r"(?iU)(?<![\p{L}\p{N}_])"), quoted, F.lit(r"(?![\p{L}\p{N}_])"))
    return F.coalesce(F.rlike(_col(text), pattern), F.lit(False))
