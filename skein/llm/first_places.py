"""Match everything that has a key with the first one that has it, however many do."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Rows of one key are spread over so many groups.
SPREAD = 64


def join_key(rows: DataFrame, key: str, place: Column, facts: list[Column], wanted: str, kept: str) -> DataFrame:
    """The rows whose key has ``facts`` as ``wanted``, with the fact named ``kept``.

    Each row gets one of SPREAD numbers, and is joined by key and number, so a key that a third
    of all rows have fills no task by itself. The fact is sent once to each number that
    its key has; a bit mask, built while counting, tells which ones these are.
    """
    numbered = rows.withColumn("part", F.pmod(F.hash(place), F.lit(SPREAD)))
    keys = (
        numbered.groupBy(key)
        .agg(*facts, F.bit_or(F.expr("shiftleft(1L, part)")).alias("parts"))
        .where(wanted)
        .withColumn("part", F.explode(F.expr(f"filter(sequence(0, {SPREAD - 1}), i -> getbit(parts, i) = 1)")))
        .select(key, "part", kept)
    )
    return numbered.join(keys, [key, "part"]).drop("part")


def join_first(rows: DataFrame, key: str, place: Column) -> DataFrame:
    """The rows whose key occurs at several places, with the least of these as ``first``."""
    facts = [F.min(place).alias("first"), F.max(place).alias("last")]
    return join_key(rows, key, place, facts, "NOT first <=> last", "first")


def join_count(rows: DataFrame, key: str) -> DataFrame:
    """The rows whose key occurs in several documents, with the number of its rows as ``n_places``."""
    facts = [F.count(F.lit(1)).alias("n_places"), F.min("doc_id").alias("low"), F.max("doc_id").alias("high")]
    return join_key(rows, key, F.struct("doc_id", "at"), facts, "low < high", "n_places")
