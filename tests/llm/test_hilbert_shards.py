"""Sharding along a Hilbert curve. All rows are made up."""

from __future__ import annotations

import tempfile
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from skein.llm import hilbert_shards


@pytest.mark.parametrize("axes,bits", [(2, 4), (3, 3)])
def test_curve_visits_every_cell_by_single_steps(axes, bits):
    cells = np.indices((1 << bits,) * axes).reshape(axes, -1)
    index = hilbert_shards.hilbert_index(list(cells), bits)
    assert sorted(index) == list(range(1 << bits * axes))
    steps = np.abs(np.diff(cells[:, np.argsort(index)], axis=1)).sum(axis=0)
    assert (steps == 1).all()


def _check(rows, shards):
    """Shards differ by one row at most, and slots have no gaps."""
    slots = defaultdict(list)
    for row in rows:
        slots[row["shard"]].append(row["slot"])
    sizes = [len(slots[shard]) for shard in range(shards)]
    assert set(slots) <= set(range(shards)) and max(sizes) - min(sizes) <= 1
    assert all(sorted(held) == list(range(len(held))) for held in slots.values())


def test_shards_are_equal_and_prune_every_dimension(spark):
    rows = spark.range(4000).select(
        "id", (F.hash("id") % 1000).alias("length"), F.concat(F.lit("s"), F.abs(F.hash("id", F.lit(1))) % 50).alias("source")
    )
    sharded = hilbert_shards.shard_rows(rows, ["length", "source"], 16, "id")
    _check(sharded.collect(), 16)
    path = f"{tempfile.mkdtemp(prefix='skein-shards-')}/rows"
    hilbert_shards.write_shards(sharded, path)
    stored = spark.read.parquet(path)
    assert stored.count() == 4000 and len({r.f for r in stored.select(F.input_file_name().alias("f")).collect()}) == 16
    ranges = hilbert_shards.shard_ranges(stored, ["length", "source"]).collect()
    # A search for one value of either dimension skips at least half of the shards.
    assert sum(r["least_length"] <= 500 <= r["most_length"] for r in ranges) <= 8
    assert sum(r["least_source"] <= "s25" <= r["most_source"] for r in ranges) <= 8


def test_one_cell_nulls_repeats_and_few_rows(spark):
    schema = "id long, length long, source string, slot string"
    same = [(1, 5, "a", "x")] * 700 + [(None, None, None, None)] * 300
    sharded = hilbert_shards.shard_rows(spark.createDataFrame(same, schema).repartition(4), ["length", "source"], 7, "id")
    _check(sharded.collect(), 7)
    assert Counter(r.id for r in sharded.collect()) == {1: 700, None: 300}
    few = hilbert_shards.shard_rows(spark.createDataFrame(same[:2], schema), ["length", "source"], 7, "id")
    _check(few.collect(), 7)
    assert hilbert_shards.shard_rows(spark.createDataFrame([], schema), ["length", "source"], 7, "id").collect() == []
