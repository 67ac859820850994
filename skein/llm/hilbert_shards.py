"""Deal rows to shards along a Hilbert curve through their metadata.

Each dimension is cut at its quantiles into cells of about equally many rows. The
Hilbert index of a row's cells then orders all rows so that rows that are close in
every dimension are close in the order, and equal runs of it are the shards. A shard
covers a small range of every dimension, not of the first one only, so a reader skips
most of them by their least and greatest values, whichever columns it filters by.

Only the quantiles and the number of rows of each sorted range come to the driver. A
cell that holds many rows is spread over several tasks, as ranges are cut by the tie
breaker and the place of the row in its input, too.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from skein.session import run_folder

#: Bits for each dimension: 64 cells.
CELL_BITS = 6
#: Greatest rank error of a quantile is one part in so many rows.
QUANTILE_ACCURACY = 10_000
_TEXT_BYTES = 7


def hilbert_index(cells: list[np.ndarray], bits: int) -> np.ndarray:
    """Where points with these cell numbers lie on the Hilbert curve.

    Each cell number has ``bits`` bits; all together must fit in 63. The axes are turned
    and flipped from the largest square to the smallest (Skilling's transform), then
    their bits are interleaved.
    """
    axes = [np.array(c, dtype=np.int64) for c in cells]
    for level in range(bits - 1, 0, -1):
        below = (1 << level) - 1
        for axis in axes:
            upper = (axis >> level) & 1 == 1
            exchanged = np.where(upper, 0, (axes[0] ^ axis) & below)
            axes[0] ^= np.where(upper, below, exchanged)
            axis ^= exchanged
    for before, axis in zip(axes, axes[1:], strict=False):
        axis ^= before
    flipped = np.zeros_like(axes[0])
    for level in range(bits - 1, 0, -1):
        flipped ^= np.where((axes[-1] >> level) & 1 == 1, (1 << level) - 1, 0)
    index = np.zeros_like(axes[0])
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            index = (index << 1) | (((axis ^ flipped) >> level) & 1)
    return index


def _as_number(rows: DataFrame, name: str) -> Column:
    """A dimension as a number in the same order; texts by their first bytes, null as the least."""
    column = F.col(name)
    if isinstance(rows.schema[name].dataType, StringType):
        padded = F.rpad(F.hex(F.encode(column, "UTF-8")), 2 * _TEXT_BYTES, "0")
        column = F.conv(padded, 16, 10)
    return F.coalesce(column.cast("double"), F.lit(float("-inf")))


def _curve(dimensions: list[Column], cuts: list[list[float]], bits: int) -> Column:
    @F.arrow_udf("long")
    def place(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for columns in batches:
            cells = [np.searchsorted(cut, column, side="right") for cut, column in zip(cuts, columns, strict=True)]
            yield pa.array(hilbert_index(cells, bits))

    return place(*dimensions)


def shard_rows(rows: DataFrame, dimensions: list[str], shards: int, tie_breaker: str, bits: int = CELL_BITS) -> DataFrame:
    """``rows`` with their ``curve`` index, ``shard`` and gapless ``slot`` in it from 0.

    The numbers of rows of two shards differ by one at most. Dimensions are numbers or
    texts, two or more; a null is less than any value, and of texts the first seven
    bytes count. Rows of one cell are ordered by ``tie_breaker``; equal rows each get a
    slot of their own. A table without rows gives none. Columns named ``curve``, ``shard``
    or ``slot`` are replaced.
    """
    rows = rows.drop("curve", "shard", "slot")
    numbers = [_as_number(rows, name) for name in dimensions]
    parts = [i / (1 << bits) for i in range(1, 1 << bits)]
    quantiles = [F.percentile_approx(n, parts, QUANTILE_ACCURACY).alias(f"q{i}") for i, n in enumerate(numbers)]
    cuts = [list(cut or []) for cut in rows.agg(*quantiles).first()]
    placed = rows.withColumn("curve", _curve(numbers, cuts, bits)).withColumn("_place", F.monotonically_increasing_id())
    order = ["curve", tie_breaker, "_place"]
    ranged = placed.repartitionByRange(*order).sortWithinPartitions(*order)
    # The place in a range is written with the row, so reading again can't change it.
    in_range = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    path = f"{run_folder(rows.sparkSession, 'sharded_rows')}/ranges"
    ranged.drop("_place").withColumns({"_range": F.spark_partition_id(), "_row": in_range}).write.parquet(path)
    stored = rows.sparkSession.read.parquet(path)
    # One row for each range: their number is that of the tasks.
    sizes = stored.groupBy("_range").agg(F.count(F.lit(1)).alias("_size"))
    before = F.sum("_size").over(Window.orderBy("_range")) - F.col("_size")
    total = F.sum("_size").over(Window.partitionBy())
    starts = sizes.select("_range", before.alias("_before"), total.alias("_total"))
    rank = F.col("_before") + F.col("_row")
    return (
        stored.join(starts, "_range")
        .withColumn("shard", F.expr(f"(_before + _row) * {shards} div _total").cast("int"))
        .withColumn("slot", rank - F.expr(f"(shard * _total + {shards - 1}) div {shards}"))
        .drop("_range", "_row", "_before", "_total")
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Store each shard as a file of its own under ``path``, ordered along the curve."""
    shards = sharded.agg(F.max("shard")).first()[0]
    files = sharded.repartitionById((shards or 0) + 1, "shard").sortWithinPartitions("shard", "slot")
    files.write.partitionBy("shard").parquet(path)


def shard_ranges(sharded: DataFrame, dimensions: list[str]) -> DataFrame:
    """The least and greatest value of every dimension in each shard: what a reader prunes by."""
    bounds = [f(d).alias(f"{name}_{d}") for d in dimensions for name, f in (("least", F.min), ("most", F.max))]
    return sharded.groupBy("shard").agg(F.count(F.lit(1)).alias("n_rows"), *bounds)
