"""Places whose area holds a point.

A grid turns the search into an equi-join. Every box is filed under cells about as large as
itself, so it takes four at most, be it a street or the world. A point looks into
its one cell of each size that boxes use. Only boxes that share a cell with the point
are then tested exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skein.functions import array_item

#: The smallest cells are 360 / 2**16 degrees wide, about 600 m.
FINEST = 16
#: Copies of each box, so that the points of a busy cell are spread over several tasks.
SALTS = 8


def _number(value: Column) -> Column:
    """A coordinate, or null where it is not a number."""
    return F.when(~F.isnan(value), value)


def _cell(degrees: Column, most: int, size: Column) -> Column:
    """The cell of a coordinate on one axis; beyond the edge of the map it is the last one."""
    inside = F.greatest(F.least(degrees, F.lit(float(most))), F.lit(float(-most)))
    return F.floor((inside + most) / 360.0 * F.pow(F.lit(2.0), size)).cast("int")


def located(posts: DataFrame) -> DataFrame:
    """Distinct id, longitude and latitude of posts with a point."""
    point = F.col("geo.coordinates.coordinates")
    longitude, latitude = (_number(array_item(point, i)) for i in (0, 1))
    return posts.select("id", longitude.alias("longitude"), latitude.alias("latitude")).dropna().distinct()


def boxes(places: DataFrame) -> DataFrame:
    """Every known box of each place; one that crosses the 180th meridian becomes two."""
    bbox = F.col("geo.bbox")
    west, south, east, north = (_number(array_item(bbox, i)) for i in range(4))
    read = places.where(F.size(bbox) == 4).select(
        F.col("id").alias("place_id"), west.alias("west"), south.alias("south"), east.alias("east"), north.alias("north")
    )
    end = F.lit(float("inf"))
    whole = F.array(F.struct(F.col("west").alias("w"), F.col("east").alias("e")))
    halves = F.array(F.struct(F.col("west").alias("w"), end.alias("e")), F.struct((-end).alias("w"), F.col("east").alias("e")))
    spans = F.inline(F.when(F.col("west") <= F.col("east"), whole).otherwise(halves))
    return read.dropna().where("south <= north").distinct().select("place_id", "south", "north", spans.alias("west", "east"))


def _filed(areas: DataFrame) -> DataFrame:
    """Boxes with the size of their cells and each cell that they touch."""
    width = F.least("east", F.lit(180.0)) - F.greatest("west", F.lit(-180.0))
    extent = F.greatest(width, F.col("north") - F.col("south"), F.lit(360.0 / 2**FINEST))
    size = F.greatest(F.least(F.floor(F.log2(F.lit(360.0) / extent)), F.lit(FINEST)), F.lit(0)).cast("int")
    sized = areas.withColumn("size", size)
    for axis, low, high, most in (("x", "west", "east", 180), ("y", "south", "north", 90)):
        reached = F.sequence(_cell(F.col(low), most, F.col("size")), _cell(F.col(high), most, F.col("size")))
        sized = sized.withColumn(axis, F.explode(reached))
    return sized


def places_of_points(posts: DataFrame, places: DataFrame) -> DataFrame:
    """Distinct (id, place_id) of posts and the places that hold their point.

    ``tagged`` tells whether a row of the post names the place itself. Borders belong to a
    place. A box that starts east of its end crosses the 180th meridian.
    """
    filed = _filed(boxes(places.where(F.col("id").isNotNull())))
    salts = F.explode(F.array(*map(F.lit, range(SALTS))))
    # At most FINEST + 1 numbers: the sizes that occur.
    sizes = sorted(row["size"] for row in filed.select("size").distinct().collect())
    searching = located(posts).withColumn("size", F.explode(F.array(*map(F.lit, sizes)).cast("array<int>")))
    points = searching.withColumns(
        {
            "x": _cell(F.col("longitude"), 180, F.col("size")),
            "y": _cell(F.col("latitude"), 90, F.col("size")),
            "salt": F.pmod(F.xxhash64("id"), F.lit(SALTS)).cast("int"),
        }
    )
    inside = F.col("longitude").between(F.col("west"), F.col("east")) & F.col("latitude").between(F.col("south"), F.col("north"))
    found = points.join(filed.withColumn("salt", salts), ["size", "x", "y", "salt"]).where(inside).select("id", "place_id").distinct()
    named = posts.select("id", F.col("geo.place_id").alias("place_id")).dropna().distinct().withColumn("_tagged", F.lit(True))
    return found.join(named, ["id", "place_id"], "left").select(
        "id", "place_id", F.coalesce("_tagged", F.lit(False)).alias("tagged")
    )
