"""The nearest of many places on the globe, found on grids of growing cells."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundweave.session import store_step

EARTH_RADIUS_M = 6_371_000
#: Widths of the grid cells in metres.  The last one spans the globe.
CELLS_M = (500, 4_000, 32_000, 256_000, 2_048_000, 16_384_000)


def _on_sphere(place: str) -> list[Column]:
    """A place's coordinates in space, in metres from the Earth's centre."""
    lat, lon = F.radians(f"{place}.lat"), F.radians(f"{place}.lon")
    return [EARTH_RADIUS_M * c for c in (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))]


def distance_m(one: str, other: str) -> Column:
    """Whole metres along the surface between two (lat, lon) structs."""
    north = F.radians(F.col(f"{other}.lat") - F.col(f"{one}.lat"))
    east = F.radians(F.col(f"{other}.lon") - F.col(f"{one}.lon"))
    half = F.sin(north / 2) ** 2 + F.cos(F.radians(f"{one}.lat")) * F.cos(F.radians(f"{other}.lat")) * F.sin(east / 2) ** 2
    return F.round(2 * EARTH_RADIUS_M * F.asin(F.sqrt(F.least(half, F.lit(1.0))))).cast("long")


def nearest_place(seekers: DataFrame, places: DataFrame) -> DataFrame:
    """(id, nearest_id, distance_m) of the nearest other place; both tables are (id, lat, lon).

    Every seeker looks into its own grid cell and those around it.  What lies within a cell's
    width is surely seen, so a seeker that finds something that close is done, and only the
    others look again on the next, wider grid.  Of equally distant places the least id counts.
    Seekers for which there is no place at all are left out.
    """
    places = store_step(places.select(F.col("id").alias("nearest_id"), F.struct("lat", "lon").alias("there")), "places")
    waiting = seekers.select("id", F.struct("lat", "lon").alias("here"))
    found = []
    for width in CELLS_M:
        around = F.array(*[F.lit(step) for step in (-1, 0, 1)])
        seen = waiting.select("*", *[F.floor(c / width).alias(f"cell_{i}") for i, c in enumerate(_on_sphere("here"))])
        for i in range(3):
            seen = seen.withColumn(f"cell_{i}", F.explode(F.transform(around, lambda step: F.col(f"cell_{i}") + step)))
        offers = places.select("*", *[F.floor(c / width).alias(f"cell_{i}") for i, c in enumerate(_on_sphere("there"))])
        pairs = seen.join(offers, ["cell_0", "cell_1", "cell_2"]).where("id != nearest_id")
        nearest = pairs.groupBy("id").agg(F.min(F.struct(
            distance_m("here", "there").alias("distance_m"), "nearest_id")).alias("best"))
        # Rounding may hide a metre.
        done = store_step(nearest.where((F.col("best.distance_m") + 1 <= width) | F.lit(width == CELLS_M[-1])), "nearest")
        found.append(done)
        waiting = store_step(waiting.join(done, "id", "left_anti"), "waiting")
        if waiting.isEmpty():
            break
    return reduce(DataFrame.unionByName, found).select("id", "best.nearest_id", "best.distance_m")
