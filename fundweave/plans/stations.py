"""Bike-share jobs: land the station objects as tables, and report the latest status."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundweave.operators.nearby import nearest_place
from fundweave.operators.stations import (station_capacity_mismatch,
                                          station_hourly_availability, station_latest_status,
                                          station_outage_periods)
from fundweave.session import run_dir
from fundweave.sinks.tables import replace_table
from fundweave.sources.tables import read_table

STATION_OBJECTS = ("station_information", "station_status")


def import_objects(spark: SparkSession, base_dir: str, objects=STATION_OBJECTS,
                   schema: str = "bike", root: str | None = None,
                   fmt: str = "parquet", transform=None) -> DataFrame:
    """Land each object as table ``schema.object``, replaced whole, then report counts.

    Each object is read with ``fmt`` from ``base_dir`` and written unchanged (names, types
    and list cells kept).  ``transform``, if given, is called with the landed tables by
    object name once every object has landed.  The report is one union of counts over the
    landed tables.
    """
    root = root or run_dir(spark, "objects")
    landed = {}
    for name in objects:
        source = spark.read.format(fmt).load(f"{base_dir.rstrip('/')}/{name}.{fmt}")
        landed[name] = replace_table(source, f"{schema}.{name}", root)
    if transform is not None:
        transform(landed)
    parts = [df.agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(name).alias("object_name"),
                     F.lit(f"{schema}.{name}").alias("table_name"), "row_count")
             for name, df in landed.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def latest_status_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Newest report of every station, with its name and capacity."""
    return station_latest_status(read_table(spark, base_dir, "station_status"),
                                 read_table(spark, base_dir, "station_information"))


def neighbour_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every station, the nearest other one with bikes to rent and the nearest with free docks.

    Stations at latitude and longitude 0 have no known place and are left out.
    """
    stations = read_table(spark, base_dir, "station_information").where("lat != 0 OR lon != 0")
    places = stations.select(F.col("station_id").alias("id"), "lat", "lon")
    latest = latest_status_report(spark, base_dir).withColumnRenamed("station_id", "id")
    report = stations.select("station_id")
    for kind, offer in (("bike", "is_renting AND num_bikes_available > 0"),
                        ("dock", "is_returning AND num_docks_available > 0")):
        nearest = nearest_place(places, places.join(latest.where(offer), "id", "left_semi"))
        report = report.join(nearest.toDF("station_id", f"{kind}_station_id", f"{kind}_distance_m"), "station_id", "left")
    return report


def hourly_availability_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Average bikes and docks available per station and hour of day."""
    return station_hourly_availability(read_table(spark, base_dir, "station_status"))


def outage_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Runs of reports in which a station had no bikes or was not renting."""
    return station_outage_periods(read_table(spark, base_dir, "station_status"))


def capacity_mismatch_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stations whose reported bikes plus docks differ from their listed capacity."""
    return station_capacity_mismatch(read_table(spark, base_dir, "station_status"),
                                     read_table(spark, base_dir, "station_information"))
