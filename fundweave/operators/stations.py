"""Bike-share station status."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LATEST_COLUMNS = ["station_id", "name", "capacity", "num_bikes_available",
                  "num_docks_available", "is_renting", "is_returning", "last_reported",
                  "fetched_at"]


def station_latest_status(status: DataFrame, information: DataFrame) -> DataFrame:
    """The newest report of every station (by last_reported, then fetched_at), named.

    The pick is an aggregate with a struct ordering key, so it is combined map-side;
    the station list is a small dimension that adaptive execution broadcasts when its
    measured size allows.
    """
    payload = F.struct("num_bikes_available", "num_docks_available", "is_renting",
                       "is_returning", "last_reported", "fetched_at")
    latest = (status.groupBy("station_id")
              .agg(F.max_by(payload, F.struct("last_reported", "fetched_at")).alias("r"))
              .select("station_id", "r.*"))
    names = information.select("station_id", "name", "capacity")
    return latest.join(names, "station_id", "left").select(*LATEST_COLUMNS)


def station_hourly_availability(status: DataFrame) -> DataFrame:
    """Average bikes and docks available per station and hour of day (UTC) of the report.

    Each station report counts once: repeated snapshots of one (station, last_reported)
    are reduced to one row first, keeping the earliest fetch.
    """
    reports = (status.groupBy("station_id", "last_reported")
               .agg(F.min_by(F.struct("num_bikes_available", "num_docks_available"),
                             F.col("fetched_at")).alias("r")))
    return (reports.groupBy("station_id", F.hour("last_reported").alias("hour_of_day"))
            .agg(F.count(F.lit(1)).alias("reports"),
                 F.avg("r.num_bikes_available").alias("avg_bikes_available"),
                 F.avg("r.num_docks_available").alias("avg_docks_available")))


def station_reports(status: DataFrame) -> DataFrame:
    """Each station report once: rows of one (station, last_reported) reduced to the one
    with the earliest fetch."""
    payload = F.struct("num_bikes_available", "num_docks_available", "is_renting",
                       "is_returning", "fetched_at")
    return (status.groupBy("station_id", "last_reported")
            .agg(F.min_by(payload, F.col("fetched_at")).alias("r"))
            .select("station_id", "last_reported", "r.*"))


def station_outage_periods(status: DataFrame) -> DataFrame:
    """Runs of consecutive reports in which a station had no bikes or was not renting:
    (station_id, outage_start, outage_end, reports, minutes).

    Runs are found inside each (station, day) -- a group bounded by how often a station
    reports -- and stitched across days with a window over one summary row per station
    and day, so no task ever holds all of a station's reports.
    """
    reports = (station_reports(status)
               .withColumn("down", (F.col("num_bikes_available") == 0) | ~F.col("is_renting"))
               .withColumn("day", F.to_date("last_reported")))
    in_day = Window.partitionBy("station_id", "day").orderBy("last_reported")
    by_state = Window.partitionBy("station_id", "day", "down").orderBy("last_reported")
    ranked = (reports.withColumn("pos", F.row_number().over(in_day))
              .withColumn("grp", F.col("pos") - F.row_number().over(by_state)))
    days = (ranked.groupBy("station_id", "day")
            .agg(F.count(F.lit(1)).alias("n"),
                 F.min_by("down", "pos").alias("first_down"),
                 F.max_by("down", "pos").alias("last_down"),
                 F.min(F.col("down").cast("int")).alias("all_down")))
    by_day = Window.partitionBy("station_id").orderBy("day")
    # A day continues the previous day's run when both sides of the midnight are down; a
    # day with any up report ends every run that enters it.
    breaks_in = (~(F.col("first_down")
                   & F.coalesce(F.lag("last_down").over(by_day), F.lit(False)))).cast("int")
    breaks_within = (F.col("all_down") == 0).cast("int")
    days = (days.withColumn("b_in", breaks_in).withColumn("b_within", breaks_within)
            .withColumn("seg_out", F.sum(F.col("b_in") + F.col("b_within")).over(
                by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
            .withColumn("seg_in", F.col("seg_out") - F.col("b_within")))
    runs = (ranked.where("down").groupBy("station_id", "day", "grp")
            .agg(F.min("pos").alias("first_pos"), F.max("pos").alias("last_pos"),
                 F.min("last_reported").alias("run_start"),
                 F.max("last_reported").alias("run_end"),
                 F.count(F.lit(1)).alias("reports"))
            .join(days.select("station_id", "day", "n", "seg_in", "seg_out"),
                  ["station_id", "day"], "inner"))
    key = (F.when(F.col("first_pos") == 1, F.concat(F.lit("s"), F.col("seg_in").cast("string")))
           .when(F.col("last_pos") == F.col("n"), F.concat(F.lit("s"), F.col("seg_out").cast("string")))
           .otherwise(F.concat_ws(":", F.lit("d"), F.col("day").cast("string"),
                                  F.col("grp").cast("string"))))
    return (runs.withColumn("key", key)
            .groupBy("station_id", "key")
            .agg(F.min("run_start").alias("outage_start"), F.max("run_end").alias("outage_end"),
                 F.sum("reports").cast("bigint").alias("reports"))
            .withColumn("minutes", (F.col("outage_end").cast("double")
                                    - F.col("outage_start").cast("double")) / 60.0)
            .select("station_id", "outage_start", "outage_end", "reports", "minutes"))


def station_capacity_mismatch(status: DataFrame, information: DataFrame) -> DataFrame:
    """Per station with a listed capacity: reports, and how many of them show bikes plus
    docks (available and disabled) different from that capacity.  Each report counts once.
    """
    reports = station_reports(status.withColumn(
        "num_bikes_available",
        F.col("num_bikes_available") + F.coalesce("num_bikes_disabled", F.lit(0))
        + F.coalesce("num_docks_disabled", F.lit(0))))
    listed = information.where(F.col("capacity").isNotNull()).select("station_id", "capacity")
    total = F.col("num_bikes_available") + F.col("num_docks_available")
    return (reports.join(listed, "station_id", "inner")
            .groupBy("station_id", "capacity")
            .agg(F.count(F.lit(1)).alias("reports"),
                 F.count(F.when(total != F.col("capacity"), 1)).alias("mismatched_reports"))
            .where(F.col("mismatched_reports") > 0))
