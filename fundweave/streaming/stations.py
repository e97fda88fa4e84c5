"""Alerts for bike stations that have been empty for a while, from the stream of status reports.

Spark keeps one state per station: its newest report, since when it has been empty, and whether
that was already alerted.  A station that stays silent is alerted by an event-time timer, which
the reports of the other stations move on.

The state lives in the stream's checkpoint, so a restart goes on from there.  Alerts and the
stations' states are stored by batch; a batch applied again stores nothing twice.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from fundweave.session import run_dir, shared_dir
from fundweave.sinks.batches import BatchTable
from fundweave.streaming.sources import run_available, start_batches, table_stream

#: Times are microseconds since 1970.  ``empty_since`` is NULL while the station has bikes.
STATE = "last_reported long, empty_since long, alerted boolean"
OUTPUT = "station_id string, empty_since long, kind string"


def empty_spells(fetched: np.ndarray, reported: np.ndarray, bikes: np.ndarray, last_reported: int,
                 empty_since: int | None) -> tuple[int, list[tuple[int, int | None]]]:
    """The newest report's time, and the spells (start, end) without bikes, the last one open
    (end None) if the station is still empty.

    Only a report that is no older than the newest so far says anything about the present.
    """
    order = np.lexsort((reported, fetched))
    fetched, reported, empty = fetched[order], reported[order], bikes[order] == 0
    newest = np.maximum.accumulate(np.concatenate(([last_reported], reported)))
    known = reported >= newest[:-1]
    fetched, empty = fetched[known], empty[known]
    before = np.concatenate(([empty_since is not None], empty[:-1]))[:len(empty)]
    starts = fetched[empty & ~before].tolist()
    ends = fetched[~empty & before].tolist()
    if empty_since is not None:
        starts.insert(0, empty_since)
    return int(newest[-1]), list(zip(starts, ends + [None] * (len(starts) - len(ends))))


def track_station(wait: int):
    """The state function: it gives an alert per spell of ``wait`` microseconds, and the
    station's present spell whenever that changes."""
    def track(key: tuple, reports: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        last, since, alerted = state.get if state.exists else (np.iinfo(np.int64).min, None, False)
        rows = []
        if state.hasTimedOut:
            rows.append((since, "alert"))
            alerted = True
        else:
            parts = [part[["fetched", "reported", "bikes"]].to_numpy(np.int64) for part in reports]
            fetched, reported, bikes = np.concatenate(parts).T
            last, spells = empty_spells(fetched, reported, bikes, last, since)
            for start, end in spells:
                known = alerted and start == since
                if not known and (fetched.max() if end is None else end) - start >= wait:
                    rows.append((start, "alert"))
                    known = True
                open_spell = (start, known) if end is None else (None, False)
            since, alerted = open_spell if spells else (None, False)
        rows.append((None if alerted else since, "waiting"))
        state.update((last, since, alerted))
        if since is not None and not alerted:
            # A timer must lie ahead of the stream's present time.
            state.setTimeoutTimestamp(max((since + wait) // 1000, state.getCurrentWatermarkMs() + 1))
        yield pd.DataFrame({"station_id": key[0], "empty_since": pd.array([r[0] for r in rows], "Int64"),
                            "kind": [r[1] for r in rows]})

    return track


class EmptyStationAlerts:
    def __init__(self, spark: SparkSession, root: str, minutes: int = 30):
        shared_dir(spark)
        self.minutes = minutes
        self.alerts = BatchTable(spark, f"{root}/alerts")
        self.waiting = BatchTable(spark, f"{root}/waiting")

    def changes(self, reports: DataFrame, delay: str = "1 minute") -> DataFrame:
        """Alerts and waiting stations from a stream of reports in the order of fetched_at.

        ``delay`` is how long rows of one fetch may be spread over batches.
        """
        rows = reports.withWatermark("fetched_at", delay).select(
            "station_id", "fetched_at", F.unix_micros("fetched_at").alias("fetched"),
            F.unix_micros("last_reported").alias("reported"), F.col("num_bikes_available").alias("bikes"))
        return rows.groupBy("station_id").applyInPandasWithState(
            track_station(self.minutes * 60_000_000), OUTPUT, STATE, "update", GroupStateTimeout.EventTimeTimeout)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        rows = batch.checkpoint()
        self.alerts.write(rows.where("kind = 'alert'").drop("kind"), batch_id)
        self.waiting.write(rows.where("kind = 'waiting'").drop("kind"), batch_id)

    def read(self) -> DataFrame:
        """(station_id, empty_since, alert_at) of every alert.

        A station that was empty in its last report is also listed once the clock has passed
        its ``alert_at``, even if no station has reported since.
        """
        last = self.waiting.read().groupBy("station_id").agg(F.max_by("empty_since", "batch").alias("empty_since"))
        due = last.where(F.unix_micros(F.current_timestamp()) - F.col("empty_since") >= self.minutes * 60_000_000)
        since = F.timestamp_micros("empty_since")
        return self.alerts.read().drop("batch").unionByName(due).select(
            "station_id", since.alias("empty_since"),
            (since + F.make_dt_interval(mins=F.lit(self.minutes))).alias("alert_at"))


def stream_empty_stations(spark: SparkSession, base_dir: str, root: str | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Raise one alert per spell of 30 minutes in which a station had no bikes; returns the alerts.

    Reports must arrive in the order of fetched_at.  What has landed since the last run is one batch,
    in which order doesn't matter; with ``max_files_per_trigger`` files are read in the order of
    their modification times, so these must differ.
    """
    root = root or run_dir(spark, "empty_stations")
    alerts = EmptyStationAlerts(spark, f"{root}/tables")
    changes = alerts.changes(table_stream(spark, base_dir, "station_status", max_files_per_trigger))
    run_available(start_batches(changes, alerts.apply, f"{root}/checkpoint", output_mode="update"))
    return alerts.read()
