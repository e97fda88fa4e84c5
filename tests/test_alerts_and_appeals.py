"""Empty-station alerts and gifts after responses, over stops, late rows and silent stations."""

import datetime as dt
import itertools
import os

import numpy as np
import pyarrow.parquet as pq
import pytest

from fundweave.operators import near_matches
from fundweave.plans import stations_sql
from fundweave.streaming import stations
from tests.compare import assert_same, duck

NOON = dt.datetime(2026, 3, 1, 12)


@pytest.mark.parametrize("parts", [1, 4])
def test_alerts_match_sql_over_restarts(spark, odd, scratch, parts):
    """The feed arrives in the order of its fetches, cut at any place."""
    table = pq.read_table(os.path.join(odd, "station_status.parquet")).sort_by("fetched_at")
    inbox = f"{scratch}/in"
    os.makedirs(inbox)
    for i, rows in enumerate(np.array_split(np.arange(table.num_rows), parts)):
        pq.write_table(table.take(rows), f"{inbox}/station_status-{i}.parquet")
        # Files are read in the order of their times, which may be equal if written at once.
        os.utime(f"{inbox}/station_status-{i}.parquet", (1_800_000_000 + i, 1_800_000_000 + i))
        if i % 2 or i == parts - 1:
            out = stations.stream_empty_stations(spark, inbox, root=f"{scratch}/job", max_files_per_trigger=1)
    assert out.count() > 0
    assert_same(out, duck(odd), stations_sql.STATION_EMPTY_ALERTS)


def reports(spark, folder, number, *rows):
    """Made-up reports: (station, minute fetched, minute reported, bikes)."""
    os.makedirs(folder, exist_ok=True)
    spark.createDataFrame([(s, NOON + dt.timedelta(minutes=f), NOON + dt.timedelta(minutes=r), b) for s, f, r, b in rows],
                          "station_id string, fetched_at timestamp, last_reported timestamp, num_bikes_available int") \
        .write.mode("append").parquet(f"{folder}/station_status.parquet")


def test_silent_station_is_alerted_once(spark, scratch):
    def run():
        job = stations.stream_empty_stations(spark, f"{scratch}/in", root=f"{scratch}/job")
        return sorted((r.station_id, (r.empty_since - NOON).seconds // 60, (r.alert_at - r.empty_since).seconds)
                      for r in job.collect())

    reports(spark, f"{scratch}/in", 0, ("quiet", 0, 0, 0), ("busy", 0, 0, 3), ("short", 5, 5, 0))
    run()
    # The quiet station says nothing more; the others move the clock past its 30 minutes.
    reports(spark, f"{scratch}/in", 1, ("busy", 20, 20, 3), ("short", 20, 20, 1), ("short", 22, 6, 0))
    reports(spark, f"{scratch}/in", 1, ("busy", 45, 45, 2))
    assert run() == [("quiet", 0, 1800)]
    stored = spark.read.parquet(f"{scratch}/job/tables/alerts")
    assert [r.station_id for r in stored.collect()] == ["quiet"]
    reports(spark, f"{scratch}/in", 2, ("quiet", 50, 50, 0), ("busy", 50, 50, 0))
    assert run() == [("busy", 50, 1800), ("quiet", 0, 1800)]
    # The busy station's last report was empty, but it got bikes in time.
    reports(spark, f"{scratch}/in", 3, ("quiet", 60, 60, 4), ("busy", 79, 79, 1), ("quiet", 90, 90, 0), ("quiet", 120, 120, 1))
    assert run() == [("quiet", 0, 1800), ("quiet", 90, 1800)]


@pytest.mark.parametrize("block", [7, 50_000])
def test_near_matches_of_common_names(spark, block):
    """Names that many share are dealt to blocks, and no pair is lost or found twice."""
    first = ["ann", "anna", "anne", "joanna", "zoë", "li", "jo", "", "maximilian", "max", "名前"]
    texts = [f"{a} {b} {c}".strip() for a in first for b in ("smith", "smithers", "smyth") for c in ("anket bay", "anket falls")]
    people = [(f"p{i:03}", text) for i, text in enumerate([*texts, *texts[:9], "li", "", None, "aaaaaaa", "aaa"])]
    pieces = {i: {text[k:k + 3] for k in range(len(text or "") - 2)} for i, text in people}
    want = sorted((a, b, len(pieces[a] & pieces[b]) / len(pieces[a] | pieces[b]))
                  for a, b in itertools.combinations(sorted(pieces), 2) if pieces[a] and pieces[b]
                  and len(pieces[a] & pieces[b]) >= 0.7 * len(pieces[a] | pieces[b]))
    found = near_matches.similar_pairs(spark.createDataFrame(people, "id string, text string"), 0.7, block=block)
    assert sorted(map(tuple, found.collect())) == want
