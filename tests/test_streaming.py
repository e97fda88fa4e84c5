"""Streaming jobs: stop and restart, replayed batches and any arrival order give the
same tables as the batch definitions."""

import csv
import io
import os

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from fundweave.plans import stations_sql
from fundweave.plans.current_state import CurrentStateTable
from fundweave.sinks.batches import BatchTable
from fundweave.streaming import accounts, campaigns, upserts
from fundweave.streaming.giving import GiftTotals, held_rows, part_of
from tests.compare import assert_same, duck


def split_table(src_dir, name, folder, parts, seed=7, start=0, stop=None):
    """Write a shuffled copy of table ``name`` as part files ``name-NN.parquet``."""
    table = pq.read_table(os.path.join(src_dir, f"{name}.parquet"))
    order = np.random.default_rng(seed).permutation(table.num_rows)
    chunks = np.array_split(order, parts)
    os.makedirs(folder, exist_ok=True)
    for i in range(start, parts if stop is None else stop):
        pq.write_table(table.take(chunks[i]), os.path.join(folder, f"{name}-{i:02d}.parquet"))


def test_station_reports_kept_once(spark, odd, scratch):
    inbox, root = f"{scratch}/inbox", f"{scratch}/job"
    split_table(odd, "station_status", inbox, 3, stop=2)
    upserts.import_station_status_stream(spark, inbox, root=root, max_files_per_trigger=1)
    split_table(odd, "station_status", inbox, 3, start=2)
    out = upserts.import_station_status_stream(spark, inbox, root=root, max_files_per_trigger=1)
    assert_same(out, duck(odd), stations_sql.STATION_STATUS_STREAM_IMPORT)


def expected_statuses(odd):
    """Brute force: each path's newest delivery, judged alone with the csv module."""
    feed = pq.read_table(os.path.join(odd, "landed_file.parquet")).to_pylist()
    latest = {}
    for row in feed:
        name = row["path"].rsplit("/", 1)[-1]
        if not name.startswith("account_"):
            continue
        if row["path"] not in latest or row["landed_at"] > latest[row["path"]]["landed_at"]:
            latest[row["path"]] = row
    out = {}
    for path, row in latest.items():
        body = row["body"][1:] if row["body"].startswith("﻿") else row["body"]
        records = [r for r in csv.reader(io.StringIO(body, newline="")) if r]
        ok = all(len(r) == len(records[0]) for r in records[1:])
        out[path] = ("loaded" if ok else "quarantined", len(records) - 1 if ok else None)
    return out


def test_account_file_stream_matches_brute_force(spark, odd, scratch):
    inbox, root = f"{scratch}/inbox", f"{scratch}/job"
    split_table(odd, "landed_file", inbox, 3, stop=1)
    accounts.stream_account_files(spark, inbox, root=root, max_files_per_trigger=1)
    split_table(odd, "landed_file", inbox, 3, start=1)
    out = accounts.stream_account_files(spark, inbox, root=root, max_files_per_trigger=1)
    got = {r.path: (r.status, r.row_count) for r in out.collect()}
    assert got == expected_statuses(odd)


def test_account_file_stream_replay_after_failure(spark, odd, scratch):
    from fundweave.streaming.accounts import AccountFileLoader
    from fundweave.streaming.sources import start_batches, table_stream
    inbox, root = f"{scratch}/inbox", f"{scratch}/job"
    split_table(odd, "landed_file", inbox, 3)
    loader = AccountFileLoader(spark, f"{root}/tables")
    failed = []

    def flaky(batch, batch_id):
        loader.apply(batch, batch_id)
        if batch_id == 1 and not failed:
            failed.append(batch_id)
            raise RuntimeError("simulated loss after the batch wrote its tables")

    query = start_batches(table_stream(spark, inbox, "landed_file", 1), flaky, f"{root}/checkpoint")
    with pytest.raises(Exception):
        query.awaitTermination()
    out = accounts.stream_account_files(spark, inbox, root=root, max_files_per_trigger=1)
    assert failed == [1]
    assert {r.path: (r.status, r.row_count) for r in out.collect()} == expected_statuses(odd)
    per_account = {}
    for r in out.collect():
        if r.status == "loaded":
            per_account[r.account_code] = per_account.get(r.account_code, 0) + r.row_count
    for code, rows in per_account.items():
        assert spark.table(f"account_{code}_raw_stg").count() == rows, code


def test_records_of_account_files_stay_off_the_driver(spark, scratch):
    # Made-up deliveries of two accounts.
    rows = [("c/account_KA_1.csv", 1, "2026-01-01", "a,b\n1,2\n"), ("c/account_KB_1.csv", 2, "2026-01-01", "a\n3\n4\n")]
    (spark.createDataFrame(rows, "path string, transfer_id long, landed_at string, body string")
     .withColumn("landed_at", F.col("landed_at").cast("timestamp"))
     .write.parquet(f"{scratch}/in/landed_file.parquet"))
    accounts.stream_account_files(spark, f"{scratch}/in", root=f"{scratch}/job")
    loader = accounts.AccountFileLoader(spark, f"{scratch}/job/tables")
    own = loader.logged_records("KB")
    assert own.count() == 2 and all("account_code=KB/" in name for name in own.inputFiles())
    assert loader.logged_records("KC").count() == 0
    parsed = spark.createDataFrame([("d", 0, ["a"]), ("d", 1, ["1"]), ("e", 1, ["2"])],
                                   "path string, record_no long, fields array<string>")
    judged = spark.createDataFrame([("d", "KA", ["a"], "loaded"), ("e", "KA", ["a"], "quarantined")],
                                   "delivery string, account_code string, header array<string>, status string")
    records = accounts.loaded_records(parsed, judged)
    assert [tuple(r) for r in records.collect()] == [("KA", "d", 1, ["a"], ["1"])]
    assert "Broadcast" not in records._jdf.queryExecution().executedPlan().toString()


def test_table_stored_as_a_folder_streams_added_files(spark, sf0001, scratch):
    gifts = spark.read.parquet(f"{sf0001}/crm_opportunity.parquet")
    first, second = gifts.where("pmod(hash(Id), 2) = 0"), gifts.where("pmod(hash(Id), 2) = 1")
    first.repartition(3).write.parquet(f"{scratch}/in/crm_opportunity.parquet")
    upserts.upsert_opportunity_stream(spark, f"{scratch}/in", root=f"{scratch}/job")
    second.write.mode("append").parquet(f"{scratch}/in/crm_opportunity.parquet")
    state = upserts.upsert_opportunity_stream(spark, f"{scratch}/in", root=f"{scratch}/job")
    assert state.count() == gifts.select("Id").distinct().count()


def test_account_files_without_records(spark, scratch):
    # Made-up deliveries: one with a header only, one with a record that is too short.
    rows = [("c/account_HO_1.csv", 1, "2026-01-01", "a,b\n"), ("c/account_MF_1.csv", 2, "2026-01-01", "a,b\n1\n")]
    (spark.createDataFrame(rows, "path string, transfer_id long, landed_at string, body string")
     .withColumn("landed_at", F.col("landed_at").cast("timestamp"))
     .write.parquet(f"{scratch}/in/landed_file.parquet"))
    status = accounts.stream_account_files(spark, f"{scratch}/in", root=f"{scratch}/job").collect()
    assert {r.account_code: (r.status, r.row_count) for r in status} == {
        "HO": ("loaded", 0), "MF": ("quarantined", None)}


def test_account_codes_that_differ_in_case(spark, scratch):
    # Made-up deliveries of two accounts whose tables would share one name.
    for day, path, body in [(1, "c/account_Cs_1.csv", "a\n1\n"), (2, "c/account_CS_1.csv", "a\n2\n3\n"),
                            (3, "c/account_Cs_1.csv", "a,b\n4,5\n")]:
        (spark.createDataFrame([(path, day, f"2026-01-0{day}", body)],
                               "path string, transfer_id long, landed_at string, body string")
         .withColumn("landed_at", F.col("landed_at").cast("timestamp"))
         .write.mode("append").parquet(f"{scratch}/in/landed_file.parquet"))
        status = accounts.stream_account_files(spark, f"{scratch}/in", root=f"{scratch}/job").collect()
    assert {r.account_code: (r.status, r.row_count) for r in status} == {
        "Cs": ("loaded", 1), "CS": ("quarantined", None)}
    assert [(r.a, r.b) for r in spark.table("account_Cs_raw_stg").collect()] == [("4", "5")]
    reasons = spark.read.parquet(f"{scratch}/job/tables/quarantine").collect()
    assert [(r.account_code, r.reason) for r in reasons] == [("CS", "another account code differs only in case")]


def test_batches_are_stored_once_and_apart(spark, scratch):
    state = CurrentStateTable(spark, f"{scratch}/state", version="version")

    def rows(*values):
        return spark.createDataFrame(values, "Id string, version int, batch_note string")

    assert state.read() is None
    state.merge(rows(("a", 1, "x"), ("b", 1, "x"), (None, 1, "y")), 0)
    state.merge(rows(("a", 3, "x")), 1)
    state.merge(rows(("a", 9, "repeated delivery")), 1)
    # A batch that a lost job left without its completion mark counts once it is applied again.
    rows(("lost", 1, "z")).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(
        f"{scratch}/state/data/batch=2")
    state.merge(rows(("b", 2, "x"), ("a", 2, "late")), 2)
    assert sorted(map(tuple, state.read().collect())) == [("a", 3, "x"), ("b", 2, "x")]
    assert state.rejects().count() == 1
    assert sorted(map(tuple, state.publish("two_rows", scratch).collect())) == [("a", 3, "x"), ("b", 2, "x")]


def test_a_batch_reads_only_the_parts_it_touches(spark, scratch):
    table = BatchTable(spark, f"{scratch}/t", "part")
    for i in range(3):
        table.write(spark.range(200).select(F.col("id").cast("string").alias("Id")).select("Id", part_of("Id")), i)
    keys = spark.createDataFrame([("7",)], "Id string").select("Id", part_of("Id"))
    held = held_rows(table, keys, "Id", 2)
    assert [r.Id for r in held.collect()] == ["7", "7"]
    scan = held._jdf.queryExecution().executedPlan().toString()
    filters = scan.split("PartitionFilters: [")[1].split("]")[0]
    assert "batch#" in filters and "part#" in filters


def test_gift_that_moves_leaves_its_old_donor(spark, scratch):
    """Made-up gifts; the move arrives with the batch that merges all earlier ones."""
    totals = GiftTotals(spark, f"{scratch}/totals")

    def gift(number, contact, day):
        return spark.sql(f"""SELECT '{number}' AS Id, '{contact}' AS ContactId, 5.00BD AS Amount,
            DATE '2026-01-01' AS CloseDate, true AS IsWon, TIMESTAMP '2026-01-{day:02d}' AS LastModifiedDate""")

    for i in range(7):
        totals.apply(gift(i, "first" if i == 0 else "other", 1), i)
    totals.apply(gift(0, "second", 2), 7)
    assert {r.contact_id: r.lifetime_gift_count for r in totals.read().collect()} == {"other": 6, "second": 1}
