"""JSON documents, approximate measures, planted check faults and export round trips."""

import json
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from fundweave.operators import checks
from fundweave.operators.campaigns import approx_donors_per_campaign, gift_amount_quantiles
from fundweave.plans import crm, documents
from fundweave.sources import crm_export
from fundweave.sources.tables import read_table


def test_campaign_documents_nest_members(spark, odd, scratch):
    out = documents.rebuild_campaign_documents(spark, odd, f"{scratch}/docs")
    docs = [json.loads(r.json) for r in out.collect()]
    campaigns = crm.staged(spark, odd, "stg_campaigns")
    members = crm.staged(spark, odd, "stg_campaign_members")
    assert len(docs) == campaigns.count()
    expected = {r.campaign_id: r.n for r in members.groupBy("campaign_id").count()
                .withColumnRenamed("count", "n").collect()}
    for doc in docs:
        ids = [m["campaign_member_id"] for m in doc["members"]]
        assert ids == sorted(ids)
        assert len(ids) == expected.get(doc["campaign_id"], 0)
        assert set(doc) == set(campaigns.columns) | {"members"}
        assert all(set(m) == set(members.columns) for m in doc["members"])
    with open(next(os.path.join(f"{scratch}/docs", f) for f in os.listdir(f"{scratch}/docs")
                   if f.startswith("part-")), encoding="utf-8") as handle:
        lines = [line for line in handle.read().split("\n") if line.strip()]
    assert all(isinstance(json.loads(line), dict) for line in lines)


def test_campaign_document_values(spark, odd, scratch):
    out = documents.rebuild_campaign_documents(spark, odd, f"{scratch}/docs")
    doc = json.loads(out.first().json)
    row = crm.staged(spark, odd, "stg_campaigns").where(
        F.col("campaign_id") == doc["campaign_id"]).first()
    if row.actual_cost is not None:
        assert Decimal(str(doc["actual_cost"])) == row.actual_cost
    assert doc["start_date"] is None or doc["start_date"] == row.start_date.isoformat()


def test_approx_donors_within_five_percent(spark, odd):
    raw = read_table(spark, odd, "crm_campaign_member")
    got = {r.campaign_id: (r.approx_donors, r.responding_rows)
           for r in approx_donors_per_campaign(raw).collect()}
    exact = {r[0]: (r[1], r[2]) for r in
             raw.where("HasResponded").groupBy("CampaignId")
             .agg(F.count_distinct("ContactId"), F.count(F.lit(1))).collect()}
    assert set(got) == set(exact)
    for k, (n, rows) in exact.items():
        assert got[k][1] == rows
        assert abs(got[k][0] - n) <= 0.05 * n


def test_quantiles_rank_within_one_percent(spark, odd):
    raw = read_table(spark, odd, "crm_opportunity")
    got = {r.gift_type: r for r in gift_amount_quantiles(raw).collect()}
    values = {}
    for r in raw.where("IsWon AND Amount IS NOT NULL").select("Type", "Amount").collect():
        values.setdefault(r.Type, []).append(float(r.Amount))
    assert set(got) == set(values)
    for t, xs in values.items():
        xs.sort()
        n = len(xs)
        assert got[t].gifts == n
        for q, v in ((0.5, got[t].p50), (0.9, got[t].p90), (0.99, got[t].p99)):
            lo = sum(1 for x in xs if x < v)
            hi = sum(1 for x in xs if x <= v)
            assert lo - 0.01 * n - 1 <= q * n <= hi + 0.01 * n + 1


def test_checks_find_planted_faults(spark):
    # Made-up keys: a repeat, a NULL, case and blank variants that are distinct values.
    df = spark.createDataFrame([("a",), ("a",), (None,), ("A",), ("a ",), ("",)], "k string")
    assert [(r.key_value, r.n_records) for r in checks.check_unique(df, "k").collect()] == [("a", 2)]
    assert checks.check_not_null(df, "k").count() == 1
    report = {(r.check): (r.failures, r.status) for r in
              checks.check_report({"m": (df, "k")}).collect()}
    assert report == {"unique": (1, "fail"), "not_null": (1, "fail")}
    parent = spark.createDataFrame([("a",)], "k string")
    orphans = {r.key_value: r.n_records for r in
               checks.check_relationship(df, "k", parent, "k").collect()}
    assert orphans == {"A": 1, "a ": 1, "": 1}


def test_export_round_trip_and_failures(spark, odd, scratch):
    for entity in crm_export.OBJECT_FIELDS:
        raw = read_table(spark, odd, entity)
        crm_export.write_export(raw, f"{scratch}/{entity}")
        back = crm_export.read_export(spark, f"{scratch}/{entity}", entity)
        blank = raw.select(*[F.when(F.col(c) == "", None).otherwise(F.col(c)).alias(c)
                             if t == "string" else F.col(c) for c, t in raw.dtypes])
        assert back.exceptAll(blank).count() == 0 and blank.exceptAll(back).count() == 0
    os.makedirs(f"{scratch}/bad", exist_ok=True)
    with open(f"{scratch}/bad/x.csv", "w") as handle:
        handle.write("Id,Name\n1,x\n")
    with pytest.raises(crm_export.MissingColumnError, match="ContactId"):
        crm_export.read_export(spark, f"{scratch}/bad", "crm_opportunity")
    os.makedirs(f"{scratch}/bad2", exist_ok=True)
    with open(f"{scratch}/bad2/x.csv", "w") as handle:
        handle.write("Id,Name,Type,Status,StartDate,EndDate,ActualCost,Description,IsActive,"
                     "CreatedDate,LastModifiedDate\nK,n,t,s,2020-13-45,,,,true,,\n")
    with pytest.raises(Exception):
        crm_export.read_export(spark, f"{scratch}/bad2", "crm_campaign").collect()


def test_station_objects_land_as_tables(spark, odd):
    from fundweave.plans import stations
    report = {r.object_name: r.row_count for r in stations.import_objects(spark, odd).collect()}
    assert report == {"station_information": read_table(spark, odd, "station_information").count(),
                      "station_status": read_table(spark, odd, "station_status").count()}
    landed = spark.table("bike.station_information")
    assert landed.schema == read_table(spark, odd, "station_information").schema


def test_documents_keep_repeats(spark, scratch):
    from fundweave.operators.documents import nested_fragments, write_documents
    # Made-up rows: a repeated parent, an exact repeated child and a child of no parent.
    parents = spark.createDataFrame([("K1", "a"), ("K1", "a"), ("K2", "b"), ("K3", "c")],
                                    "k string, name string")
    children = spark.createDataFrame([("M2", "K1"), ("M1", "K1"), ("M1", "K1"), ("M3", "K2"),
                                      ("M9", "KX")], "id string, k string")
    write_documents(nested_fragments(parents, children, "k", "id", "members"), f"{scratch}/o")
    docs = sorted((json.dumps(json.loads(r.value), sort_keys=True) for r in
                   spark.read.text(f"{scratch}/o").collect() if r.value.strip()))
    k1 = {"k": "K1", "name": "a", "members": [{"id": "M1", "k": "K1"}, {"id": "M1", "k": "K1"},
                                              {"id": "M2", "k": "K1"}]}
    want = sorted(json.dumps(d, sort_keys=True) for d in [
        k1, k1, {"k": "K2", "name": "b", "members": [{"id": "M3", "k": "K2"}]},
        {"k": "K3", "name": "c", "members": []}])
    assert docs == want


def test_failed_refresh_is_reported_and_nothing_is_written(spark, odd, scratch):
    import shutil
    folder = f"{scratch}/tables"
    os.makedirs(folder)
    shutil.copy(f"{odd}/crm_campaign.parquet", folder)
    with pytest.raises(documents.RefreshFailed, match="stg_campaign_members"):
        documents.rebuild_campaign_documents(spark, folder, f"{scratch}/docs")
    assert not os.path.exists(f"{scratch}/docs")
