"""Account import cases on files written by the test (all content is made up)."""

import os

import pytest
from pyspark.sql import functions as F

from fundweave.plans import accounts, prospects
from fundweave.sinks.tables import table_location
from fundweave.sources import landed_files
from fundweave.streaming.accounts import stream_account_files


def write(folder, rel, text, bom=False):
    path = os.path.join(folder, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as handle:
        handle.write(("﻿" if bom else "").encode() + text.encode("utf-8"))


def rows_of(spark, code):
    return spark.table(f"account_{code}_raw_stg").drop("_source_path", "_record_no")


def test_quoting_typing_and_line_endings(spark, scratch):
    write(scratch, "c1/account_QT_1.csv",
          'id,name,zip,note\r\n1,"O""Neil, P",00501,"two\r\nlines"\r\n2,x,NA,\r\n3,"",,"a,b"',
          bom=True)
    audit = accounts.ingest_accounts(spark, scratch, root=f"{scratch}/out")
    assert [(r.account_code, r.row_count) for r in audit.collect()] == [("QT", 3)]
    got = sorted(tuple(r) for r in rows_of(spark, "QT").collect())
    assert got == [("1", 'O"Neil, P', "00501", "two\r\nlines"), ("2", "x", "NA", None),
                   ("3", None, None, "a,b")]


@pytest.mark.parametrize("bad", ["1,2,3,4\n", "1,2\n"])
def test_bad_line_keeps_old_table_and_writes_no_audit(spark, scratch, bad):
    root = f"{scratch}/out"
    write(scratch, "c1/account_BL_1.csv", "a,b,c\n1,2,3\n")
    accounts.ingest_accounts(spark, scratch, root=root)
    before = table_location(spark, "account_BL_raw_stg")
    write(scratch, "c1/account_BL_2.csv", "a,b,c\n" + bad)
    audit = accounts.ingest_accounts(spark, scratch, root=root)
    assert audit.count() == 0
    assert table_location(spark, "account_BL_raw_stg") == before
    assert rows_of(spark, "BL").count() == 1
    assert spark.read.parquet(f"{root}/load_audit").count() == 1


def test_long_and_broken_files(spark, scratch):
    # Made-up files: one longer than a task holds at once, one whose last quote never closes.
    write(scratch, "c1/account_LG_1.csv", "a,b\n" + "".join(f"{i},x\n\n" for i in range(25_000)))
    write(scratch, "c1/account_BQ_1.csv", 'a,b\n1,2\n3,"4\n')
    audit = accounts.ingest_accounts(spark, scratch, root=f"{scratch}/out").collect()
    assert [(r.account_code, r.row_count) for r in audit] == [("LG", 25_000)]
    assert spark.table("account_LG_raw_stg").agg({"_record_no": "max"}).first()[0] == 25_000
    rejected = spark.read.parquet(f"{scratch}/out/rejected_accounts").collect()
    assert [r.account_code for r in rejected] == ["BQ"] and rejected[0].reason.startswith("unreadable")


def test_header_drift_fails_the_account(spark, scratch):
    write(scratch, "c1/account_HD_1.csv", "a,b\n1,2\n")
    write(scratch, "c1/account_HD_2.csv", "b,a\n2,1\n")
    write(scratch, "c1/account_OK_1.csv", "a\n1\n")
    audit = accounts.ingest_accounts(spark, scratch, root=f"{scratch}/out")
    assert {r.account_code for r in audit.collect()} == {"OK"}


def test_prefix_clash_and_missing_code(spark, scratch):
    write(scratch, "c1/account_AA_1.csv", "a\n1\n")
    write(scratch, "c1/account_AAB.csv", "a\n2\n")
    files = landed_files.account_files(spark, scratch, ["AA"]).collect()
    assert [r.path for r in files] == ["c1/account_AA_1.csv"]
    with pytest.raises(landed_files.UnmatchedCodeError, match="ZZ"):
        landed_files.account_files(spark, scratch, ["AA", "ZZ"])
    derived = {(r.account_code, r.path) for r in landed_files.account_files(spark, scratch).collect()}
    assert derived == {("AA", "c1/account_AA_1.csv")}


def test_reload_replaces_table_and_audit_keeps_both(spark, scratch):
    root = f"{scratch}/out"
    write(scratch, "c1/account_RL_1.csv", "a,b\n1,2\n")
    accounts.ingest_accounts(spark, scratch, root=root)
    write(scratch, "c1/account_RL_1.csv", "x,y,z\n1,2,3\n4,5,6\n")
    accounts.ingest_accounts(spark, scratch, root=root)
    assert rows_of(spark, "RL").columns == ["x", "y", "z"]
    assert rows_of(spark, "RL").count() == 2
    audit = spark.read.parquet(f"{root}/load_audit")
    assert sorted(r.row_count for r in audit.collect()) == [1, 2]
    assert audit.select("load_id").distinct().count() == 2


def test_header_only_file(spark, scratch):
    write(scratch, "c1/account_EM_1.csv", "a,b\n")
    write(scratch, "c1/account_EM_2.csv", "a,b\r\n1,2")
    audit = {r.file_name: r.row_count for r in
             accounts.ingest_accounts(spark, scratch, root=f"{scratch}/out").collect()}
    assert audit == {"c1/account_EM_1.csv": 0, "c1/account_EM_2.csv": 1}


def test_strict_cells_and_client_union(spark, scratch):
    write(scratch, "client_01/account_CA_1.csv", "id,name\n1,Ann\n")
    write(scratch, "client_02/account_CB_1.csv", "id,name,city\n2,Bo,Rome\n")
    write(scratch, "client_02/account_CC_1.csv", "id\n1,2\n")
    cells = sorted(tuple(r) for r in accounts.strict_cells(spark, scratch).collect())
    assert cells == [("client_01/account_CA_1.csv", 1, "id", "1"),
                     ("client_01/account_CA_1.csv", 1, "name", "Ann"),
                     ("client_02/account_CB_1.csv", 1, "city", "Rome"),
                     ("client_02/account_CB_1.csv", 1, "id", "2"),
                     ("client_02/account_CB_1.csv", 1, "name", "Bo")]
    staged = accounts.client_staging(spark, scratch, root=f"{scratch}/out")
    assert staged.columns == ["client", "account_code", "id", "name", "city"]
    assert sorted(tuple(r) for r in staged.collect()) == [
        ("client_01", "CA", "1", "Ann", None), ("client_02", "CB", "2", "Bo", "Rome")]


def test_union_columns_keeps_relative_order():
    assert accounts.union_columns([["a", "c"], ["a", "b", "c"], ["c", "d"]]) == ["a", "b", "c", "d"]


def test_numeric_looking_code_stays_text(spark, scratch):
    write(scratch, "c1/account_007_1.csv", "a\n1\n")
    audit = accounts.ingest_accounts(spark, scratch, root=f"{scratch}/out")
    assert [(r.account_code, r.row_count) for r in audit.collect()] == [("007", 1)]
    assert rows_of(spark, "007").count() == 1


def test_tables_in_a_schema(spark, scratch):
    write(scratch, "c1/account_SC_1.csv", "a\n1\n")
    audit = accounts.ingest_accounts(spark, scratch, root=f"{scratch}/out", schema="landing")
    assert [r.table_name for r in audit.collect()] == ["landing.account_SC_raw_stg"]
    assert spark.table("landing.account_SC_raw_stg").count() == 1


def test_file_of_two_accounts_counts_once_for_each(spark, scratch):
    write(scratch, "c1/account_TA_for_account_TB_1.csv", "a,b\n1,2\n3,4\n")
    write(scratch, "c1/account_TB_1.csv", "a,b\n5,6\n")
    audit = accounts.ingest_accounts(spark, scratch, root=f"{scratch}/out").collect()
    assert sorted((r.account_code, r.row_count) for r in audit) == [("TA", 2), ("TB", 1), ("TB", 2)]
    assert len(accounts.strict_cells(spark, scratch).collect()) == 6


def test_brackets_in_names_and_uri_forms(spark, scratch):
    write(scratch, "in/c1/account_BR_[1].csv", "a\n1\n")
    for folder in (f"{scratch}/in", f"file://{scratch}/in", f"file:{scratch}/in/"):
        assert [r.path for r in landed_files.account_files(spark, folder).collect()] == \
            ["c1/account_BR_[1].csv"]
    audit = accounts.ingest_accounts(spark, f"file://{scratch}/in", root=f"{scratch}/out")
    assert [(r.account_code, r.row_count) for r in audit.collect()] == [("BR", 1)]


def test_every_account_not_loaded_is_named(spark, scratch):
    write(scratch, "c1/account_Xy_1.csv", "a\n1\n")
    write(scratch, "c1/account_XY_1.csv", "a\n2\n")
    write(scratch, "c1/account_DC_1.csv", "id,id\n1,2\n")
    write(scratch, "c1/account_FN_1.csv", "a\n1\n")
    audit = accounts.ingest_accounts(spark, scratch, root=f"{scratch}/out")
    assert [r.account_code for r in audit.collect()] == ["FN"]
    rejected = {r.account_code: r.reason for r in
                spark.read.parquet(f"{scratch}/out/rejected_accounts").collect()}
    assert set(rejected) == {"Xy", "XY", "DC"} and all(rejected.values())


def test_any_header_names(spark, scratch):
    """Made-up accounts whose headers clash with each other's, with the tags or within one file."""
    write(scratch, "client_01/account_HA_1.csv", "prospect_id,Email\n1,A@x\n")
    write(scratch, "client_02/account_HB_1.csv", "prospect_id,email\n2,b@x\n")
    write(scratch, "client_02/account_HC_1.csv", "client,account_code,_source_path,a.b,,x y\n3,4,5,6,7,8\n")
    write(scratch, "client_03/account_HD_1.csv", "id,ID,id_2\n9,10,11\n")
    staged = accounts.client_staging(spark, f"{scratch}", root=f"{scratch}/out")
    assert sorted(staged.columns[2:]) == sorted(["prospect_id", "Email", "email", "client_2", "account_code_2",
                                                 "_source_path", "a.b", "", "x y", "id", "ID", "id_2"])
    assert {r[1]: {name: value for name, value in zip(staged.columns[2:], r[2:]) if value}
            for r in staged.collect()} == {
        "HA": {"prospect_id": "1", "Email": "A@x"}, "HB": {"prospect_id": "2", "email": "b@x"},
        "HC": {"client_2": "3", "account_code_2": "4", "_source_path": "5", "a.b": "6", "": "7", "x y": "8"},
        "HD": {"id": "9", "ID": "10", "id_2": "11"}}
    typed = prospects.build_prospects(staged, f"{scratch}/prospects").collect()
    assert {(r.client, r.account_code, r.prospect_id, r.email) for r in typed} == {
        ("client_01", "HA", "1", None), ("client_02", "HB", "2", "b@x"),
        ("client_02", "HC", None, None), ("client_03", "HD", None, None)}
    assert spark.table("account_HC_raw_stg").columns == [
        "_source_path", "_record_no", "client", "account_code", "_source_path_2", "a.b", "unnamed", "x y"]
    assert spark.table("account_HD_raw_stg").columns[2:] == ["id", "ID_3", "id_2"]


def test_streamed_files_of_any_header_names(spark, scratch):
    # Made-up deliveries of one account that spells a header in two ways.
    rows = [("c/account_HS_1.csv", 1, "id,Email,_record_no\n1,a,x\n"), ("c/account_HS_2.csv", 2, "id,email\n2,b\n")]
    (spark.createDataFrame(rows, "path string, transfer_id long, body string")
     .withColumn("landed_at", F.lit("2026-01-01").cast("timestamp")).write.parquet(f"{scratch}/in/landed_file.parquet"))
    stream_account_files(spark, f"{scratch}/in", root=f"{scratch}/job")
    table = spark.table("account_HS_raw_stg").orderBy("id")
    assert len(table.columns) == 6
    assert [sorted(str(v) for v in r[2:] if v) for r in table.collect()] == [["1", "a", "x"], ["2", "b"]]


def test_failed_table_write_is_raised(spark, scratch, monkeypatch):
    write(scratch, "c1/account_WA_1.csv", "a\n1\n")
    write(scratch, "c1/account_WB_1.csv", "a\n1\n")
    load = accounts.load_account

    def full_disk(parsed, code, *rest):
        if code == "WA":
            raise OSError("no space left")
        return load(parsed, code, *rest)

    monkeypatch.setattr(accounts, "load_account", full_disk)
    with pytest.raises(accounts.AccountLoadError, match="WA.*no space left"):
        accounts.ingest_accounts(spark, scratch, root=f"{scratch}/out")
    assert [r.account_code for r in spark.read.parquet(f"{scratch}/out/load_audit").collect()] == ["WB"]
