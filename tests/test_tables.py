"""Stored tables are replaced whole, and a failed write keeps the previous version."""

import pytest
from pyspark.sql import functions as F

from fundweave.sinks.tables import replace_table, table_location


def test_failed_write_keeps_previous_table(spark, scratch):
    replace_table(spark.range(3), "kept_table", scratch)
    before = table_location(spark, "kept_table")
    # A cast that fails while the new version is being written.
    bad = spark.range(3).select(F.when(F.col("id") == 2, F.lit("x")).otherwise(F.col("id").cast("string"))
                                .cast("int").alias("id"))
    with pytest.raises(Exception):
        replace_table(bad, "kept_table", scratch)
    assert table_location(spark, "kept_table") == before
    assert sorted(r.id for r in spark.table("kept_table").collect()) == [0, 1, 2]


def test_replace_swaps_schema_and_rows(spark, scratch):
    replace_table(spark.range(3), "swapped_table", scratch)
    out = replace_table(spark.createDataFrame([("a",)], "name string"), "swapped_table", scratch)
    assert out.columns == ["name"] and out.count() == 1
    assert spark.table("swapped_table").count() == 1


def test_command_line_runner(spark, sf0001, scratch):
    from fundweave.__main__ import load_job, main
    assert load_job("fundweave.plans.crm:giving_tier_report").__name__ == "giving_tier_report"
    main(["fundweave.plans.crm:giving_tier_report", sf0001, "--out", f"{scratch}/tiers"])
    assert spark.read.parquet(f"{scratch}/tiers").count() > 0
