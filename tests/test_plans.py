"""Plan properties the jobs rely on at scale."""

from pyspark import StorageLevel

from fundweave.operators import campaigns as camp
from fundweave.plans import crm, skills


def executed(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_gift_scan_is_filtered_and_pruned(spark, sf001):
    plan = executed(crm.contact_giving_rows(spark, sf001))
    gift_scan = next(line for line in plan.splitlines()
                     if "FileScan parquet" in line and "crm_opportunity" in line)
    assert "EqualTo(IsWon,true)" in gift_scan and "IsNotNull(ContactId)" in gift_scan
    assert "StageName" not in gift_scan and "Name#" not in gift_scan


def test_campaign_mart_reads_gift_aggregate_once(spark, sf001):
    gifts = crm.staged(spark, sf001, "stg_opportunities")
    pairs = camp.pair_totals(gifts).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        df = camp.campaign_performance(crm.staged(spark, sf001, "stg_campaigns"),
                                       crm.staged(spark, sf001, "stg_campaign_members"),
                                       gifts, pairs)
        plan = executed(df)
        assert plan.count("InMemoryTableScan") == 3
        assert "CartesianProduct" not in plan
        assert plan.count("BroadcastNestedLoopJoin") <= 1
    finally:
        pairs.unpersist()


def test_skill_panels_have_no_python_and_ladder_no_shuffle(spark, sf001):
    board = skills.SkillBoard(spark, sf001)
    for df in (board.supply(), board.demand(), board.rosters("SQL"), board.supply_demand()):
        plan = executed(df)
        assert "EvalPython" not in plan
    assert "Exchange" not in executed(board.ladder)
