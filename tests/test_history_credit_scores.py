"""Version history, gift credit, repeat-giving scores and the typed prospect table."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from fundweave.operators.repeat_giving import repeat_scores
from fundweave.plans import crm, history
from fundweave.plans.prospects import build_prospects
from fundweave.sources.tables import read_table
from tests.compare import  rows_of_spark

CUTOFF = dt.date(2025, 7, 1)


def test_late_versions_take_their_place(spark, odd, scratch):
    gifts = read_table(spark, odd, "crm_opportunity")
    whole = history.add_versions(gifts, "opportunity", f"{scratch}/whole")
    expected = rows_of_spark(whole.select("Id", "valid_from", "valid_to"))
    middle = gifts.select(F.median(F.unix_seconds("LastModifiedDate")).cast("timestamp")).first()[0]
    for part in (F.col("LastModifiedDate") > middle, F.col("LastModifiedDate") <= middle, F.lit(True)):
        parted = history.add_versions(gifts.where(part), "opportunity", f"{scratch}/parts")
    assert rows_of_spark(parted.select("Id", "valid_from", "valid_to")) == expected


def ranked_right(pairs):
    """The chance that a donor who gave again has the higher score; ties count half."""
    yes, no = ([value for value, again in pairs if again is kind] for kind in (True, False))
    return sum((a > b) + (a == b) / 2 for a in yes for b in no) / (len(yes) * len(no))


def test_repeat_scores_rank_donors(spark, sf001):
    gifts = crm.newest_rows(spark, sf001, "crm_opportunity")
    scores = {r.contact_id: r for r in repeat_scores(gifts, CUTOFF).collect()}
    before = gifts.where(F.col("IsWon") & F.col("ContactId").isNotNull() & (F.col("CloseDate") < F.lit(CUTOFF)))
    counts = {r.ContactId: r["count"] for r in before.groupBy("ContactId").count().collect()}
    assert counts.keys() == scores.keys()
    by_score = ranked_right([(r.score, r.gave_again) for r in scores.values()])
    by_count = ranked_right([(counts[c], r.gave_again) for c, r in scores.items()])
    assert by_score > by_count - 0.03, (by_score, by_count)
    blind = {r.contact_id: r for r in repeat_scores(before, CUTOFF).collect()}
    assert not any(r.gave_again for r in blind.values())
    assert all(abs(r.score - scores[c].score) < 1e-6 for c, r in blind.items())


def test_scores_without_a_past(spark):
    gifts = spark.sql("SELECT 'a' AS ContactId, true AS IsWon, DATE '2025-06-30' AS CloseDate")
    assert [tuple(r) for r in repeat_scores(gifts, CUTOFF).collect()] == [("a", 0.5, False)]
    assert repeat_scores(gifts.limit(0), CUTOFF).count() == 0


def test_prospect_cells(spark, scratch):
    """Made-up records: good cells, cells that don't fit, and a column that no file has."""
    rows = [("c", "A", "1", "00501", " 7 ", "-12.5", "2024-02-29", " as\nis "), ("c", "A", "1", "00501", " 7 ", "-12.5", "2024-02-29", " as\nis "),
            ("c", "B", "2", "NA", "NA", "", None, "na"), ("c", "B", "3", "", "7.0", "1", "2024-01-01", ""),
            ("c", "B", "4", "", "99999999999", "1.234", "2023-02-29", ""), ("c", "B", "5", "", "1\n", "1e3", "2024-1-1", "")]
    staged = spark.createDataFrame(rows, "client string, account_code string, prospect_id string, zip string, "
                                         "wealth_score string, last_gift_amount string, last_gift_date string, notes string")
    columns = ("prospect_id", "zip", "wealth_score", "last_gift_amount", "last_gift_date", "notes", "email")
    got = [tuple(r) for r in build_prospects(staged, scratch).select(*columns).orderBy("prospect_id").collect()]
    good = ("1", "00501", 7, Decimal("-12.50"), dt.date(2024, 2, 29), " as\nis ", None)
    assert got == [good, good, ("2", None, None, None, None, "na", None)]
    aside = {r.prospect_id: r.reason for r in spark.table("prospect_set_aside").collect()}
    everything = "wealth_score, last_gift_amount, last_gift_date"
    assert aside == {"3": "wealth_score", "4": everything, "5": everything}
