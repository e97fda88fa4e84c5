"""Giving reports count each gift and donor once; exports match columns by name in every file."""

import datetime as dt
import os
from decimal import Decimal

from fundweave.plans import crm, skills
from fundweave.sources import crm_export


def test_copies_and_versions_count_once(spark, scratch):
    day, old, new = dt.date(2025, 3, 1), dt.datetime(2025, 3, 2), dt.datetime(2025, 4, 2)

    def gift(key, contact, amount, modified, won=True, close=day):
        return (key, contact, None, "g", amount, close, "Won", True, won, None, old, modified)

    gifts = [gift("g1", "c1", 50, old), gift("g1", "c1", 50, old),           # a copy
             gift("g2", "c2", 70, old), gift("g2", "c2", 70, new, won=False),  # no longer won
             gift("g3", "c3", 10, old), gift("g4", "c3", 20, old, close=dt.date(2025, 9, 1))]
    people = [(c, None, c, None, None, None, None, None, None, old, modified, False)
              for c, modified in (("c1", old), ("c1", new), ("c2", old), ("c3", old))]
    spark.createDataFrame(gifts, "Id string, ContactId string, CampaignId string, Name string, Amount int, "
                          "CloseDate date, StageName string, IsClosed boolean, IsWon boolean, Type string, "
                          "CreatedDate timestamp, LastModifiedDate timestamp") \
        .selectExpr("* except (Amount)", "cast(Amount as decimal(18,2)) Amount") \
        .write.parquet(f"{scratch}/crm_opportunity.parquet")
    spark.createDataFrame(people, ", ".join(
        f"{f} {crm_export.field_type(f)}" for f in crm_export.OBJECT_FIELDS["crm_contact"])) \
        .write.parquet(f"{scratch}/crm_contact.parquet")
    second = crm.second_gift_report(spark, scratch).collect()
    assert [(r.first_gift_month, r.donors, r.converted) for r in second] == [("2025-03", 2, 1)]
    assert [(r.donors, r.gifts, r.total_giving) for r in crm.cohort_report(spark, scratch).collect()] == [(2, 3, 80)]
    change = {r.contact_id: r.current_year_total for r in crm.giving_change_report(spark, scratch).collect()}
    assert change == {"c1": 50, "c3": 30}
    lapsed = crm.lapsed_donor_report(spark, scratch).collect()
    assert [(r.contact_id, r.lifetime_giving_amount) for r in lapsed] == [("c1", 50)]


def test_export_files_with_different_column_orders(spark, scratch):
    fields = crm_export.OBJECT_FIELDS["crm_campaign"]
    for number, order in enumerate((fields, fields[::-1])):
        cells = [f'"{f}, {number}\nx"' if f == "Name" else f"i{number}" if f == "Id" else "" for f in order]
        with open(os.path.join(scratch, f"part-{number}.csv"), "w") as out:
            out.write(",".join(order) + "\n" + ",".join(cells) + "\n")
    rows = crm_export.read_export(spark, scratch, "crm_campaign").collect()
    assert sorted((r.Id, r.Name, r.Type) for r in rows) == [("i0", "Name, 0\nx", None), ("i1", "Name, 1\nx", None)]


def test_each_export_file_is_read_by_its_own_header(spark, scratch):
    """Made-up exports: extra columns, one of them twice but for case, and file names with signs."""
    fields = crm_export.OBJECT_FIELDS["crm_campaign"]
    headers = {"plain.csv": fields, "a b [1] 50%.csv": ["Note", *fields[::-1], "note"], "c%20{d}.csv": fields + ["Extra"]}
    for name, header in headers.items():
        with open(os.path.join(scratch, name), "w") as out:
            out.write(",".join(header) + "\n")
            for i in range(3):
                out.write(",".join({"Id": f"{name} {i}", "ActualCost": "1.5"}.get(f, "") for f in header) + "\n")
    table = crm_export.read_export(spark, scratch, "crm_campaign")
    assert table.columns == fields
    assert sorted((r.Id, r.ActualCost, r.Name) for r in table.collect()) == sorted(
        (f"{name} {i}", Decimal("1.50"), None) for name in headers for i in range(3))


def test_replaced_sheet_shows_in_the_next_panel(spark, scratch):
    for level in (2, 4):
        for table in ("skill_level", "skill_interest"):
            spark.createDataFrame([("SQL", level)], "Skill string, nesu int") \
                .write.mode("overwrite").parquet(f"{scratch}/{table}.parquet")
        assert [r[1] for r in skills.supply_panel(spark, scratch).collect()] == [level]
