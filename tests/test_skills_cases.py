"""Hand-worked skills cases and the ladder laws."""

from pyspark.sql import functions as F

from fundweave.operators import skills as ops

LEVELS = [("SQL", 4, 2, 0), ("R", 1, 0, 0), ("Go", 0, 0, 0)]
FLAGS = [("SQL", 0, 1, 1), ("R", None, 1, 2), ("Go", 0, 0, None)]
SHEET = "Skill string, Ana int, Ben int, Cy int"


def sheets(spark):
    return spark.createDataFrame(LEVELS, SHEET), spark.createDataFrame(FLAGS, SHEET)


def as_dict(df):
    return {r[0]: r[1] for r in df.collect()}


def test_worked_case(spark):
    level, interest = sheets(spark)
    long = ops.unpivot_proficiency(level)
    assert long.count() == 9 and ops.unpivot_interest(interest).count() == 9
    ladder = ops.level_ladder(long)
    assert ladder.count() == 13
    assert as_dict(ops.skill_supply(ladder)) == {"SQL": 6, "R": 1}
    assert as_dict(ops.skill_demand(ops.unpivot_interest(interest))) == {"SQL": 2, "R": 1}
    rosters = {lvl: sorted(r.User for r in ops.skill_roster(ladder, "SQL", lvl).collect())
               for lvl in (1, 2, 3, 4)}
    assert rosters == {1: ["Ana", "Ben"], 2: ["Ana", "Ben"], 3: ["Ana"], 4: ["Ana"]}
    assert ops.user_profile(ladder, "Ana").count() == 5
    assert ops.user_profile(ladder, "Cy").count() == 0
    both = {r.Skill: (r.supply, r.demand) for r in
            ops.skill_supply_demand(ops.skill_supply(ladder),
                                    ops.skill_demand(ops.unpivot_interest(interest))).collect()}
    assert both == {"SQL": (6, 2), "R": (1, 1)}


def test_blank_level_and_odd_person_name(spark):
    # Made-up sheet: a blank cell, a level above 4, a negative level and a dotted name.
    sheet = spark.createDataFrame([("SQL", None, 5, -1)], "Skill string, `A. B` int, Ben int, Cy int")
    ladder = ops.level_ladder(ops.unpivot_proficiency(sheet))
    rows = sorted((r.User, r.Proficiency if r.Proficiency is not None else -99)
                  for r in ladder.collect())
    assert rows == [("A. B", -99)] + [("Ben", i) for i in range(1, 6)] + [("Cy", -1)]
    assert as_dict(ops.skill_supply(ladder)) == {"SQL": 5}
    assert [r.User for r in ops.list_users(spark, sheet).orderBy("ordinal").collect()] == ["A. B", "Ben", "Cy"]


def test_ladder_law_and_no_shuffle(spark, odd):
    wide = spark.read.parquet(f"{odd}/skill_level.parquet")
    long = ops.unpivot_proficiency(wide)
    ladder = ops.level_ladder(long)
    held = ladder.where("Proficiency >= 1").groupBy("Skill", "User").count()
    levels = long.where("Proficiency >= 1").groupBy("Skill", "User").agg(F.sum("Proficiency").alias("s"))
    assert held.join(levels, ["Skill", "User"], "full").where("count <=> s").count() == \
        held.join(levels, ["Skill", "User"], "full").count()
    assert "Exchange" not in ladder._jdf.queryExecution().executedPlan().toString()
    for n in (1, 2, 3):
        upper = ops.skill_roster(ladder, "SQL", n + 1).select("User")
        lower = ops.skill_roster(ladder, "SQL", n).select("User")
        assert upper.subtract(lower).count() == 0


def test_sheet_csv_round_trip(spark, odd, scratch):
    from fundweave.sources.sheets import read_sheet, write_sheet
    wide = spark.read.parquet(f"{odd}/skill_level.parquet")
    write_sheet(wide, f"{scratch}/sheet")
    back = read_sheet(spark, f"{scratch}/sheet")
    assert back.columns == wide.columns
    assert back.exceptAll(wide).count() == 0 and wide.exceptAll(back).count() == 0


def test_outage_runs_stitched_across_days(spark):
    import datetime as dt
    from fundweave.operators.stations import station_outage_periods
    # Made-up reports: (station, time, bikes, renting); a run crosses two midnights.
    t = dt.datetime.fromisoformat
    rows = [("A", "2024-01-01T08:00", 3, True), ("A", "2024-01-01T23:00", 0, True),
            ("A", "2024-01-02T01:00", 0, True), ("A", "2024-01-02T22:00", 5, False),
            ("A", "2024-01-03T00:10", 0, True), ("A", "2024-01-03T12:00", 2, True),
            ("A", "2024-01-03T23:50", 0, True), ("A", "2024-01-04T00:05", 0, True),
            ("B", "2024-01-01T10:00", 0, True), ("B", "2024-01-01T10:00", 0, True),
            ("B", "2024-01-02T10:00", 1, True)]
    status = spark.createDataFrame(
        [(s, b, None, 0, 1, 0, True, r, True, t(ts), t(ts)) for s, ts, b, r in rows],
        "station_id string, num_bikes_available int, num_ebikes_available int, "
        "num_bikes_disabled int, num_docks_available int, num_docks_disabled int, "
        "is_installed boolean, is_renting boolean, is_returning boolean, "
        "last_reported timestamp, fetched_at timestamp")
    got = sorted((r.station_id, r.outage_start.isoformat(), r.outage_end.isoformat(), r.reports)
                 for r in station_outage_periods(status).collect())
    assert got == [("A", "2024-01-01T23:00:00", "2024-01-03T00:10:00", 4),
                   ("A", "2024-01-03T23:50:00", "2024-01-04T00:05:00", 2),
                   ("B", "2024-01-01T10:00:00", "2024-01-01T10:00:00", 1)]
