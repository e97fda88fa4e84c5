"""Hand-worked donor and campaign cases, including every band boundary."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from fundweave.functions import giving as rules
from fundweave.operators.campaigns import campaign_performance, campaigns_by_ltv
from fundweave.operators.giving import contact_giving, contacts_by_giving, historical_ltv, donor_totals

CONTACT_SCHEMA = ("contact_id string, first_name string, last_name string, email string, "
                  "phone string, mailing_city string, mailing_state string, "
                  "mailing_postal_code string, mailing_country string, created_date timestamp")
GIFT_SCHEMA = ("opportunity_id string, contact_id string, campaign_id string, "
               "opportunity_name string, amount decimal(18,2), close_date date, stage_name string, "
               "is_closed boolean, is_won boolean, opportunity_type string, created_date timestamp")
CAMPAIGN_SCHEMA = ("campaign_id string, campaign_name string, campaign_type string, "
                   "campaign_status string, start_date date, end_date date, "
                   "actual_cost decimal(18,2), description string, is_active boolean, "
                   "created_date timestamp")
MEMBER_SCHEMA = ("campaign_member_id string, campaign_id string, contact_id string, "
                 "member_status string, has_responded boolean, first_responded_date date, "
                 "created_date timestamp")

D = dt.date.fromisoformat
# (gift, contact, campaign, amount, closed on, won)
GIFTS = [
    ("O1", "C1", "K1", 100, "2022-07-01", True),
    ("O2", "C1", "K2", 400, "2024-06-01", True),
    ("O3", "C1", "K1", 999, "2024-06-15", False),
    ("O4", "C2", None, 50, "2023-07-01", True),
    ("O5", "C2", "K1", None, "2023-08-01", True),
    ("O6", "C3", "K1", 25, "2024-01-01", True),
    ("O7", "C3", "K1", -25, "2024-01-02", True),
    ("O8", None, "K1", 250, "2024-01-01", True),
    ("O9", "C4", "K2", 75, "2024-01-01", None),
    ("O10", "C6", "K1", 200, "2024-07-31", True),
]


def contacts_df(spark, ids):
    return spark.createDataFrame([(i, "F", "L", None, None, None, None, "00501", None, None)
                                  for i in ids], CONTACT_SCHEMA)


def gifts_df(spark, rows=GIFTS):
    return spark.createDataFrame(
        [(g, c, k, f"Gift {g}", None if a is None else Decimal(a), D(d), "x", True, w, None, None)
         for g, c, k, a, d, w in rows], GIFT_SCHEMA)


def by_id(df):
    return {r["contact_id"]: r for r in df.collect()}


def test_contact_giving_worked_case(spark):
    out = contact_giving(contacts_df(spark, ["C1", "C2", "C3", "C4", "C5", "C6", None]),
                         gifts_df(spark), "2024-07-01")
    rows = by_id(out)
    want = {
        "C1": (500, 2, "2022-07-01", "2024-06-01", 250.0, 2, True, 2.0, "$500 - $999", 30, "Occasional Donor"),
        "C6": (200, 1, "2024-07-31", "2024-07-31", 200.0, 1, True, -0.1, "$100 - $499", -30, "One-Time Donor"),
        "C2": (50, 2, "2023-07-01", "2023-08-01", 50.0, 1, True, 1.0, "Under $100", 335, "Occasional Donor"),
        "C3": (0, 2, "2024-01-01", "2024-01-02", 0.0, 1, True, 0.5, "Non-Donor", 181, "Occasional Donor"),
        "C4": (0, 0, None, None, None, 0, False, None, "Non-Donor", None, "Never Donated"),
        "C5": (0, 0, None, None, None, 0, False, None, "Non-Donor", None, "Never Donated"),
        None: (None, None, None, None, None, None, False, None, "$10,000+", None, "Major Donor"),
    }
    for cid, w in want.items():
        r = rows[cid]
        got = (None if r.lifetime_giving_amount is None else int(r.lifetime_giving_amount),
               r.lifetime_gift_count,
               None if r.first_gift_date is None else r.first_gift_date.isoformat(),
               None if r.last_gift_date is None else r.last_gift_date.isoformat(),
               r.avg_gift_amount, r.campaigns_supported, r.is_donor, r.donor_tenure_years,
               r.giving_tier, r.days_since_last_gift, r.donor_frequency_category)
        assert got == w, cid


def test_repeated_contact_multiplies_sum_and_count(spark):
    out = contact_giving(contacts_df(spark, ["C1", "C1"]), gifts_df(spark), "2024-07-01")
    rows = out.collect()
    assert len(rows) == 2
    for r in rows:
        assert (int(r.lifetime_giving_amount), r.lifetime_gift_count, r.avg_gift_amount) == (1000, 4, 250.0)


@pytest.mark.parametrize("amount,label", [
    ("-0.01", "Under $100"), ("0", "Non-Donor"), ("0.01", "Under $100"),
    ("99.99", "Under $100"), ("100", "$100 - $499"), ("499.99", "$100 - $499"),
    ("500", "$500 - $999"), ("999.99", "$500 - $999"), ("1000", "$1,000 - $4,999"),
    ("4999.99", "$1,000 - $4,999"), ("5000", "$5,000 - $9,999"), ("9999.99", "$5,000 - $9,999"),
    ("10000", "$10,000+"), (None, "$10,000+"),
])
def test_giving_tier_boundaries(spark, amount, label):
    df = spark.createDataFrame([(None if amount is None else Decimal(amount),)], "a decimal(28,2)")
    assert df.select(rules.giving_tier(F.col("a"))).first()[0] == label


@pytest.mark.parametrize("count,label", [
    (0, "Never Donated"), (1, "One-Time Donor"), (2, "Occasional Donor"), (5, "Occasional Donor"),
    (6, "Regular Donor"), (12, "Regular Donor"), (13, "Major Donor"), (None, "Major Donor"),
])
def test_frequency_boundaries(spark, count, label):
    df = spark.createDataFrame([(count,)], "n bigint")
    assert df.select(rules.frequency_category(F.col("n"))).first()[0] == label


def campaign_inputs(spark):
    costs = {"K1": 200, "K2": None, "K3": 0, "K4": 100, "K5": 50}
    campaigns = spark.createDataFrame(
        [(k, k, "Email", "Done", None, None, None if c is None else Decimal(c), None, True, None)
         for k, c in costs.items()], CAMPAIGN_SCHEMA)
    members = [("K1", "C1", True), ("K1", "C2", True), ("K1", "C5", True), ("K1", "C6", False),
               ("K2", "C1", True), ("K2", "C1", True), ("K3", "C2", True), ("K4", None, True),
               ("K5", "C3", False)]
    members = spark.createDataFrame([(f"M{i}", k, c, "s", r, None, None)
                                     for i, (k, c, r) in enumerate(members)], MEMBER_SCHEMA)
    return campaigns, members


def test_campaign_performance_worked_case(spark):
    campaigns, members = campaign_inputs(spark)
    gifts = gifts_df(spark)
    assert historical_ltv(donor_totals(gifts)).first()[0] == pytest.approx(200.0)
    out = {r.campaign_id: r for r in campaign_performance(campaigns, members, gifts).collect()}
    assert set(out) == {"K1", "K2", "K3", "K4"}
    want = {
        "K1": (3, 550, 550 / 3, 100, 600.0, 200, 350, 175.0, 200.0),
        "K2": (1, 1000, 1000.0, 800, 200.0, None, 1000, None, None),
        "K3": (1, 50, 50.0, 0, 200.0, 0, 50, None, None),
        "K4": (0, 0, None, 0, 0.0, 100, -100, -100.0, -100.0),
    }
    for k, w in want.items():
        r = out[k]
        got = (r.donors_acquired, int(r.total_revenue_to_date), r.avg_revenue_per_donor,
               int(r.direct_campaign_revenue), r.estimated_total_lifetime_value,
               None if r.campaign_cost is None else int(r.campaign_cost),
               int(r.net_revenue_to_date), r.roi_percent, r.projected_roi_percent)
        assert got == pytest.approx(w), k


def test_campaign_without_gifts(spark):
    campaigns, members = campaign_inputs(spark)
    out = {r.campaign_id: r for r in
           campaign_performance(campaigns, members, gifts_df(spark, [])).collect()}
    k1 = out["K1"]
    assert (k1.donors_acquired, k1.roi_percent, k1.projected_roi_percent) == (3, -100.0, -100.0)


def test_repeated_campaign_rows_multiply_revenue(spark):
    campaigns, members = campaign_inputs(spark)
    twice = campaigns.unionByName(campaigns.where("campaign_id = 'K1'"))
    out = {r.campaign_id: r for r in campaign_performance(twice, members, gifts_df(spark)).collect()}
    assert (out["K1"].donors_acquired, int(out["K1"].total_revenue_to_date),
            int(out["K1"].direct_campaign_revenue)) == (3, 1100, 200)


def test_marts_sort_order(spark):
    donors = contacts_by_giving(contact_giving(contacts_df(spark, ["C1", "C2", "C3", "C4", None]),
                                               gifts_df(spark), "2024-07-01"))
    amounts = [r.lifetime_giving_amount for r in donors.collect()]
    assert amounts[-1] is None
    assert amounts[:-1] == sorted(amounts[:-1], reverse=True)
    campaigns, members = campaign_inputs(spark)
    perf = campaigns_by_ltv(campaign_performance(campaigns, members, gifts_df(spark)))
    values = [r.estimated_total_lifetime_value for r in perf.collect()]
    assert values == sorted(values, reverse=True)


def test_plans_stay_in_the_jvm(spark):
    campaigns, members = campaign_inputs(spark)
    for df in (campaign_performance(campaigns, members, gifts_df(spark)),
               contact_giving(contacts_df(spark, ["C1"]), gifts_df(spark), "2024-07-01")):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
        assert "CartesianProduct" not in plan


def test_drill_down_joins(spark):
    from fundweave.operators.campaigns import campaign_responders
    from fundweave.operators.giving import contact_gifts
    pairs = contact_gifts(contacts_df(spark, ["C1", "C5", None]), gifts_df(spark))
    counts = {r.contact_id: r["count"] for r in pairs.groupBy("contact_id").count().collect()}
    assert counts == {"C1": 3, "C5": 1, None: 1}
    campaigns, members = campaign_inputs(spark)
    rows = campaign_responders(campaigns, members)
    assert sorted((r.campaign_id, r.contact_id) for r in rows.collect()) == sorted(
        [("K1", "C1"), ("K1", "C2"), ("K1", "C5"), ("K2", "C1"), ("K2", "C1"), ("K3", "C2"), ("K4", None)],
        key=lambda t: (t[0], t[1] or ""))
