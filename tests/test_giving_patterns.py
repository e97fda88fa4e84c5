"""Regular donors, campaigns with common responders and donor sketches against plain counts."""

import datetime as dt
from collections import defaultdict
from itertools import combinations

import pytest

from fundweave.operators.regular_giving import add_months, longest_series, regular_series
from fundweave.plans import crm, donor_sketches
from fundweave.sinks.batches import BatchTable
from fundweave.sources.tables import read_table


def newest(rows):
    found = {}
    for r in rows:
        if r.Id is not None and (r.Id not in found or r.LastModifiedDate > found[r.Id].LastModifiedDate):
            found[r.Id] = r
    return found.values()


def day(text):
    return dt.date.fromisoformat(text)


@pytest.mark.parametrize("dates, months, length, last", [
    ("2025-01-31 2025-02-28 2025-03-28 2025-04-30", 1, 4, "2025-04-30"),
    ("2025-01-01 2025-02-08 2025-03-15 2025-04-22", 1, 4, "2025-04-22"),   # a week late each time
    ("2025-01-01 2025-02-09 2025-03-09", 1, 2, "2025-03-09"),              # eight days late: a new start
    ("2025-01-10 2025-03-12 2025-04-12 2025-07-12", 1, 3, "2025-04-12"),   # one gift missed, then two
    ("2025-01-10 2025-01-12 2025-02-10 2025-02-11 2025-03-11", 1, 3, "2025-03-11"),   # doubled gifts
    ("2024-02-29 2025-02-28 2027-02-27", 12, 3, "2027-02-27"),
    ("2025-01-01 2025-01-02 2025-01-03", 3, 1, "2025-01-03"),
])
def test_hand_worked_series(dates, months, length, last):
    assert longest_series([day(d) for d in dates.split()], months, 7) == (length, day(last))


def test_regular_donors(spark, odd):
    gifts = read_table(spark, odd, "crm_opportunity")
    dates = defaultdict(set)
    for g in newest(gifts.collect()):
        if g.IsWon and g.ContactId is not None:
            dates[g.ContactId].add(g.CloseDate)
    expected = {}
    for contact, days in dates.items():
        days, best = sorted(days), (3,)
        for months in (1, 3, 12):
            ends = {}
            for i, d in enumerate(days):
                before = [ends[e] for e in days[:i] for k in (1, 2) if abs((d - add_months(e, k * months)).days) <= 7]
                ends[d] = 1 + max(before, default=0)
            length = max(ends.values())
            if length > best[0]:
                last = max(d for d, n in ends.items() if n == length)
                best = (length, months, last, add_months(last, months))
        if len(best) > 1:
            expected[contact] = best
    found = {r.contact_id: (r.gift_dates, r.interval_months, r.last_gift_date, r.next_due_date)
             for r in crm.regular_series_report(spark, odd).collect()}
    assert found == expected and expected
    assert regular_series(gifts.limit(0)).count() == 0


def test_response_sets(spark, odd):
    answered = defaultdict(set)
    for m in newest(read_table(spark, odd, "crm_campaign_member").collect()):
        if m.HasResponded and m.ContactId is not None:
            answered[m.ContactId].add(m.CampaignId)
    expected = defaultdict(int)
    for size in range(2, 7):
        for campaigns in answered.values():
            for chosen in combinations(sorted(campaigns), size) if len(campaigns) < 20 else ():
                expected[chosen] += 1
        for campaigns in (c for c in answered.values() if len(c) >= 20):
            for chosen in expected:
                expected[chosen] += len(chosen) == size and campaigns.issuperset(chosen)
    expected = {",".join(c): (len(c), n) for c, n in expected.items() if n >= 3}
    found = {r.campaign_ids: (r.campaigns, r.contacts) for r in crm.response_set_report(spark, odd).collect()}
    assert expected and {ids: row for ids, row in found.items() if row[0] < 7} == expected


def test_donor_sketches(spark, odd, scratch):
    gifts = read_table(spark, odd, "crm_opportunity")
    months = defaultdict(set)
    for g in gifts.where("IsWon AND ContactId IS NOT NULL").select("CloseDate", "ContactId").collect():
        months[g.CloseDate.replace(day=1)].add(g.ContactId)
    sketches = BatchTable(spark, f"{scratch}/days")
    for part in (0, 1, 1):          # the second part is added twice
        donor_sketches.add_gifts(sketches, gifts.where(f"pmod(hash(Id), 2) = {part}"))
    for report in (donor_sketches.donors_by_month(sketches.read()), donor_sketches.donor_sketch_report(spark, odd)):
        rows = {r.month: r for r in report.collect()}
        assert set(rows) == set(months)
        for month, r in rows.items():
            year = set().union(*(months.get(add_months(month, -i), ()) for i in range(12)))
            for estimate, exact in ((r.month_donors, len(months[month])), (r.year_donors, len(year))):
                assert abs(estimate - exact) <= max(1, 0.05 * exact)
