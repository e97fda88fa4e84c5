"""Contacts merged into people, against a plain search over all pairs."""

import re

import pytest

from fundweave.plans import crm
from fundweave.sources.tables import read_table


def newest(spark, folder, table):
    rows = {}
    for r in read_table(spark, folder, table).collect():
        if r.Id is not None and (r.Id not in rows or r.LastModifiedDate > rows[r.Id].LastModifiedDate):
            rows[r.Id] = r
    return rows


@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_people_match_plain_search(spark, request, which):
    folder = request.getfixturevalue(which)
    contacts, gifts = newest(spark, folder, "crm_contact"), newest(spark, folder, "crm_opportunity")
    person, seen = {c: c for c in contacts}, {}

    def root(c):
        while person[c] != c:
            c = person[c]
        return c

    for c, r in contacts.items():
        email = (r.Email or "").strip(" ").lower().replace(" at ", "@")
        phone, name = re.sub("[^0-9]", "", r.Phone or ""), (r.LastName or "").strip(" ").lower()
        for key in ([("e", email)] if email else []) + ([(phone[-10:], name)] if len(phone) >= 10 and name else []):
            a, b = sorted((root(c), root(seen.setdefault(key, c))))
            person[b] = a
    totals = {}
    for c in contacts:
        totals.setdefault(root(c), [0, 0, 0])[0] += 1
    for g in gifts.values():
        if g.IsWon and g.ContactId in contacts:
            totals[root(g.ContactId)][1] += 1
            totals[root(g.ContactId)][2] += g.Amount or 0
    got = {r.contact_id: tuple(r)[1:] for r in crm.merged_donor_report(spark, folder).collect()}
    assert got == {c: (root(c), *totals[root(c)]) for c in contacts}


def test_golden_records_match_a_plain_choice(spark, odd):
    contacts, members = newest(spark, odd, "crm_contact"), {}
    for r in crm.merged_donor_report(spark, odd).select("contact_id", "person_id").collect():
        members.setdefault(r.person_id, []).append(contacts[r.contact_id])

    def chosen(own, filled):
        return min(own, key=lambda r: (not (r[filled] or "").strip(" "), -r.LastModifiedDate.timestamp(), r.Id))

    expected = {}
    for person, own in members.items():
        name, place = chosen(own, "FirstName"), chosen(own, "MailingPostalCode")
        expected[person] = (len(own), all(r.IsDeleted for r in own), name.FirstName, name.LastName,
                            chosen(own, "Email").Email, chosen(own, "Phone").Phone, place.MailingCity,
                            place.MailingState, place.MailingPostalCode, place.MailingCountry)
    found = crm.golden_record_report(spark, odd)
    assert found.columns[:6] == ["person_id", "contacts", "is_deleted", "first_name", "last_name", "email"]
    assert {r.person_id: tuple(r)[1:] for r in found.collect()} == expected
    assert any(len(own) > 1 for own in members.values())
