"""Contact records that belong to one person."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundweave.operators.components import connected_components


def cleaned(column: str) -> Column:
    """Text without outer spaces, in lower case; NULL if nothing is left."""
    return F.nullif(F.lower(F.trim(column)), F.lit(""))


def person_of_contact(contacts: DataFrame) -> DataFrame:
    """(contact_id, person_id) for one row per contact; person_id is the person's least id.

    Contacts with the same e-mail, or the same phone and last name, are one person, also
    across chains.  Each contact is linked to the least id that shares its value, so a value
    shared by many contacts gives as many links, not all pairs.
    """
    digits = F.regexp_replace("Phone", "[^0-9]", "")
    phone = F.when(F.length(digits) >= 10, F.right(digits, F.lit(10)))
    keys = [F.struct(F.lit("email").alias("kind"), F.replace(cleaned("Email"), F.lit(" at "), F.lit("@")).alias("value"),
                     F.lit("").alias("name")),
            F.struct(F.lit("phone").alias("kind"), phone.alias("value"), cleaned("LastName").alias("name"))]
    shared = (contacts.select("Id", F.explode(F.array(*keys)).alias("key")).select("Id", "key.*")
              .where(F.col("value").isNotNull() & F.col("name").isNotNull()))
    least = shared.groupBy("kind", "value", "name").agg(F.min("Id").alias("least"))
    links = shared.join(least, ["kind", "value", "name"]).where("Id != least")
    people = connected_components(links, "Id", "least")
    return contacts.select(F.col("Id").alias("contact_id")).join(
        people.withColumnRenamed("node", "contact_id"), "contact_id", "left").select(
        "contact_id", F.coalesce("component", "contact_id").alias("person_id"))


def person_giving(people: DataFrame, gifts: DataFrame) -> DataFrame:
    """Each contact with its person's number of contacts and won gifts, and their total."""
    given = (gifts.where(F.col("IsWon") & F.col("ContactId").isNotNull()).groupBy("ContactId")
             .agg(F.count(F.lit(1)).alias("gifts"), F.sum("Amount").alias("amount")))
    totals = (people.join(given, F.col("contact_id") == F.col("ContactId"), "left").groupBy("person_id")
              .agg(F.count(F.lit(1)).alias("person_contacts"),
                   F.coalesce(F.sum("gifts"), F.lit(0)).alias("person_gift_count"),
                   F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(28,2)").alias("person_giving_amount")))
    return people.join(totals, "person_id").select("contact_id", "person_id", "person_contacts",
                                                   "person_gift_count", "person_giving_amount")


def golden_records(people: DataFrame, contacts: DataFrame) -> DataFrame:
    """One record per person, made of the newest filled details of the contacts that belong to them.

    ``people`` is :func:`person_of_contact` of ``contacts``, which hold one row per id.  First and
    last name come from one contact, and so do the four mailing fields, so that names and addresses
    don't mix.  Of equally new contacts the one with the least id counts.  Where no contact has a
    detail, the newest contact's value is taken as it is.
    """
    def newest(values: Column | str, filled: str) -> Column:
        is_filled = F.coalesce(F.trim(filled) != "", F.lit(False))
        return F.min_by(values, F.struct(~is_filled, -F.unix_micros("LastModifiedDate"), F.col("Id")))

    address = ["MailingCity", "MailingState", "MailingPostalCode", "MailingCountry"]
    rows = contacts.join(people.withColumnRenamed("contact_id", "Id"), "Id").groupBy("person_id").agg(
        F.count("*").alias("contacts"), F.bool_and("IsDeleted").alias("is_deleted"),
        newest(F.struct("FirstName", "LastName"), "FirstName").alias("name"), newest("Email", "Email").alias("email"),
        newest("Phone", "Phone").alias("phone"), newest(F.struct(*address), "MailingPostalCode").alias("address"))
    return rows.select("person_id", "contacts", "is_deleted", "name.*", "email", "phone", "address.*").withColumnsRenamed({
        "FirstName": "first_name", "LastName": "last_name", "MailingCity": "mailing_city",
        "MailingState": "mailing_state", "MailingPostalCode": "mailing_postal_code", "MailingCountry": "mailing_country"})
