"""Running donor totals from change streams.

``GiftTotals`` keeps won totals per contact: a batch looks up the earlier versions of the gifts
it changes and stores by how much the totals of their contacts differ.

``DonorTableStream`` keeps the donor mart current as contact and gift rows are appended: each
batch recomputes the mart rows of the contacts it brings rows for, with the same
``contact_giving`` code as the batch job.

Held rows are stored in parts by a hash of their key, and a batch reads only the parts of the
keys it touches.  A batch that is applied again after a failure gives the same result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundweave.operators.current_state import latest_by_key
from fundweave.operators.giving import contact_giving
from fundweave.operators.staging import stg_contacts, stg_opportunities
from fundweave.session import run_dir, shared_dir
from fundweave.sinks.batches import BatchTable
from fundweave.streaming.sources import run_available, start_batches, table_stream, tagged_stream

GIFT_COLUMNS = ["Id", "ContactId", "Amount", "CloseDate", "IsWon", "LastModifiedDate"]
#: Folders that the held rows of each batch are split into.
PARTS = 64


def part_of(key: str):
    return F.pmod(F.hash(key), F.lit(PARTS)).alias("part")


def held_rows(table: BatchTable, keys: DataFrame, key: str, end: int) -> DataFrame | None:
    """The rows of batches before ``end`` that share a ``key`` with ``keys`` (key, part)."""
    rows = table.read()
    if rows is None:
        return None
    parts = [row.part for row in keys.select("part").distinct().collect()]
    return (rows.where((F.col("batch") < end) & F.col("part").isin(parts)).drop("batch")
            .join(keys.select(key), key, "left_semi"))


def counted_gifts(gifts: DataFrame, sign: int) -> DataFrame:
    """What the gifts add to (or, with sign -1, take from) their contacts' totals per day."""
    return gifts.where(F.col("IsWon") & F.col("ContactId").isNotNull()).select(
        F.col("ContactId").alias("contact_id"), F.col("CloseDate").alias("day"), F.lit(sign).alias("gifts"),
        F.coalesce(F.col("Amount") * sign, F.lit(0)).cast("decimal(28,2)").alias("amount"))


class GiftTotals:
    def __init__(self, spark: SparkSession, root: str):
        shared_dir(spark)
        self.gifts = BatchTable(spark, f"{root}/gifts", "part")
        self.differences = BatchTable(spark, f"{root}/differences")

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        changes = (latest_by_key(batch.select(*GIFT_COLUMNS), ["Id"], "LastModifiedDate")
                   .select("*", part_of("Id")).checkpoint())
        held = held_rows(self.gifts, changes, "Id", batch_id)
        moved = counted_gifts(changes, 1)
        if held is not None:
            before = latest_by_key(held, ["Id"], "LastModifiedDate")
            after = latest_by_key(held.unionByName(changes), ["Id"], "LastModifiedDate")
            moved = counted_gifts(after, 1).unionByName(counted_gifts(before, -1))
        self.differences.write(moved.groupBy("contact_id", "day").agg(
            F.sum("gifts").alias("gifts"), F.sum("amount").alias("amount")).where("gifts != 0 OR amount != 0"), batch_id)
        self.gifts.write(changes, batch_id)

    def read(self) -> DataFrame:
        """Totals of contacts with a won gift; the days that still have gifts give the dates."""
        days = self.differences.read().groupBy("contact_id", "day").agg(
            F.sum("gifts").alias("gifts"), F.sum("amount").alias("amount")).where("gifts > 0")
        return days.groupBy("contact_id").agg(
            F.sum("amount").cast("decimal(28,2)").alias("lifetime_giving_amount"),
            F.sum("gifts").alias("lifetime_gift_count"), F.min("day").alias("first_gift_date"),
            F.max("day").alias("last_gift_date"))


def stream_gift_totals(spark: SparkSession, base_dir: str, root: str | None = None,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream gift changes into running won totals per contact; returns the totals."""
    root = root or run_dir(spark, "gift_totals")
    totals = GiftTotals(spark, f"{root}/tables")
    query = start_batches(table_stream(spark, base_dir, "crm_opportunity", max_files_per_trigger),
                          totals.apply, f"{root}/checkpoint")
    run_available(query)
    return totals.read()


def newest_batch_rows(donors: DataFrame) -> DataFrame:
    """Each contact's rows of the last batch that recomputed it; rows without an id all count."""
    known = donors.where("contact_id IS NOT NULL")
    newest = known.groupBy("contact_id").agg(F.max("batch").alias("batch"))
    return (known.join(newest, ["contact_id", "batch"], "left_semi").select(*donors.columns)
            .unionByName(donors.where("contact_id IS NULL")))


class DonorTableStream:
    """The donor mart kept current from appended contact and gift rows.

    Batches are known by their number, so one ``root`` belongs to one stream checkpoint.
    """

    def __init__(self, spark: SparkSession, root: str, as_of: str):
        shared_dir(spark)
        self.as_of = as_of
        self.contacts = BatchTable(spark, f"{root}/contacts", "part")
        self.gifts = BatchTable(spark, f"{root}/gifts", "part")
        self.donors = BatchTable(spark, f"{root}/donors")

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        rows = batch.checkpoint()
        contacts = rows.where("kind = 'crm_contact'").select("crm_contact.*").select("*", part_of("Id"))
        gifts = rows.where("kind = 'crm_opportunity'").select("crm_opportunity.*").select("*", part_of("ContactId"))
        # Contacts without an id and gifts without a contact meet nothing later.
        self.contacts.write(contacts.where("Id IS NOT NULL"), batch_id)
        self.gifts.write(gifts.where("ContactId IS NOT NULL"), batch_id)
        touched = (contacts.select("Id", "part").union(gifts.select("ContactId", "part"))
                   .where("Id IS NOT NULL").distinct().checkpoint())
        people = held_rows(self.contacts, touched, "Id", batch_id + 1)
        unknown = contacts.where("Id IS NULL")
        people = unknown if people is None else people.unionByName(unknown)
        given = held_rows(self.gifts, touched.withColumnRenamed("Id", "ContactId"), "ContactId", batch_id + 1)
        donors = contact_giving(stg_contacts(people), stg_opportunities(gifts.limit(0) if given is None else given),
                                self.as_of)
        self.donors.write(donors, batch_id)

    def read(self) -> DataFrame:
        return newest_batch_rows(self.donors.read()).drop("batch")


def stream_donor_table(spark: SparkSession, base_dir: str, as_of: str | None = None,
                       root: str | None = None,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep the donor mart current from streamed contact and gift rows; returns it."""
    from fundweave.plans.crm import report_date
    root = root or run_dir(spark, "donor_stream")
    table = DonorTableStream(spark, f"{root}/tables", report_date(spark, as_of))
    rows = tagged_stream(spark, base_dir, ["crm_contact", "crm_opportunity"], max_files_per_trigger)
    query = start_batches(rows, table.apply, f"{root}/checkpoint")
    run_available(query)
    return table.read()
