"""Current-state tables: one row per key, the newest (or first) version winning.

A merge stores the changes it brings and reads nothing that is already held; which version
of a key counts is settled when the table is read.  "Newest version wins" gives the same table
whatever the order of the batches, and also if one is applied again after a failure.  Rows
with a NULL key are set aside.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fundweave.operators.current_state import latest_by_key, null_key_rows
from fundweave.session import run_dir, shared_dir
from fundweave.sinks.batches import UNNUMBERED, BatchTable
from fundweave.sinks.tables import replace_table
from fundweave.sources.tables import read_table


class CurrentStateTable:
    """A current-state table at ``path``, keyed by ``keys``, ordered by ``version``."""

    def __init__(self, spark: SparkSession, path: str, keys=("Id",),
                 version: str = "LastModifiedDate", keep: str = "last"):
        shared_dir(spark)
        self.keys, self.version, self.keep = list(keys), version, keep
        self.changes = BatchTable(spark, f"{path.rstrip('/')}/data")
        self.set_aside = BatchTable(spark, f"{path.rstrip('/')}/rejects")

    def newest(self, rows: DataFrame) -> DataFrame:
        return latest_by_key(rows, self.keys, self.version, self.keep)

    def read(self) -> DataFrame | None:
        """One row per key; None before the first merge."""
        batches = self.changes.numbers()
        if not batches:
            return None
        held = self.changes.read().drop("batch")
        # A single batch was already settled when it was stored.
        return held if len(batches) == 1 and batches[0] != UNNUMBERED else self.newest(held)

    def rejects(self) -> DataFrame | None:
        held = self.set_aside.read()
        return None if held is None else held.drop("batch")

    def publish(self, name: str, root: str) -> DataFrame:
        """Store the rows that count as table ``name``, replaced whole, for readers who should
        not settle versions themselves."""
        return replace_table(self.read(), name, root)

    def merge(self, changes: DataFrame, batch_id: int | None = None) -> None:
        """Upsert ``changes`` (raw rows, any order, repeats allowed).

        A batch with a ``batch_id`` that is already stored changes nothing.
        """
        self.set_aside.write(null_key_rows(changes, self.keys), batch_id)
        self.changes.write(self.newest(changes), batch_id)


def merge_current_state(spark: SparkSession, base_dir: str, table: str) -> DataFrame:
    """Merge every raw row of ``table`` into a new current-state table and return it."""
    state = CurrentStateTable(spark, f"{run_dir(spark, 'state')}/{table}")
    state.merge(read_table(spark, base_dir, table), batch_id=0)
    return state.read()


def opportunity_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current-state gift table: newest version of each Id."""
    return merge_current_state(spark, base_dir, "crm_opportunity")


def contact_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current-state contact table: newest version of each Id."""
    return merge_current_state(spark, base_dir, "crm_contact")


def campaign_member_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current-state membership table: newest version of each Id."""
    return merge_current_state(spark, base_dir, "crm_campaign_member")
