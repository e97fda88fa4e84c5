"""Key checks: uniqueness, presence and relationships.

Each check returns the offending rows; no rows means a pass.  The report runs one
``groupBy(key).count()`` per model and derives both the unique and the not-NULL check
from it, so each model is scanned and shuffled once however many checks run on it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Non-NULL key values on more than one row, with their row counts."""
    return (df.where(F.col(column).isNotNull())
            .groupBy(F.col(column).alias("key_value"))
            .agg(F.count(F.lit(1)).alias("n_records"))
            .where(F.col("n_records") > 1))


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows whose key is NULL, all columns copied."""
    return df.where(F.col(column).isNull())


def check_relationship(child: DataFrame, child_column: str,
                       parent: DataFrame, parent_column: str) -> DataFrame:
    """Distinct non-NULL child values that name no parent value, with child row counts.

    The child side is counted per value before the anti join, so a hot orphan value is
    one partial row per map task; the parent side is reduced to its distinct keys.
    """
    counts = (child.where(F.col(child_column).isNotNull())
              .groupBy(F.col(child_column).alias("key_value"))
              .agg(F.count(F.lit(1)).alias("n_records")))
    keys = parent.select(F.col(parent_column).alias("key_value")).where(
        F.col("key_value").isNotNull()).distinct()
    return counts.join(keys, "key_value", "left_anti")


def key_check_counts(model: str, df: DataFrame, column: str) -> DataFrame:
    """Two rows for one model: failures of the unique and of the not-NULL check."""
    per_key = df.groupBy(F.col(column).alias("k")).agg(F.count(F.lit(1)).alias("n"))
    totals = per_key.agg(
        F.count(F.when(F.col("k").isNotNull() & (F.col("n") > 1), 1)).alias("unique"),
        F.coalesce(F.sum(F.when(F.col("k").isNull(), F.col("n"))), F.lit(0)).alias("not_null"))
    return totals.select(
        F.lit(model).alias("model"), F.lit(column).alias("column_name"),
        F.explode(F.array(
            F.struct(F.lit("unique").alias("check"), F.col("unique").cast("bigint").alias("failures")),
            F.struct(F.lit("not_null").alias("check"), F.col("not_null").cast("bigint").alias("failures")),
        )).alias("r")).select("model", "column_name", "r.check", "r.failures")


def check_report(models: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Unique and not-NULL checks on every model: (model, column_name, check, failures, status)."""
    parts = [key_check_counts(name, df, key) for name, (df, key) in models.items()]
    return (reduce(DataFrame.unionByName, parts)
            .withColumn("status", F.when(F.col("failures") == 0, "pass").otherwise("fail")))


def email_key(email):
    """Comparable form of an e-mail address: trimmed, lower-cased, ' at ' read as '@'."""
    return F.regexp_replace(F.lower(F.trim(email)), r"\s+at\s+", "@")


def shared_email_contacts(contacts: DataFrame, id_column: str = "contact_id",
                          email_column: str = "email") -> DataFrame:
    """Contact ids whose normalised e-mail is shared with another contact id.

    One row per (email_key, contact_id) in a group of two or more distinct ids, with the
    group size; groups are counted by aggregate and joined back, never gathered into lists.
    """
    keyed = (contacts.where(F.col(id_column).isNotNull() & F.col(email_column).isNotNull())
             .select(email_key(F.col(email_column)).alias("email_key"),
                     F.col(id_column).alias("contact_id"))
             .where(F.col("email_key") != "").distinct())
    sizes = keyed.groupBy("email_key").agg(F.count(F.lit(1)).alias("n_contacts"))
    return keyed.join(sizes.where(F.col("n_contacts") > 1), "email_key", "inner")
