"""Differences between two copies of a table, looked for only where their checksums differ."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def store_copy(rows: DataFrame, key: str, path: str) -> DataFrame:
    """Store a copy in buckets by its key, and return it with each row's ``part``, its bucket.

    There are as many buckets as the session has shuffle partitions.  So rows that were just
    grouped by the key are stored where they are, and two copies are joined by it without moving
    any row.  Rows without a key are left out.
    """
    spark = rows.sparkSession
    parts, name = int(spark.conf.get("spark.sql.shuffle.partitions")), f"copy_{uuid.uuid4().hex}"
    (rows.where(F.col(key).isNotNull()).repartition(key).write.bucketBy(parts, key)
     .option("path", path).saveAsTable(name, format="parquet"))
    return spark.table(name).withColumn("part", F.pmod(F.hash(key), F.lit(parts)))


def part_checksums(copy: DataFrame) -> DataFrame:
    """(part, checksum): how many rows a part has, and two sums over their hashes.

    Each value is hashed with its place, so that NULLs and moved values make a difference.
    """
    values = [F.struct(F.lit(i), F.col(f"`{name}`").isNull(), F.col(f"`{name}`"))
              for i, name in enumerate(copy.columns) if name != "part"]
    row = F.xxhash64(*values)
    return copy.groupBy("part").agg(F.struct(
        F.count("*").alias("rows"), F.sum(row.cast("decimal(20,0)")).alias("sum"),
        F.bit_xor(row).alias("xor")).alias("checksum"))


def record_changes(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """(key, change, changed_columns, new) of every record that differs between two stored copies.

    ``change`` is 'added', 'removed' or 'changed'; ``changed_columns`` lists what differs, NULL
    equalling only NULL; ``new`` holds the new record, NULL if it was removed.  Keys are unique in
    each copy.  Rows are only compared in parts whose checksums differ.
    """
    sums = part_checksums(old).join(part_checksums(new).withColumnRenamed("checksum", "other"), "part", "full")
    parts = [row.part for row in sums.where(~F.col("checksum").eqNullSafe(F.col("other"))).select("part").collect()]
    before, after = (copy.where(F.col("part").isin(parts)).select(F.col(key).alias("key"), F.struct(
        *[f"`{name}`" for name in copy.columns if name != "part"]).alias(side))
        for copy, side in ((old, "old"), (new, "new")))
    differs = [F.when(~F.col(f"old.`{name}`").eqNullSafe(F.col(f"new.`{name}`")), F.lit(name))
               for name in new.columns if name != "part"]
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    return (before.join(after, "key", "full").where(~F.col("old").eqNullSafe(F.col("new")))
            .select(F.col("key").alias(key), change.alias("change"),
                    F.when(change == "changed", F.concat_ws(",", *differs)).alias("changed_columns"), "new"))
