"""Shards of near-equal size that keep equal texts together.

Groups of equal texts are dealt largest first, each to the least loaded shard.  The
driver never sees the groups themselves: it deals a histogram of group sizes through a
heap, and every group finds its shard from its rank within its size class.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundweave.session import store_step

#: Group sizes keep this many significant bits, so there are at most ``2**12 * 52`` classes.
SIZE_BITS = 12


def size_class(size: int) -> int:
    """The size with all but its leading bits cleared; sizes below 4096 stay exact."""
    shift = max(0, size.bit_length() - SIZE_BITS)
    return size >> shift << shift


def deal_classes(classes: list[tuple[int, int, int]], shards: int) -> list[tuple[int, list[int]]]:
    """Longest processing time first over classes of (class, groups, total size).

    Returns per class the running ends of the shards' shares: the group of rank r in its
    class belongs to the first shard whose end exceeds r.  Equal-sized groups are dealt in
    bulk up to a common level, and the rest one by one to the least loaded shard.
    """
    loads, dealt = [0.0] * shards, []
    for name, count, total in sorted(classes, reverse=True):
        size = total / count
        low, high = min(loads), max(loads) + size * (count + 1)
        for _ in range(100):
            level = (low + high) / 2
            if sum(max(0, int((level - load) // size)) for load in loads) <= count:
                low = level
            else:
                high = level
        shares = [max(0, int((low - load) // size)) for load in loads]
        if sum(shares) > count:
            shares = [0] * shards
        heap = [(load + share * size, shard) for shard, (load, share) in enumerate(zip(loads, shares))]
        heapq.heapify(heap)
        for _ in range(count - sum(shares)):
            load, shard = heap[0]
            shares[shard] += 1
            heapq.heapreplace(heap, (load + size, shard))
        loads = [load + share * size for load, share in zip(loads, shares)]
        dealt.append((name, [sum(shares[:i + 1]) for i in range(shards)]))
    return dealt


def numbered(df: DataFrame, group: str, order: str, name: str, parts: int) -> DataFrame:
    """Number the rows of each ``group`` from 0 without gaps, as column ``name``.

    Rows are numbered within ``parts`` hashed parts of a group and shifted by the rows of
    the parts before, so a group of any size is spread over many tasks.
    """
    parted = df.withColumn("_part", F.pmod(F.xxhash64(order), F.lit(parts)))
    counts = parted.groupBy(group, "_part").agg(F.count("*").alias("_rows"))
    before = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    shifts = counts.select(group, "_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_before"))
    within = Window.partitionBy(group, "_part").orderBy(order)
    return (parted.withColumn("_row", F.row_number().over(within)).join(shifts, [group, "_part"])
            .withColumn(name, F.col("_before") + F.col("_row") - 1)
            .drop("_part", "_before", "_row"))


def balanced_shards(docs: DataFrame, shards: int = 8, id_col: str = "doc_id", text_col: str = "text",
                    parts: int = 256) -> DataFrame:
    """(id, size, text_crc32, shard, slot) per document; shards differ little in total size.

    A document's size is the UTF-8 bytes of its text plus 1.  Documents with equal texts
    share a shard; NULL counts as the empty text.  ``slot`` numbers a shard's documents
    from 0 without gaps, in no particular order.  An empty table gives no rows.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col(text_col), F.lit(""))
    sized = store_step(docs.select(
        F.col(id_col).alias("id"), (F.octet_length(text) + F.lit(1).cast("long")).alias("size"),
        F.crc32(text).alias("text_crc32"), F.unhex(F.sha2(text, 256)).alias("same")), "sizes")
    groups = sized.groupBy("same").agg(F.sum("size").alias("total"))
    bits = F.length(F.bin("total"))
    spare = F.greatest(F.lit(0), bits - SIZE_BITS)
    groups = groups.withColumn("class", F.call_function(
        "shiftleft", F.call_function("shiftright", F.col("total"), spare), spare))
    histogram = groups.groupBy("class").agg(F.count("*"), F.sum("total")).collect()
    ends = spark.createDataFrame(deal_classes([tuple(row) for row in histogram], shards),
                                 "class long, ends array<long>")
    placed = numbered(groups, "class", "same", "rank", parts).join(F.broadcast(ends), "class").select(
        "same", F.expr("size(filter(ends, e -> e <= rank))").alias("shard"))
    return numbered(sized.join(placed, "same").drop("same"), "shard", "id", "slot", parts).select(
        F.col("id").alias(id_col), "size", "text_crc32", "shard", "slot")
