"""Nested JSON documents: one parent record with its child rows inside, one per line.

Gathering every child of a parent into one array value would pull the largest parent
(the standing appeal holds a large share of all members) into a single row.  Instead each
document is emitted as ordered text fragments -- the parent's fields up to the opening of
the child array, one fragment per child, and the closing brackets -- which are hash-
partitioned by document, sorted within the partition and written as text.  The text
writer needs a row separator, so rows are separated by a space (JSON whitespace) and each
document starts with a line break: every document is one line (with a trailing space) and
a file starts with an empty line, which JSON-lines readers skip.  A task streams even the
largest document to its file, spilling the sort to disk, and never holds it in memory.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# JSON rendering: NULL fields kept as null, dates as YYYY-MM-DD, timestamps as ISO-8601
# with microseconds and offset.
JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "dateFormat": "yyyy-MM-dd",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def to_json(struct: Column) -> Column:
    return F.to_json(struct, JSON_OPTIONS)


def nested_fragments(parents: DataFrame, children: DataFrame, key: str, child_order: str,
                     array_name: str) -> DataFrame:
    """Fragments (doc, copy, part, ord, tie, text) of one document per parent row.

    Each parent row (repeats included) gets its own document holding every child with an
    equal ``key``, ordered by ``child_order``.  Equal parent rows are counted and emitted as
    numbered copies, and equal child rows as one fragment repeated, so no row identifiers
    are needed and every input is read as it is.
    """
    child_fields = children.columns
    empty = F.array().cast(f"array<struct<{','.join(f'`{c}`:string' for c in child_fields)}>>")
    head = F.regexp_replace(
        to_json(F.struct(*[F.col(f"`{c}`") for c in parents.columns], empty.alias(array_name))),
        r"\]\}$", "")
    docs = (parents.select(F.col(key).alias("_k"), head.alias("head"))
            .groupBy("_k", "head").agg(F.count(F.lit(1)).alias("copies"))
            .select("_k", "head", F.sha2("head", 256).alias("doc"),
                    F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy")))
    opening = docs.select("doc", "copy", F.lit(0).alias("part"),
                          F.lit(None).cast("string").alias("ord"),
                          F.lit(None).cast("string").alias("tie"),
                          F.concat(F.lit("\n"), F.col("head")).alias("text"))
    closing = docs.select("doc", "copy", F.lit(2).alias("part"),
                          F.lit(None).cast("string").alias("ord"),
                          F.lit(None).cast("string").alias("tie"), F.lit("]}").alias("text"))

    child_json = to_json(F.struct(*[F.col(f"`{c}`") for c in child_fields]))
    distinct = (children.select(F.col(key).alias("_k"), F.col(child_order).cast("string").alias("ord"),
                                child_json.alias("tie"))
                .groupBy("_k", "ord", "tie").agg(F.count(F.lit(1)).alias("n")))
    first = distinct.groupBy("_k").agg(F.min(F.struct("ord", "tie")).alias("first"))
    repeated = F.repeat(F.concat(F.lit(","), F.col("tie")), F.col("n").cast("int"))
    is_first = F.struct("ord", "tie") == F.col("first")
    member_text = F.when(is_first, F.concat(F.col("tie"), F.repeat(
        F.concat(F.lit(","), F.col("tie")), (F.col("n") - 1).cast("int")))).otherwise(repeated)
    members = (distinct.join(first, "_k", "inner")
               .select("_k", "ord", "tie", member_text.alias("text"))
               .join(docs.select("_k", "doc", "copy"), "_k", "inner")
               .select("doc", "copy", F.lit(1).alias("part"), "ord", "tie", "text"))
    return opening.unionByName(members).unionByName(closing)


def write_documents(fragments: DataFrame, path: str) -> None:
    """Write fragments so that each document is one line of one text file."""
    (fragments.repartition("doc", "copy")
     .sortWithinPartitions("doc", "copy", "part", F.asc_nulls_first("ord"),
                           F.asc_nulls_first("tie"))
     .select("text")
     .write.mode("errorifexists").option("lineSep", " ").text(path))
