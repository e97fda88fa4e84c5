"""Differences between two stored copies of a table."""

from pyspark.sql import functions as F

from fundweave.operators.differences import part_checksums, record_changes, store_copy


def test_changes_between_copies(spark, scratch):
    """Made-up records: text that differs in case or only by NULL, and a value that moved."""
    schema = "Id string, a string, b string, `c d` int"
    same = [(f"s{i}", "x", None, i) for i in range(2000)]
    old = [("1", "x", None, 1), ("2", "x", "y", 2), ("3", "x", None, 3), ("4", "a", None, 4), ("gone", "x", "y", 5)]
    new = [("1", "x", None, 1), ("2", "X", "y", None), ("3", "x", "", 3), ("4", None, "a", 4), ("here", "x", "y", 5)]
    copies = [store_copy(spark.createDataFrame(rows + same + [(None, "no id", None, 0)], schema), "Id", f"{scratch}/{i}")
              for i, rows in enumerate((old, new))]
    changes = {r.Id: (r.change, r.changed_columns, r.new and tuple(r.new)) for r in record_changes(*copies, "Id").collect()}
    assert changes == {"2": ("changed", "a,c d", new[1]), "3": ("changed", "b", new[2]), "4": ("changed", "a,b", new[3]),
                       "gone": ("removed", None, None), "here": ("added", None, new[4])}
    sums = [{r.part: r.checksum for r in part_checksums(copy).collect()} for copy in copies]
    assert 1 <= sum(sums[0][part] != sums[1][part] for part in sums[0]) <= 5
    empty = store_copy(spark.createDataFrame([], schema), "Id", f"{scratch}/empty")
    assert record_changes(empty, copies[0], "Id").count() == 2005
    assert record_changes(copies[0], copies[0], "Id").count() == 0


def test_stored_copies_are_joined_where_they_lie(spark, scratch):
    ids = spark.range(3000).select(F.col("id").cast("string").alias("Id"), F.lit("x").alias("a"))
    copies = [store_copy(rows, "Id", f"{scratch}/{i}")
              for i, rows in enumerate((ids, ids.withColumn("a", F.when(F.col("Id") != "7", F.col("a")))))]
    changes = record_changes(*copies, "Id")
    assert "Exchange" not in changes._jdf.queryExecution().executedPlan().toString()
    assert [tuple(r)[:3] for r in changes.collect()] == [("7", "changed", "a")]
