"""Latest-version merges: collapse change rows to one current row per key.

``latest_by_key`` is an aggregate (``max_by`` over a struct of the row), not a window, so
Spark combines versions map-side before the shuffle: a key with many versions or exact
repeats sends one partial row per map task.  Because "greatest version wins" is
associative, commutative and idempotent, merging a batch into an existing state with the
same function gives the same table whatever the order or repetition of the batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_by_key(rows: DataFrame, keys: list[str], version: str, keep: str = "last") -> DataFrame:
    """One row per non-NULL key: the row with the greatest (``keep='last'``) or least
    (``keep='first'``) ``version``.  Rows tied on key and version must be equal.
    Columns keep their names, types and order.
    """
    columns = rows.columns
    payload = F.struct(*[F.col(c) for c in columns])
    pick = F.max_by if keep == "last" else F.min_by
    present = reduce_and([F.col(k).isNotNull() for k in keys])
    return (rows.where(present)
            .groupBy(*keys)
            .agg(pick(payload, F.col(version)).alias("r"))
            # The keys stay those grouped by, so that Spark knows how the rows are distributed.
            .select(*[(F.col(c) if c in keys else F.col("r")[c]).alias(c) for c in columns]))


def null_key_rows(rows: DataFrame, keys: list[str]) -> DataFrame:
    """The rows set aside because a key column is NULL."""
    return rows.where(~reduce_and([F.col(k).isNotNull() for k in keys]))


def reduce_and(conditions):
    out = conditions[0]
    for c in conditions[1:]:
        out = out & c
    return out
