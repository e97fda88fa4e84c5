"""Merkle manifests of datasets, with a witness for every row.

Rows become leaf digests.  The leaves of one tree are appended in order: a node waits in the
open run of its level until eight siblings are there, then the run is closed into its parent,
and the witnesses of all leaves below it are extended by their siblings.  Long trees are cut
into aligned blocks that are appended in parallel; the block roots are then appended like
leaves, and what is added to a block root's witness holds for every leaf of the block.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundweave.session import store_step

RUN = 8
#: Levels that one task appends, so a block has 4096 leaves.
BLOCK_LEVELS = 4
STEPS = "array<struct<left:binary,right:binary>>"


def leaf_digest(*fields: Column) -> Column:
    """SHA-256 (hex) of the fields, each written as its byte count, a colon and its text, or
    ``-`` for NULL, so that no two different rows give the same input."""
    written = [F.coalesce(F.concat(F.octet_length(f.cast("string")).cast("string"), F.lit(":"),
                                   f.cast("string")), F.lit("-")) for f in fields]
    return F.sha2(F.concat(*written), 256)


class AppendTree:
    """A tree of ``levels`` levels that takes leaves in order and keeps their witnesses.

    A witness step holds the digests to the left and to the right of the own node in its run.
    """

    def __init__(self, levels: int):
        self.open = [[] for _ in range(levels)]
        self.witnesses = []
        self.root = None

    def append(self, leaf: bytes) -> None:
        self.witnesses.append([])
        self._add(0, leaf, range(len(self.witnesses) - 1, len(self.witnesses)))

    def finish(self) -> bytes:
        """Close the runs that are still open, from the leaves up, and return the root."""
        for level, run in enumerate(self.open):
            if run:
                self._close(level)
        return self.root

    def _add(self, level: int, node: bytes, below: range) -> None:
        if level == len(self.open):
            self.root = node
            return
        self.open[level].append((node, below))
        if len(self.open[level]) == RUN:
            self._close(level)

    def _close(self, level: int) -> None:
        run, self.open[level] = self.open[level], []
        nodes = [node for node, _ in run]
        for i, (_, below) in enumerate(run):
            step = b"".join(nodes[:i]), b"".join(nodes[i + 1:])
            for leaf in below:
                self.witnesses[leaf].append(step)
        parent = hashlib.sha256(b"".join(nodes).hex().encode()).digest()
        self._add(level + 1, parent, range(run[0][1].start, run[-1][1].stop))


def levels_for(nodes: int) -> int:
    """Levels until one node remains."""
    levels = 0
    while nodes > 1:
        nodes, levels = -(-nodes // RUN), levels + 1
    return levels


def _append_block(table: pa.Table, block_levels: int) -> pa.Table:
    table = table.sort_by("position")
    tree = AppendTree(min(levels_for(table["total"][0].as_py()), block_levels))
    for node in table["node"].to_pylist():
        tree.append(bytes.fromhex(node))
    root = tree.finish().hex()
    ends, lefts, rights = [0], [], []
    for steps in tree.witnesses:
        for left, right in steps:
            lefts.append(left)
            rights.append(right)
        ends.append(len(lefts))
    steps = pa.StructArray.from_arrays([pa.array(lefts, pa.binary()), pa.array(rights, pa.binary())],
                                       ["left", "right"])
    return table.append_column("steps", pa.ListArray.from_arrays(pa.array(ends, pa.int32()), steps)) \
        .append_column("block_root", pa.array([root] * len(table)))


def numbered(rows: DataFrame, *order: str) -> DataFrame:
    """Number the rows of each ``tree`` from 0 in ``order``, and add the tree's ``total``.

    Rows are sorted across the cluster; only the number of rows per sorted part is summed up
    in one place, so a tree that holds most rows is never gathered.
    """
    parts = store_step(rows.repartitionByRange("tree", *order)
                       .withColumn("part", F.spark_partition_id()), "sorted_leaves")
    by_tree = Window.partitionBy("tree")
    earlier = by_tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    counts = parts.groupBy("tree", "part").count().select(
        "tree", "part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"),
        F.sum("count").over(by_tree).alias("total"))
    place = F.row_number().over(Window.partitionBy("tree", "part").orderBy(*order))
    return (parts.withColumn("place", place).join(counts, ["tree", "part"])
            .withColumn("position", F.col("before") + F.col("place") - 1)
            .drop("part", "place", "before"))


def append_all(nodes: DataFrame, block_levels: int = BLOCK_LEVELS) -> DataFrame:
    """Append the nodes (tree, position, total, node) of all trees, each in order.

    Returns the same rows with ``steps``, the node's whole witness, and ``top``, its tree's root.
    """
    columns, size = nodes.columns, RUN ** block_levels
    inputs = nodes.withColumn("block", F.expr(f"position div {size}"))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in inputs.schema.fields)
    appended = store_step(inputs.groupBy("tree", "block").applyInArrow(
        lambda table: _append_block(table, block_levels), f"{schema}, steps {STEPS}, block_root string"), "witnesses")
    roots = appended.where(f"total > {size} AND position % {size} = 0").select(
        "tree", F.col("block").alias("position"), F.expr(f"(total + {size - 1}) div {size}").alias("total"),
        F.col("block_root").alias("node"))
    if roots.isEmpty():
        return appended.select(*columns, "steps", F.col("block_root").alias("top"))
    above = append_all(roots, block_levels).select(
        "tree", F.col("position").alias("block"), F.col("steps").alias("more"), "top")
    return appended.join(above, ["tree", "block"], "left").select(
        *columns, F.concat("steps", F.coalesce("more", F.array().cast(STEPS))).alias("steps"),
        F.coalesce("top", "block_root").alias("top"))


def manifest(leaves: DataFrame, tree_col: str, order_col: str, leaf_col: str = "leaf",
             block_levels: int = BLOCK_LEVELS) -> DataFrame:
    """Add ``subroot``, ``root`` and ``witness`` to rows that already carry a leaf digest.

    The leaves of each ``tree_col`` value are ordered by ``order_col`` and form a tree; the
    roots of these trees, ordered by that value with NULL first, form the tree above them.
    Equal order values are ordered by leaf, so repeated rows give the same roots in any order.
    An empty table gives no rows.  ``folded`` turns a leaf and its witness back into the root.
    """
    # NULL must be a key of its own that sorts before every text, the empty one included.
    tree = F.coalesce(F.concat(F.lit("="), F.col(tree_col).cast("string")), F.lit(""))
    rows = leaves.select(F.struct("*").alias("row"), tree.alias("tree"), F.col(order_col).alias("by"),
                         F.col(leaf_col).alias("node"), F.monotonically_increasing_id().alias("copy"))
    below = append_all(numbered(rows, "by", "node", "copy"), block_levels)
    subroots = below.where("position = 0").select(F.lit("").alias("tree"), F.col("tree").alias("by"),
                                                  F.col("top").alias("node"))
    above = append_all(numbered(subroots, "by"), block_levels).select(
        F.col("by").alias("tree"), F.col("steps").alias("more"), F.col("top").alias("root"))
    return below.join(above, "tree").select(
        "row.*", F.col("top").alias("subroot"), "root", F.concat("steps", "more").alias("witness"))


def _text(digests: Column) -> Column:
    return F.lower(F.hex(digests))


def folded(leaf: Column | str, witness: Column | str) -> Column:
    """The root that a leaf and its witness lead to."""
    leaf = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(witness, leaf, lambda node, step: F.sha2(
        F.concat(_text(step["left"]), node, _text(step["right"])), 256))


def witness_digest(witness: Column | str) -> Column:
    """SHA-256 of all digests of a witness, from the leaf's run up and from left to right."""
    return F.sha2(F.array_join(F.transform(witness, lambda step: F.concat(
        _text(step["left"]), _text(step["right"]))), ""), 256)


def lower_ascii(text: Column | str) -> Column:
    """The text with A-Z in lower case and everything else as it is."""
    capitals = "".join(map(chr, range(65, 91)))
    return F.translate(text, capitals, capitals.lower())
