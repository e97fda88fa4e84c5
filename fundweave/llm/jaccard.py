"""Groups of texts whose word shingles overlap by a given Jaccard similarity, found exactly.

The Jaccard distance (1 - similarity) is a metric, so texts can be joined around pivots:

* Texts that share nothing lie at distance 1 from every pivot, and no pivot tells them apart.
  So a text first looks for pivots among its rarest shingles.  Two texts that link must share
  one of them, and of all texts with such a shingle the first is the pivot of a region.
* Most texts of a region only share a passage.  A bitmap with one bit for each shingle gives a
  lower bound of how many shingles two sets differ in; texts that this bound separates from all
  others leave the region before any whole set is moved.
* A region too large for one task is divided among several of its texts as new pivots.  Each
  text belongs to its nearest pivot (its Voronoi cell).  If x and y link and y belongs to
  pivot q, the triangle inequality puts q at most two link distances farther from x than
  x's own pivot, so x visits every cell within that window.
* Cells that are still too large are divided again; the others are compared exactly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundweave.llm.words import text_bytes
from fundweave.operators.components import connected_components
from fundweave.session import store_step

#: Shingles are counted in this many buckets, to tell frequent ones from rare ones.
COUNT_BITS = 18
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
MOST_PIVOTS = 64
#: Larger regions are divided without being thinned out first.
THINNED_TEXTS = 8192


def shingle_set(text: bytes, words_each: int) -> np.ndarray:
    """The sorted distinct 64-bit hashes of a text's word shingles.

    A-Z are lower-cased and ASCII white space separates words; a text with fewer words than a
    shingle is one shingle, a text without words has none.
    """
    words = text.lower().split()
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    if not len(hashes):
        return hashes
    size = min(words_each, len(hashes))
    rolling = hashes[:len(hashes) - size + 1]
    for i in range(1, size):
        rolling = rolling * MULTIPLIER + hashes[i:len(hashes) - size + 1 + i]
    mixed = (rolling ^ (rolling >> np.uint64(32))) * MULTIPLIER
    return np.unique(mixed ^ (mixed >> np.uint64(29)))


def _bucket(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(64 - COUNT_BITS)).astype(np.int64)


def shingle_counts(docs: DataFrame, text_col: str, words_each: int) -> np.ndarray:
    """How many texts hold a shingle of each bucket: a table of fixed size, over all texts."""
    def count(batches):
        counts = np.zeros(1 << COUNT_BITS, np.int64)
        for batch in batches:
            for text in text_bytes(batch.column(0)):
                np.add.at(counts, _bucket(shingle_set(text, words_each)), 1)
        used = np.flatnonzero(counts)
        yield pa.record_batch([pa.array(used), pa.array(counts[used])], names=["bucket", "texts"])

    found = (docs.select(F.col(text_col).cast("string")).mapInArrow(count, "bucket long, texts long")
             .groupBy("bucket").agg(F.sum("texts").alias("texts")).toPandas())
    counts = np.zeros(1 << COUNT_BITS, np.int64)
    counts[found["bucket"]] = found["texts"]
    return counts


def parity_bitmap(shingles: np.ndarray) -> np.ndarray:
    """Whether an odd number of shingles falls on each bit, with at least one bit for each shingle.

    Two sets differ in at least as many shingles as their bitmaps differ in bits.
    """
    bits = 64 << max(0, (len(shingles) - 1) // 64).bit_length()
    odd = np.bincount((shingles & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8), bitorder="little").view(np.int64)


def _lists(parts: list[np.ndarray]) -> pa.ListArray:
    ends = np.cumsum([0, *map(len, parts)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([*parts, np.zeros(0, np.int64)])))


def describe_sets(text: Column, counts: np.ndarray, words_each: int, percent: int) -> Column:
    """A struct of a text's set: its size, a digest that equal sets share, its bitmap, and its
    rarest shingles, enough of them that any set which links shares one."""
    @F.arrow_udf("struct<size:long,node:long,bitmap:array<long>,rare:array<long>>")
    def describe(texts: pa.Array) -> pa.Array:
        sizes, nodes, bitmaps, rare = [], [], [], []
        for text in text_bytes(texts):
            shingles = shingle_set(text, words_each)
            size = len(shingles)
            sizes.append(size)
            nodes.append(xxhash.xxh64_intdigest(shingles.tobytes()) - (1 << 63) if size else None)
            bitmaps.append(parity_bitmap(shingles))
            order = np.lexsort((shingles, counts[_bucket(shingles)]))
            rare.append(shingles[order[:size - -(-percent * size // 100) + 1]].view(np.int64))
        return pa.StructArray.from_arrays(
            [pa.array(sizes, pa.int64()), pa.array(nodes, pa.int64()), _lists(bitmaps), _lists(rare)],
            ["size", "node", "bitmap", "rare"])

    return describe(text)


def similar_text_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        words_each: int = 4, percent: int = 85, cell_shingles: int = 600_000) -> DataFrame:
    """(id, n_shingles, component_id) per document; component_id is the smallest id that links
    lead to, the document's own included.

    Two documents link if the shingles they share are at least ``percent`` of those that either
    has.  NULL texts and texts without words have no shingles and link with nothing.  Equal
    sets are compared once.  A cell is compared in one task if its texts have at most
    ``cell_shingles`` shingles together, and divided otherwise.  An empty table gives no rows.
    """
    if not 50 < percent <= 100:
        raise ValueError("percent must be over 50 and at most 100")
    text = F.col(text_col).cast("string")
    counts = shingle_counts(docs, text_col, words_each)
    marked = store_step(
        docs.select(F.col(id_col).alias("id"), F.xxhash64(text).alias("text_key"),
                    describe_sets(text, counts, words_each, percent).alias("set"))
        .select("id", "text_key", "set.*"), "shingle_sets")
    regions = store_step(_thinned(_regions(marked.where("size > 0")), marked, percent), "regions")
    wanted = (marked.select("node", "text_key").join(regions.select("node").distinct(), "node", "left_semi")
              .groupBy("node").agg(F.min("text_key").alias("text_key")))
    sets = store_step(_sets_of(docs.select(text.alias("text")), wanted, words_each), "region_sets")
    links = compare_regions(regions, sets, percent, cell_shingles)
    groups = connected_components(links)
    nodes = (marked.where("size > 0").groupBy("node").agg(F.min("id").alias("least")).join(groups, "node", "left")
             .withColumn("component", F.coalesce("component", "node")))
    least = nodes.groupBy("component").agg(F.min("least").alias("component_id"))
    return marked.join(nodes.join(least, "component").select("node", "component_id"), "node", "left").select(
        F.col("id").alias(id_col), F.col("size").alias("n_shingles"),
        F.coalesce("component_id", "id").alias("component_id"))


def _regions(marked: DataFrame) -> DataFrame:
    """(region, node): the sets around each pivot.  A shingle held by one set alone has none."""
    rare = marked.select("node", F.explode("rare").alias("shingle"))
    pivots = (rare.groupBy("shingle").agg(F.min("node").alias("region"), F.max("node").alias("last"))
              .where("region != last").drop("last"))
    return rare.join(pivots, "shingle").select("region", "node").distinct()


def _thinned(regions: DataFrame, marked: DataFrame, percent: int) -> DataFrame:
    """The regions without the sets that certainly link with none of their region."""
    regions = store_step(regions, "wide_regions")
    bitmaps = (marked.join(regions.select("node").distinct(), "node", "left_semi")
               .groupBy("node").agg(F.first("size").alias("size"), F.first("bitmap").alias("bitmap")))
    large = regions.groupBy("region").count().where(F.col("count") > THINNED_TEXTS).select("region")

    def thin(table: pa.Table) -> pa.Table:
        return table.select(["region", "node"]).filter(pa.array(may_link(
            table["size"].to_numpy(), table["bitmap"].to_pylist(), percent)))

    small = regions.join(large, "region", "left_anti").join(bitmaps, "node")
    return (small.groupBy("region").applyInArrow(thin, "region long, node long")
            .unionByName(regions.join(large, "region", "left_semi")))


def may_link(sizes: np.ndarray, bitmaps: list, percent: int) -> np.ndarray:
    """Which sets the bitmaps don't separate from all the others."""
    found = np.zeros(len(sizes), bool)
    words = np.fromiter(map(len, bitmaps), np.int64, len(sizes))
    for width in np.unique(words):
        # Linked sets differ in size by less than a half, so the wider bitmap is at most twice as
        # wide; folded, it keeps its bound.
        own, wide = np.flatnonzero(words == width), np.flatnonzero(words == 2 * width)
        rows = np.concatenate([own, wide])
        bits = np.array([bitmaps[i] for i in own], np.int64)
        if len(wide):
            folded = np.array([bitmaps[i] for i in wide], np.int64)
            bits = np.concatenate([bits, folded[:, :width] ^ folded[:, width:]])
        bits = bits.view(np.uint64)
        for i in range(len(own)):
            apart = np.bitwise_count(bits[i + 1:] ^ bits[i]).sum(axis=1, dtype=np.int64)
            both = sizes[rows[i + 1:]] + sizes[rows[i]]
            near = rows[i + 1:][apart * (100 + percent) <= both * (100 - percent)]
            if len(near):
                found[near], found[rows[i]] = True, True
    return found


def _sets_of(texts: DataFrame, wanted: DataFrame, words_each: int) -> DataFrame:
    """(node, size, shingles) of the wanted sets, taken anew from one text of each."""
    @F.arrow_udf("array<long>")
    def shingles(column: pa.Array) -> pa.Array:
        return pa.array([shingle_set(text, words_each).view(np.int64) for text in text_bytes(column)],
                        pa.list_(pa.int64()))

    found = texts.withColumn("text_key", F.xxhash64("text")).join(wanted, "text_key")
    once = found.groupBy("node").agg(F.first("text").alias("text"))
    return once.select("node", shingles("text").alias("shingles")).withColumn("size", F.size("shingles"))


def compare_regions(regions: DataFrame, sets: DataFrame, percent: int, cell_shingles: int) -> DataFrame:
    """Links (src, dst) that connect all sets of a region that link, as far as they go."""
    cells = regions.withColumn("core", F.lit(True))
    links = []
    while True:
        weights = cells.join(sets.select("node", "size"), "node").groupBy("region").agg(
            F.sum(F.when(F.col("core"), F.col("size")).otherwise(0)).alias("own"),
            F.sum(F.when(F.col("core"), 0).otherwise(F.col("size"))).alias("visiting"),
            F.count_if("core").alias("texts"))
        weights = store_step(weights, "cell_weights")
        large = weights.where((F.col("own") > cell_shingles) & (F.col("texts") > 1))
        links.append(_compare_cells(cells.join(weights.join(large, "region", "left_anti"), "region"),
                                    sets, percent, cell_shingles))
        if large.isEmpty():
            break
        cells = store_step(_divide(cells.join(large, "region"), sets, percent, cell_shingles), "cells")
    found = links[0]
    for more in links[1:]:
        found = found.unionByName(more)
    return found


def _divide(cells: DataFrame, sets: DataFrame, percent: int, cell_shingles: int) -> DataFrame:
    """Deal the sets of large cells to the Voronoi cells of new pivots, with their visitors."""
    wanted = F.least(F.lit(MOST_PIVOTS), F.ceil(2 * F.col("own") / cell_shingles) + 1)
    slot = F.pmod(F.xxhash64("region", "node"), wanted)
    pivots = (cells.where("core").groupBy("region", slot.alias("slot")).agg(F.min("node").alias("pivot"))
              .join(sets.select(F.col("node").alias("pivot"), F.col("shingles").alias("of_pivot")), "pivot"))
    shared = F.size(F.array_intersect("shingles", "of_pivot"))
    distance = 1 - shared / (F.size("shingles") + F.size("of_pivot") - shared)
    near = (cells.join(sets, "node").join(pivots, "region")
            .select("region", "node", "core", F.struct(distance.alias("distance"), "pivot").alias("at"))
            .groupBy("region", "node", "core").agg(F.collect_list("at").alias("at")))
    # Room for the rounding of the divisions.
    window = 2 * (1 - percent / 100) + 1e-9
    visits = (near.withColumn("home", F.array_min("at")).select("*", F.explode("at").alias("cell"))
              .where(F.col("cell.distance") <= F.col("home.distance") + window))
    at_home = F.col("core") & (F.col("cell.pivot") == F.col("home.pivot"))
    # Two texts of the old cell visit each other, so one of the two visits is enough.
    return visits.where(~F.col("core") | (F.col("cell.pivot") <= F.col("home.pivot"))).select(
        F.xxhash64("region", "cell.pivot").alias("region"), "node", at_home.alias("core"))


def _compare_cells(cells: DataFrame, sets: DataFrame, percent: int, cell_shingles: int) -> DataFrame:
    """Compare the texts of each cell with each other and with its visitors.

    Visitors are dealt to several tasks if they are many; each task gets the cell's own texts.
    """
    parts = F.greatest(F.lit(1), F.ceil(F.col("visiting") / cell_shingles))
    part = F.when(F.col("core"), F.sequence(F.lit(0).cast("long"), parts - 1)).otherwise(
        F.array(F.pmod(F.xxhash64("node"), parts)))
    rows = cells.select("region", "node", "core", F.explode(part).alias("part")).join(sets.drop("size"), "node")

    def compare(table: pa.Table) -> pa.Table:
        source, target = linked_sets(table["node"].to_numpy(), table["core"].to_numpy(),
                                     table["shingles"].combine_chunks(), percent)
        return pa.table({"src": source, "dst": target})

    return rows.groupBy("region", "part").applyInArrow(compare, "src long, dst long")


def linked_sets(nodes: np.ndarray, core: np.ndarray, shingles, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect every two linked sets of which one at least is ``core``.

    A set that was reached is not linked again, so the links of a dense group form a tree.
    """
    if isinstance(shingles, pa.ChunkedArray):
        shingles = pa.concat_arrays(shingles.chunks)
    sizes = np.diff(shingles.offsets.to_numpy())
    words, flat = np.unique(shingles.flatten().to_numpy(), return_inverse=True)
    starts = np.concatenate(([0], np.cumsum(sizes)[:-1]))
    inside = np.zeros(len(words), np.int64)
    sources, targets = [nodes[:0]], [nodes[:0]]
    waiting = core.astype(bool).copy()
    for first in np.flatnonzero(core):
        if not waiting[first]:
            continue
        waiting[first] = False
        queue, visitors = [first], ~core.astype(bool)
        while queue:
            own = queue.pop()
            mine = flat[starts[own]:starts[own] + sizes[own]]
            inside[mine] = 1
            shared = np.add.reduceat(inside[flat], starts)
            inside[mine] = 0
            near = np.flatnonzero((100 * shared >= percent * (sizes + sizes[own] - shared)) & (waiting | visitors))
            sources.append(np.full(len(near), nodes[own]))
            targets.append(nodes[near])
            queue.extend(near[waiting[near]].tolist())
            waiting[near], visitors[near] = False, False
    return np.concatenate(sources), np.concatenate(targets)
