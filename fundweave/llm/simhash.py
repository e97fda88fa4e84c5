"""Near-duplicate texts by SimHash fingerprints.

A fingerprint is 64 bits, each the majority vote of the text's word shingles.  Texts whose
fingerprints differ in few bits are linked, and linked texts form a group.

Links are found without comparing all pairs.  A fingerprint is cut into 32 segments and
embedded as the number of set bits per segment.  The Manhattan distance of two such points
never exceeds the bit distance of the fingerprints, so close fingerprints are close points.
The points are joined on a grid: the segments form 8 groups, and points at Manhattan
distance 4 or less agree on at least 4 whole groups, so they meet in one of the 70 grid
cells named by 4 groups.  Inside a cell the Manhattan distance rules out most points and
the bit distance decides.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundweave.operators.components import connected_components
from fundweave.session import store_step

HASH_SEED = 42
GROUPS = 8
#: Cells up to this many points are compared pair by pair, larger ones by a shrinking search.
PAIRWISE_CELL = 8


def text_fingerprint(text: bytes | None, shingle_words: int) -> int:
    """The fingerprint of one UTF-8 text as an unsigned integer; zero if it has no word.

    A-Z are lower-cased, words are separated by ASCII white space, repeated shingles count
    each time, and a text shorter than a shingle is one shingle.
    """
    words = text.lower().split() if text else []
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    first_ends = ends[min(shingle_words, len(words)) - 1:]
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(line[s:e], HASH_SEED) for s, e in
                          zip(starts.tolist(), first_ends.tolist())), "<u8", len(first_ends))
    votes = np.zeros(64, np.int64)
    for part in range(0, len(hashes), 65536):
        bits = np.unpackbits(hashes[part:part + 65536].view(np.uint8).reshape(-1, 8),
                             axis=1, bitorder="little")
        votes += bits.sum(axis=0, dtype=np.uint32)
    return int(np.packbits(votes * 2 > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(column, shingle_words: int):
    """The fingerprint of a text column as a signed 64-bit integer column."""
    @F.arrow_udf("long")
    def fingerprint(texts: pa.Array) -> pa.Array:
        found = (text_fingerprint(text.as_buffer().to_pybytes() if text.is_valid else None,
                                  shingle_words) for text in texts.cast(pa.large_binary()))
        return pa.array(np.fromiter(found, np.uint64, len(texts)).view(np.int64))

    return fingerprint(column)


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """(id, fingerprint, component_id) per document; component_id is the smallest id that
    links of at most ``max_bits`` differing bits lead to, the document's own included.

    NULL, empty and blank texts have fingerprint zero and are linked like any other.  Equal
    fingerprints are searched once, so exact copies cost no comparisons.  An empty table
    gives no rows; other columns are left out of the result.
    """
    marked = store_step(docs.select(
        F.col(id_col).alias("id"), fingerprints(F.col(text_col), shingle_words).alias("bits")),
        "fingerprints")
    points = marked.groupBy("bits").agg(F.min("id").alias("node"))
    groups = connected_components(close_fingerprints(points, max_bits))
    points = points.join(groups, "node", "left").select(
        "bits", F.coalesce("component", "node").alias("component_id"))
    return marked.join(points, "bits").select(
        F.col("id").alias(id_col), F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"),
        "component_id")


def close_fingerprints(points: DataFrame, max_bits: int = 4) -> DataFrame:
    """Links (src, dst) that connect all ``points`` (node, bits) at most ``max_bits`` apart.

    Within a cell the links form a forest rather than all pairs, so they grow with the
    number of points even if thousands of fingerprints lie close together.
    """
    if not 0 <= max_bits < GROUPS:
        raise ValueError(f"max_bits must lie between 0 and {GROUPS - 1}")
    cells = points.withColumn("place", F.expr(UNARY_COUNTS)).select(
        "node", "bits", "place",
        F.explode(F.array(*[F.struct(F.lit(i).alias("grid"), F.col("place").bitwiseAND(mask).alias("cell"))
                            for i, mask in enumerate(_group_masks(GROUPS - max_bits))])).alias("at"))
    cells = cells.select("at.grid", "at.cell", "node", "bits")
    dealt = cells.repartition("grid", "cell").sortWithinPartitions("grid", "cell", "bits")

    def link(batches):
        held = None
        for batch in batches:
            table = [batch.column(i).to_numpy(zero_copy_only=False) for i in range(4)]
            if held is not None:
                table = [np.concatenate(x) for x in zip(held, table)]
            grid, cell = table[0], table[1]
            if not len(grid):
                continue
            last = int(np.argmax((grid == grid[-1]) & (cell == cell[-1])))
            held = [x[last:] for x in table]
            yield from _as_batches(_cell_links([x[:last] for x in table], max_bits))
        if held is not None:
            yield from _as_batches(_cell_links(held, max_bits))

    return dealt.mapInArrow(link, "src long, dst long").distinct()


#: The bit counts of the 32 two-bit segments, each in unary (0, 1, 3), so that the number of
#: differing bits of two such values is the Manhattan distance of the counts.
UNARY_COUNTS = ("((bits | shiftrightunsigned(bits, 1)) & 6148914691236517205L)"
                " | shiftleft(bits & shiftrightunsigned(bits, 1) & 6148914691236517205L, 1)")


def unary_counts(bits: np.ndarray) -> np.ndarray:
    """The same embedding in numpy, for 64-bit integers."""
    bits = bits.view(np.uint64)
    low, one = np.uint64(0x5555555555555555), np.uint64(1)
    return ((bits | (bits >> one)) & low) | ((bits & (bits >> one) & low) << one)


def _group_masks(kept: int) -> list[int]:
    """Signed 64-bit masks that keep ``kept`` of the 8 byte-wide groups of segments."""
    masks = [sum(0xFF << (8 * g) for g in groups) for groups in combinations(range(GROUPS), kept)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def _cell_links(table: list[np.ndarray], max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links between the points of whole cells, sorted by cell."""
    grid, cell, node, bits = table
    if len(grid) < 2:
        return node[:0], node[:0]
    place, bits = unary_counts(bits), bits.view(np.uint64)
    starts = np.flatnonzero(np.concatenate(([True], (grid[1:] != grid[:-1]) | (cell[1:] != cell[:-1]))))
    sizes = np.diff(np.append(starts, len(grid)))
    small = np.repeat(sizes <= PAIRWISE_CELL, sizes)
    run = np.repeat(np.arange(len(sizes)), sizes)
    sources, targets = [], []
    for step in range(1, PAIRWISE_CELL):
        near = np.flatnonzero((run[step:] == run[:-step]) & small[step:])
        near = near[np.bitwise_count(place[near] ^ place[near + step]) <= max_bits]
        near = near[np.bitwise_count(bits[near] ^ bits[near + step]) <= max_bits]
        sources.append(node[near])
        targets.append(node[near + step])
    for i in np.flatnonzero(sizes > PAIRWISE_CELL):
        at = slice(starts[i], starts[i] + sizes[i])
        seeds, found = _forest(place[at], bits[at], max_bits)
        sources.append(node[at][seeds])
        targets.append(node[at][found])
    return np.concatenate(sources), np.concatenate(targets)


def _forest(place: np.ndarray, bits: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Connect the points of one cell: each reached point is linked to its group's first.

    A point that has been reached is never compared again, so a dense group of near copies
    is used up after a few comparisons of whole arrays.
    """
    rest, seeds, found = np.arange(len(bits)), [], []
    while len(rest) > 1:
        seed, rest = rest[0], rest[1:]
        queue = [seed]
        while queue and len(rest):
            point = queue.pop()
            near = np.bitwise_count(place[rest] ^ place[point]) <= max_bits
            near &= np.bitwise_count(bits[rest] ^ bits[point]) <= max_bits
            reached = rest[near]
            if len(reached):
                rest = rest[~near]
                queue.extend(reached.tolist())
                seeds.append(np.full(len(reached), seed))
                found.append(reached)
    if not found:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    return np.concatenate(seeds), np.concatenate(found)


def _as_batches(links: tuple[np.ndarray, np.ndarray]):
    if len(links[0]):
        yield pa.record_batch([pa.array(links[0]), pa.array(links[1])], names=["src", "dst"])
