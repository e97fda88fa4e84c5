"""Nearest neighbours of vectors by cosine, along several Hilbert curves.

Vectors are projected to a few dimensions and ordered along a Hilbert curve, which keeps
close points close in the order.  One curve separates some neighbours, so several shifted
curves over different projections are used.  Each order is cut into key ranges of bounded
size; a query is compared with all vectors of the ranges around its own key, and the best
of all curves are merged.  How far it must look is measured on a sample: the more structure
the vectors have, the less.

Ranges hold rounded vectors.  They choose the candidates, whose whole vectors are then
fetched to rank them exactly.  One byte per component is enough to tell most vectors apart;
where they lie closer together, as in dense clusters or far from the origin, more are used.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundweave.session import store_step

KEY_BITS = 4
#: Queries on the sample that measure the window.
TRIED = 512
#: Whole numbers that components are rounded to, with the steps from 0 to 1.  Products of such
#: vectors are exact in double precision.
ROUNDINGS = ((np.int8, 127), (np.int16, 32_767), (np.int32, 1 << 22))


@dataclass(frozen=True)
class CurveIndex:
    """Projections, shifts and key ranges of the curves."""

    projections: np.ndarray     # curves x vector size x projected size
    levels: np.ndarray          # curves x projected size x grid steps, in rising order
    bounds: list[np.ndarray]    # upper keys of the ranges of each curve

    def keys(self, units: np.ndarray, curve: int) -> np.ndarray:
        """Positions along one curve; different vectors in one grid cell are spread by a hash."""
        points = units @ self.projections[curve]
        steps = np.stack([np.searchsorted(levels, column) for levels, column in
                          zip(self.levels[curve], points.T)], axis=1)
        weights = np.arange(1, units.shape[1] + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        spread = (units.view(np.uint64) * (weights | np.uint64(1))).sum(axis=1, dtype=np.uint64)
        return (hilbert_position(steps, KEY_BITS) << np.uint64(20)) | (spread >> np.uint64(44))


def hilbert_position(points: np.ndarray, bits: int) -> np.ndarray:
    """Positions of integer points along a Hilbert curve (Skilling's transpose method)."""
    x = points.astype(np.uint64).T.copy()
    one = np.uint64(1)
    for bit in range(bits - 1, 0, -1):
        mask, low = np.uint64(1 << bit), np.uint64((1 << bit) - 1)
        for row in x:
            flip = (row & mask) != 0
            swap = np.where(flip, np.uint64(0), (x[0] ^ row) & low)
            x[0] ^= np.where(flip, low, swap)
            row ^= swap
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    turn = np.zeros_like(x[0])
    for bit in range(bits - 1, 0, -1):
        turn ^= np.where((x[-1] >> np.uint64(bit)) & one, np.uint64((1 << bit) - 1), np.uint64(0))
    x ^= turn
    position = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for row in x:
            position = (position << one) | ((row >> np.uint64(bit)) & one)
    return position


def fit_curves(sample: np.ndarray, curves: int, dimensions: int) -> CurveIndex:
    """Random projections, and grid steps that split the sample evenly."""
    rng = np.random.default_rng(7)
    projections = rng.normal(size=(curves, sample.shape[1], dimensions))
    steps = np.arange(1, 1 << KEY_BITS)
    levels = []
    for projection in projections:
        # The curve's grid is shifted by up to half a step in each dimension.
        shares = (steps[None, :] - rng.random((dimensions, 1)) * 0.5) / (1 << KEY_BITS)
        points = sample @ projection
        levels.append([np.quantile(column, share) for column, share in zip(points.T, shares)])
    return CurveIndex(projections, np.array(levels), [])


def tried_rows(query: np.ndarray) -> np.ndarray:
    """The sample's rows to measure on: its queries, which may differ from the other rows, or any
    rows if there are too few queries."""
    rows = np.flatnonzero(query)
    rows = rows if len(rows) >= TRIED // 4 else np.arange(len(query))
    return np.random.default_rng(8).permutation(rows)[:TRIED]


def needed_window(places: np.ndarray, sample: np.ndarray, nearest: int, recall: float,
                  tried: np.ndarray | None = None) -> float:
    """The share of all vectors around a query, on each curve, that holds ``recall`` of its
    neighbours on one curve at least.

    ``places`` (curves x vectors) tells how far along each curve the sample's vectors lie, from
    0 to 1.  The neighbours are the true ones within the sample.
    """
    tried = tried_rows(np.ones(len(sample), bool)) if tried is None else tried
    scores = sample[tried] @ sample.T
    scores[np.arange(len(tried)), tried] = -2
    near = np.argsort(-scores, axis=1)[:, :nearest]
    apart = np.abs(places[:, near] - places[:, tried, None]).min(axis=0)
    return min(1.0, 2 * float(np.quantile(apart, recall)))


def closeness(asked: np.ndarray, others: np.ndarray) -> np.ndarray:
    """A number per pair of rounded vectors that grows as their distance shrinks, for each row of
    ``asked``.  Unlike their product it hardly suffers from the rounding of close vectors."""
    return 2 * (asked @ others.T) - np.einsum("nd,nd->n", others, others)


def needed_rounding(sample: np.ndarray, tried: np.ndarray, kept: float = 0.99) -> tuple[type, int]:
    """The coarsest of ``ROUNDINGS`` that leaves the nearest vector among the first three for a
    share ``kept`` of the ``tried`` rows."""
    own = np.arange(len(tried)), tried
    scores = sample[tried] @ sample.T
    scores[own] = -2
    for kind, steps in ROUNDINGS[:-1]:
        whole = np.round(sample * steps)
        rough = closeness(whole[tried], whole)
        rough[own] = -np.inf
        first = np.argpartition(-rough, min(3, len(sample) - 1), axis=1)[:, :3]
        if np.mean(np.take_along_axis(scores, first, axis=1).max(axis=1) >= scores.max(axis=1) - 1e-14) >= kept:
            return kind, steps
    return ROUNDINGS[-1]


def nearest_vectors(vectors: DataFrame, is_query: str, nearest: int = 5, id_col: str = "vec_id",
                    vector_col: str = "embedding", curves: int = 16, dimensions: int = 8,
                    recall: float = 0.96, range_rows: int = 2048, sample_rows: int = 20_000) -> DataFrame:
    """(query_id, rank, id, score) of the ``nearest`` vectors found for each query row.

    ``is_query`` is a SQL condition on the rows; candidates are all rows but the query's own.
    The score is the cosine in double precision, ties go to the smaller id.  Vectors that are
    NULL, empty, zero, or hold a NULL or non-finite component take no part; shorter vectors
    count as padded with zeros.  Every vector is indexed; only the grid, the key ranges, the window
    and the rounding are fitted, on a sample of at most ``sample_rows`` vectors.  The window is the smallest
    that finds ``recall`` of the sample's true neighbours.  Ranges have at most ``range_rows``
    vectors, and fewer where the window is narrower than that.
    """
    spark = vectors.sparkSession
    component = F.col(vector_col).cast("array<double>")
    usable = vectors.select(F.col(id_col).cast("long").alias("id"), component.alias("vector"),
                            F.expr(is_query).alias("query")).where(
        F.size("vector") > 0).where(F.forall(
            "vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))).where(
        F.exists("vector", lambda x: x != 0))
    # Of equal vectors only the smallest ids can be among the nearest, and the vector is
    # searched once, under its smallest id, whatever the number of its copies.
    same = Window.partitionBy("vector").orderBy("id")
    candidates = store_step(usable.withColumn("copy", F.row_number().over(same))
                            .where(F.col("copy") <= nearest + 1).select("id", "vector", "copy", "query"), "vectors")
    firsts = candidates.where("copy = 1").select(F.col("id").alias("first"), "vector")
    queries = store_step(usable.where("query").join(firsts, "vector")
                         .select(F.col("id").alias("query_id"), "first"), "queries")
    total, size = candidates.agg(F.count("*"), F.max(F.size("vector"))).first()
    schema = f"query_id long, rank int, {id_col} long, score double"
    if not total:
        return spark.createDataFrame([], schema)
    sample = candidates.orderBy(F.xxhash64("id"), "id").limit(sample_rows).select(
        "vector", F.coalesce("query", F.lit(False)).alias("query")).toPandas()
    tried = tried_rows(sample["query"].to_numpy(bool))
    sample = unit_vectors(sample["vector"], size)
    index = fit_curves(sample, curves, dimensions)
    keys = np.array([index.keys(sample, curve) for curve in range(curves)])
    places = np.argsort(np.argsort(keys, axis=1), axis=1) / len(sample)
    window = needed_window(places, sample, nearest, recall, tried) if len(sample) > 1 else 1.0
    kind, steps = needed_rounding(sample, tried)
    # Half a window spans two ranges, so that it is hardly widened by their borders.
    ranges = max(1, math.ceil(total / range_rows), math.ceil(min(4 / max(window, 1e-6), total / (4 * nearest))))
    for own in np.sort(keys, axis=1):
        index.bounds.append(own[np.arange(1, ranges) * len(own) // ranges])
    reach = max(window * ranges / 2, 0.5)
    # Rounded vectors hardly change the order, so the nearest are among twice as many candidates
    # of their range, and among a few times as many of all ranges.
    per_range, reranked = 2 * nearest + 6, 10 * nearest + 14

    def place(batches):
        for batch in batches:
            ids, query = batch.column(0).to_numpy(), batch.column(2).to_numpy(zero_copy_only=False)
            if not len(ids):
                continue
            units = unit_vectors(batch.column(1).to_pylist(), size)
            codes = pa.array([code.tobytes() for code in np.round(units * steps).astype(kind)], pa.binary())
            for curve in range(curves):
                keys = index.keys(units, curve)
                own = np.searchsorted(index.bounds[curve], keys, side="right")
                middle = own + _place_in_range(keys, own, index.bounds[curve])
                first = np.where(query, np.clip(np.floor(middle - reach), 0, ranges - 1), own)
                last = np.where(query, np.clip(np.floor(middle + reach), 0, ranges - 1), own)
                first, last = first.astype(np.int64), np.maximum(first, last).astype(np.int64)
                for step in range(int((last - first).max()) + 1):
                    here = np.flatnonzero(first + step <= last)
                    yield pa.record_batch([
                        pa.array(np.full(len(here), curve, np.int32)), pa.array((first + step)[here]),
                        pa.array(ids[here]), pa.array(query[here]),
                        codes.take(pa.array(here))], names=["curve", "range", "id", "query", "code"])

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by("id")
        query, ids = table["query"].to_numpy(), table["id"].to_numpy()
        codes = np.frombuffer(b"".join(table["code"].to_pylist()), kind).reshape(len(ids), size)
        codes = codes.astype(np.float32 if kind is np.int8 else np.float64)
        asked, codes_asked = ids[query], codes[query]
        ids, codes = ids[~query], codes[~query]
        found = [(asked[:0], ids[:0], np.zeros(0, np.int64))]
        for start in range(0, len(asked), 256):
            # These are whole numbers, so equal vectors tie; the smaller id goes first.
            rough = closeness(codes_asked[start:start + 256], codes).astype(np.int64)
            order = rough * len(ids) - np.arange(len(ids))
            best = np.argpartition(-order, min(per_range, len(ids) - 1), axis=1)[:, :per_range] if len(ids) else rough
            found.append((np.repeat(asked[start:start + 256], best.shape[1]), ids[best].ravel(),
                          np.take_along_axis(rough, best, axis=1).ravel()))
        return pa.table(dict(zip(("first", "id", "rough"), map(np.concatenate, zip(*found)))))

    @F.arrow_udf("double")
    def cosine(one: pa.Array, other: pa.Array) -> pa.Array:
        return pa.array(np.einsum("nd,nd->n", unit_vectors(one.to_pylist(), size), unit_vectors(other.to_pylist(), size)))

    searched = firsts.join(queries.select("first").distinct(), "first", "left_semi")
    rows = (candidates.select("id", "vector", F.lit(False).alias("query"))
            .unionByName(searched.select(F.col("first").alias("id"), "vector", F.lit(True).alias("query"))))
    compared = (rows.mapInArrow(place, "curve int, range long, id long, query boolean, code binary")
                .groupBy("curve", "range").applyInArrow(compare, "first long, id long, rough long"))
    by_rough = Window.partitionBy("first").orderBy(F.desc("rough"), "id")
    chosen = (compared.groupBy("first", "id").agg(F.max("rough").alias("rough"))
              .withColumn("place", F.row_number().over(by_rough)).where(F.col("place") <= reranked))
    whole = (chosen.join(candidates.select("id", "vector"), "id")
             .join(firsts.withColumnRenamed("vector", "asked"), "first"))
    by_score = Window.partitionBy("first").orderBy(F.desc("score"), "id")
    best = (whole.select("first", "id", cosine("asked", "vector").alias("score"))
            .withColumn("place", F.row_number().over(by_score)).where(F.col("place") <= nearest + 1))
    merged = queries.join(best, "first").where("id != query_id")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (merged.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= nearest)
            .select("query_id", "rank", F.col("id").alias(id_col), "score"))


def unit_vectors(rows, size: int) -> np.ndarray:
    """Vectors of length 1 as one matrix, padded with zeros to ``size``."""
    matrix = np.zeros((len(rows), size))
    for i, row in enumerate(rows):
        matrix[i, :len(row)] = row
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _place_in_range(keys: np.ndarray, own: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """How far into its range each key lies, from 0 to 1."""
    edges = np.concatenate(([keys.min() if len(keys) else 0], bounds, [keys.max() if len(keys) else 0]))
    edges = edges.astype(np.float64)
    low, high = edges[own], edges[own + 1]
    return np.clip((keys.astype(np.float64) - low) / np.maximum(high - low, 1), 0, 1)
