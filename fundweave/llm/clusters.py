"""K-means clustering in exact integers, with a vantage-point tree over the centroids.

Each round builds a tree over the centroids and sends it to every task.  A vector starts at
the root and always opens the node that may hold the closest centroid, until no open node can
hold one as close as the best found.  Distances are compared as integers, so the result does
not depend on how the vectors are partitioned.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundweave.session import store_step

#: Components beyond this could overflow a 64-bit squared distance of up to 512 components.
LARGEST = 1 << 26
VECTORS_AT_ONCE = 4096


@dataclass(frozen=True)
class VantageTree:
    """One node per centroid: its vantage point, and the others split by distance from it."""

    centroids: np.ndarray    # numbers x components, int64
    owner: np.ndarray        # the centroid number at each node
    children: np.ndarray     # nodes x 2 (near and far half), -1 for none
    spans: np.ndarray        # nodes x 2 x 2: least and greatest distance of each half

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The number and squared distance of each vector's nearest centroid; ties go to the
        smaller number."""
        count = len(vectors)
        bounds = np.full((count, len(self.owner)), np.inf)
        bounds[:, 0] = 0
        best = np.full(count, np.iinfo(np.int64).max)
        number = np.full(count, len(self.owner))
        active = np.arange(count)
        while len(active):
            node = bounds[active].argmin(axis=1)
            low = bounds[active, node]
            # The radius counts as inside, with room for the rounding of square roots, so that
            # a tied centroid with a smaller number is still found.
            within = low <= np.sqrt(best[active].astype(np.float64)) * (1 + 1e-9)
            active, node, low = active[within], node[within], low[within]
            bounds[active, node] = np.inf
            for at in np.unique(node):
                here = node == at
                rows, centroid = active[here], self.owner[at]
                squared = ((vectors[rows] - self.centroids[centroid]) ** 2).sum(axis=1)
                closer = (squared < best[rows]) | ((squared == best[rows]) & (centroid < number[rows]))
                best[rows[closer]], number[rows[closer]] = squared[closer], centroid
                distance = np.sqrt(squared.astype(np.float64))
                for child, (least, greatest) in zip(self.children[at], self.spans[at]):
                    if child >= 0:
                        bounds[rows, child] = np.maximum(
                            low[here], np.maximum(distance - greatest, least - distance))
        return number, best


def vantage_tree(centroids: np.ndarray) -> VantageTree:
    """Split the centroids around one of them at the median distance, again and again."""
    size = len(centroids)
    owner, children, spans = [], np.full((size, 2), -1), np.zeros((size, 2, 2))

    def grow(numbers: np.ndarray) -> int:
        node = len(owner)
        owner.append(numbers[0])
        rest = numbers[1:]
        if len(rest):
            distance = np.sqrt(((centroids[rest] - centroids[numbers[0]]) ** 2).sum(axis=1).astype(np.float64))
            order = np.argsort(distance, kind="stable")
            for side, half in enumerate(np.array_split(order, 2)):
                if len(half):
                    spans[node, side] = distance[half[0]], distance[half[-1]]
                    children[node, side] = grow(rest[half])
        return node

    grow(np.arange(size))
    return VantageTree(centroids, np.array(owner), children, spans)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().astype(np.int64).reshape(len(column), -1)


def _move(vectors: DataFrame, tree: VantageTree) -> np.ndarray:
    """The centroids after one round: the floored mean of each one's vectors."""
    def add_up(batches):
        sums, counts = np.zeros_like(tree.centroids), np.zeros(len(tree.centroids), np.int64)
        for batch in batches:
            for start in range(0, len(batch), VECTORS_AT_ONCE):
                rows = _matrix(batch.column(0)[start:start + VECTORS_AT_ONCE])
                number, _ = tree.nearest(rows)
                np.add.at(sums, number, rows)
                counts += np.bincount(number, minlength=len(counts))
        used = np.flatnonzero(counts)
        yield pa.record_batch([pa.array(used), pa.array(counts[used]), pa.array(list(sums[used]), pa.list_(pa.int64()))],
                              names=["cluster", "vectors", "sums"])

    parts = vectors.select("parts").mapInArrow(add_up, "cluster long, vectors long, sums array<long>")
    moved = tree.centroids.copy()
    totals = parts.select("cluster", "vectors", F.posexplode("sums").alias("at", "part")).groupBy("cluster", "at")
    for row in totals.agg(F.sum("part").alias("total"), F.sum("vectors").alias("vectors")).collect():
        moved[row.cluster, row["at"]] = row.total // row.vectors
    return moved


def cluster_vectors(vectors: DataFrame, clusters: int = 8, rounds: int = 10, size: int = 64,
                    scale: int = 1024, seed: int = 3, id_col: str = "vec_id",
                    vector_col: str = "embedding") -> DataFrame:
    """(id, cluster, distance, cluster_inertia, inertia, centroid_sha256) per usable vector.

    A vector is usable if it has ``size`` components, none NULL or non-finite; others are left
    out, as are components whose scaled value exceeds 2**26.  Components become the integer
    floor(scale * x).  The first centroids are the vectors whose seeded id hashes come first;
    with fewer vectors there are fewer clusters.  ``distance`` is the squared distance to the
    own centroid, ``cluster_inertia`` and ``inertia`` add it up, and the digest names the final
    centroid.  A centroid without vectors stays where it is.  Repeated rows count each time.
    """
    spark = vectors.sparkSession
    usable = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("x")).where(
        F.size("x") == size).where(F.forall("x", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x * scale) < LARGEST)))
    stored = store_step(usable.select("id", F.transform("x", lambda x: F.floor(x * scale).cast("int")).alias("parts")),
                        "clusters")
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    first = stored.orderBy(order, "parts").limit(clusters).collect()
    if not first:
        return stored.selectExpr(f"id AS `{id_col}`", "CAST(NULL AS int) AS cluster", "CAST(NULL AS long) AS distance",
                                 "CAST(NULL AS long) AS cluster_inertia", "CAST(NULL AS long) AS inertia",
                                 "CAST(NULL AS string) AS centroid_sha256")
    tree = vantage_tree(np.array([row.parts for row in first], np.int64))
    for _ in range(rounds):
        tree = vantage_tree(_move(stored, tree))

    @F.arrow_udf("struct<cluster:int,distance:long>")
    def nearest(parts: pa.Array) -> pa.Array:
        found = [tree.nearest(_matrix(parts[start:start + VECTORS_AT_ONCE]))
                 for start in range(0, len(parts), VECTORS_AT_ONCE)] or [(np.zeros(0), np.zeros(0))]
        number, squared = map(np.concatenate, zip(*found))
        return pa.StructArray.from_arrays([pa.array(number.astype(np.int32)), pa.array(squared.astype(np.int64))],
                                          ["cluster", "distance"])

    assigned = store_step(stored.select("id", nearest("parts").alias("at")).select("id", "at.*"), "clusters")
    sums = {row.cluster: row.total for row in
            assigned.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    digests = [hashlib.sha256(",".join(map(str, centroid.tolist())).encode()).hexdigest()
               for centroid in tree.centroids]
    report = spark.createDataFrame(
        [(number, total, sum(sums.values()), digests[number]) for number, total in sums.items()],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(report), "cluster").select(
        F.col("id").alias(id_col), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
