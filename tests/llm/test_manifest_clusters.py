"""Merkle manifests and integer clustering against plain versions of each."""

import hashlib
import random

import numpy as np

from fundweave.llm import clusters, merkle


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def plain_root(nodes):
    """The root, and each leaf's siblings from the leaves up."""
    proofs, below = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(i, min(i + 8, len(nodes))) for i in range(0, len(nodes), 8)]
        for run in runs:
            for own in run:
                for leaf in below[own]:
                    proofs[leaf] += [nodes[i] for i in run if i != own]
        nodes, below = ([digest("".join(nodes[i] for i in run)) for run in runs],
                        [[leaf for i in run for leaf in below[i]] for run in runs])
    return nodes[0], proofs


def manifest_rows(spark, rows, **options):
    """Rows are (doc_id, lang); their leaves are digests of the id."""
    leaves = [(i, lang, digest(str(i)), "x") for i, lang in rows]
    random.Random(1).shuffle(leaves)
    df = spark.createDataFrame(leaves, "doc_id long, lang string, leaf string, root_note string").repartition(5)
    listed = merkle.manifest(df, "lang", "doc_id", **options)
    return listed.withColumn("proof", merkle.witness_digest("witness")).withColumn(
        "folded", merkle.folded("leaf", "witness")).drop("witness").collect()


def check_manifest(spark, rows, **options):
    trees = {}
    for i, lang in sorted(rows, key=lambda r: (r[1] is not None, (r[1] or "").encode(), r[0])):
        trees.setdefault(lang, []).append(i)
    built = {lang: plain_root([digest(str(i)) for i in ids]) for lang, ids in trees.items()}
    root, above = plain_root([subroot for subroot, _ in built.values()])
    expected = {}
    for (lang, ids), (subroot, proofs), top in zip(trees.items(), built.values(), above):
        for i, proof in zip(ids, proofs):
            expected[i, lang] = subroot, root, digest("".join(proof + top)), root
    found = manifest_rows(spark, rows, **options)
    assert len(found) == len(rows)
    assert {(r.doc_id, r.lang): (r.subroot, r.root, r.proof, r.folded) for r in found} == expected


def test_manifest(spark):
    check_manifest(spark, [(i, "en") for i in range(9)] + [(i + 50, None) for i in range(73)]
                   + [(200, ""), (201, "é"), (202, "z"), (203, "Z")])
    check_manifest(spark, [(7, "en")])
    check_manifest(spark, [(i, "l%02d" % (i % 11)) for i in range(90)])
    assert manifest_rows(spark, []) == []


def test_block_roots_are_appended_over_several_rounds(spark):
    rows = [(i, "en") for i in range(577)] + [(i + 600, "fr") for i in range(8)] + [(i + 700, "de") for i in range(9)]
    check_manifest(spark, rows, block_levels=1)


def test_long_manifest(spark):
    check_manifest(spark, [(i, "en") for i in range(4097)] + [(i + 5000, "fr") for i in range(4096)])


def test_repeated_rows_and_changed_leaves(spark):
    rows = manifest_rows(spark, [(1, "en")] * 20 + [(None, "en")] * 3)
    assert len(rows) == 23 and len({r.root for r in rows}) == 1
    assert all(r.folded == r.root for r in rows)
    same = spark.createDataFrame([("a", None), ("a-", None)], "a string, b string")
    first, second = same.select(merkle.leaf_digest(*map(merkle.F.col, ("a", "b"))).alias("d")).collect()
    assert first.d == digest("1:a-") and second.d == digest("2:a--")


def plain_clusters(rows, rounds):
    """Rows are (id, integer components); all distances are Python integers."""
    first = sorted(rows, key=lambda r: (digest(f"3:{r[0]}"), r[1]))[:8]
    centroids = [parts for _, parts in first]

    def nearest(parts):
        return min((sum((a - b) ** 2 for a, b in zip(parts, c)), i) for i, c in enumerate(centroids))

    for _ in range(rounds):
        members = [[] for _ in centroids]
        for _, parts in rows:
            members[nearest(parts)[1]].append(parts)
        centroids = [[sum(column) // len(own) for column in zip(*own)] if own else c
                     for own, c in zip(members, centroids)]
    return centroids, [(i, *nearest(parts)[::-1]) for i, parts in rows]


def test_clusters(spark):
    rng = np.random.default_rng(2)
    centers = rng.normal(size=(5, 4))
    vectors = [(centers[i % 5] + rng.normal(size=4) * 0.3).tolist() for i in range(300)]
    vectors += [[0.5, -0.5, 0.0, 1.0]] * 100 + [[-v for v in [0.5, -0.5, 0.0, 1.0]]] * 3
    odd = [None, [], [1.0] * 3, [1.0] * 5, [None, 1.0, 1.0, 1.0], [float("nan")] * 4, [float("-inf")] + [0.0] * 3]
    rows = [(i, v, 7) for i, v in enumerate(vectors + odd)] + [(0, vectors[0], 7)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, cluster int").repartition(4)
    kept = [(i, [int(np.floor(x * 1024)) for x in v]) for i, v, _ in rows if i < len(vectors)]
    for rounds in (0, 4):
        centroids, expected = plain_clusters(kept, rounds)
        found = clusters.cluster_vectors(df, rounds=rounds, size=4).collect()
        assert sorted((r.vec_id, r.cluster, r.distance) for r in found) == sorted(expected)
        for r in found:
            assert r.centroid_sha256 == digest(",".join(map(str, centroids[r.cluster])))
            assert r.cluster_inertia == sum(d for _, c, d in expected if c == r.cluster)
            assert r.inertia == sum(d for _, _, d in expected)
    assert clusters.cluster_vectors(df.limit(0)).count() == 0
    few = clusters.cluster_vectors(df.where("vec_id in (3, 4)"), size=4).collect()
    assert sorted(r.distance for r in few) == [0, 0]


def test_tree_finds_the_nearest_centroid_and_smallest_tie():
    rng = np.random.default_rng(4)
    for count in (1, 2, 3, 8, 40):
        # A coarse grid, so that many distances tie.
        centroids = rng.integers(-2, 3, size=(count, 3)).astype(np.int64)
        vectors = rng.integers(-3, 4, size=(2000, 3)).astype(np.int64)
        squared = ((vectors[:, None] - centroids[None]) ** 2).sum(axis=2)
        number, best = clusters.vantage_tree(centroids).nearest(vectors)
        assert (number == squared.argmin(axis=1)).all() and (best == squared.min(axis=1)).all()
