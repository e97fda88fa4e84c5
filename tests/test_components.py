"""Connected components against a plain search."""

import random

from fundweave.operators.components import connected_components


def smallest_reachable(links):
    near = {}
    for a, b in links:
        near.setdefault(a, set()).add(b)
        near.setdefault(b, set()).add(a)
    found = {}
    for start in sorted(near):
        if start in found:
            continue
        queue = [start]
        while queue:
            node = queue.pop()
            if node not in found:
                found[node] = start
                queue.extend(near[node])
    return found


def test_matches_plain_search(spark):
    rng = random.Random(3)
    links = [(rng.randrange(300), rng.randrange(300)) for _ in range(170)]
    links += [(1000 + i, 1001 + i) for i in range(60)]      # one long chain
    links += [(2000, 2001 + i) for i in range(80)]          # one node with most links
    links = [(a, b) for a, b in links if a != b]
    df = spark.createDataFrame(links + [(5, None), (7777, 7777)] + links[:9], "src long, dst long")
    rows = connected_components(df).collect()
    assert {r.node: r.component for r in rows} == smallest_reachable(links)
    assert len(rows) == len({r.node for r in rows})


def test_no_links(spark):
    assert connected_components(spark.createDataFrame([], "src long, dst long")).count() == 0
