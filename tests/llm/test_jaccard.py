"""Groups of overlapping texts against a comparison of all pairs."""

import random
import re

import numpy as np
import pyarrow as pa

from fundweave.llm import jaccard
from tests.llm.test_text_rules import ODD_TEXTS, WORD, documents, made_up_texts


def plain_set(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 4]) for i in range(max(1, len(words) - 3))} if words else set()


def plain_groups(sets):
    group = list(range(len(sets)))
    links = [(i, j) for j in range(len(sets)) for i in range(j)
             if sets[i] and 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j])]
    before = None
    while before != group:
        before = list(group)
        for i, j in links:
            group[i] = group[j] = min(group[i], group[j])
    return group


def edited(rng, words, edits):
    words = list(words)
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10 ** 6)}"
    return " ".join(words)


def test_groups_equal_a_comparison_of_all_pairs(spark):
    rng = random.Random(11)
    texts = ODD_TEXTS + made_up_texts(12, 80) + ["one Two three", "one two three", "one two three four five"]
    # Copies with a few to many changed words, on both sides of the limit.
    for length in (40, 120, 300):
        base = [f"w{rng.randrange(5000)}" for _ in range(length)]
        texts += [edited(rng, base, rng.randrange(1 + length // 25)) for _ in range(60)]
    # Unrelated texts that share a long passage.
    passage = " ".join(f"shared{i}" for i in range(80))
    texts += [f"{passage} {' '.join(f'own{rng.randrange(10 ** 6)}' for _ in range(rng.choice([8, 12, 60])))}"
              for _ in range(50)]
    texts += texts[-3:] * 4
    sets = [plain_set(text) for text in texts]
    expected = {i: (len(own), group) for i, (own, group) in enumerate(zip(sets, plain_groups(sets)))}
    assert 60 < len({group for _, group in expected.values()}) < len(texts) - 100
    for cell in (600_000, 2_000):       # the small cells are divided several times
        rows = jaccard.similar_text_groups(documents(spark, texts), cell_shingles=cell).collect()
        assert len(rows) == len(texts)
        assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == expected
    assert jaccard.similar_text_groups(documents(spark, [])).count() == 0


def test_rows_without_ids(spark):
    rows = [(None, "a b c d e"), (None, "a b c d e"), (4, "a b c d e"), (None, "x y"), (None, None), (4, "other")]
    found = jaccard.similar_text_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((str(r.doc_id), str(r.component_id)) for r in found) == sorted(
        [("None", "4"), ("None", "4"), ("4", "4"), ("None", "None"), ("None", "None"), ("4", "4")])


def test_visitors_are_linked_with_every_group_of_a_cell():
    rows = [[1, 2, 3], [1, 2, 3, 4, 5, 6, 7], [8, 9], [1, 2, 3], [8, 9]]
    nodes, core = np.arange(5) + 10, np.array([True, True, True, False, False])
    source, target = jaccard.linked_sets(nodes, core, pa.array(rows, pa.list_(pa.int64())), 85)
    assert set(zip(source.tolist(), target.tolist())) == {(10, 13), (12, 14)}


def test_bitmaps_separate_no_linked_sets():
    rng = np.random.default_rng(6)
    sets = []
    for size in (1, 5, 60, 64, 65, 120, 129, 500):
        base = rng.integers(0, 2 ** 63, size * 2, dtype=np.uint64)
        for _ in range(12):
            kept = base[:size + rng.integers(0, size // 5 + 1)].copy()
            changed = rng.random(len(kept)) < rng.choice([0, 0.05, 0.1, 0.5])
            kept[changed] = rng.integers(0, 2 ** 63, changed.sum(), dtype=np.uint64)
            sets.append(np.unique(kept))
    linked = np.zeros(len(sets), bool)
    for i, own in enumerate(sets):
        for j, other in enumerate(sets):
            if i != j and 100 * len(np.intersect1d(own, other)) >= 85 * len(np.union1d(own, other)):
                linked[i] = True
    sizes = np.array([len(s) for s in sets])
    found = jaccard.may_link(sizes, [jaccard.parity_bitmap(s).tolist() for s in sets], 85)
    assert (found | ~linked).all() and linked.any() and not found.all()
