"""The columns that the corpus jobs return, against plain versions over a whole small table."""

import base64
import hashlib
import re
import zlib

import numpy as np
import pytest

from fundweave.llm import byte_bpe, queries
from tests.llm.test_jaccard import plain_groups, plain_set
from tests.llm.test_manifest_clusters import digest, plain_clusters, plain_root
from tests.llm.test_text_rules import plain_counts, plain_fingerprint, plain_spans
from tests.llm.test_token_jobs import vocabulary


@pytest.fixture(scope="module")
def docs(spark, sf0001):
    return {r.doc_id: r for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()}


def by_id(df, key="doc_id"):
    rows = df.collect()
    found = {r[key]: r for r in rows}
    assert len(found) == len(rows)
    return found


def test_personal_data_columns(spark, sf0001, docs):
    found = by_id(queries.personal_data_in_documents(spark, sf0001))
    assert set(found) == set(docs)
    for i, r in found.items():
        spans = [(kind, start, end) for kind, start, end in plain_spans(docs[i].text or "")]
        counts = [sum(s[0] == kind for s in spans) for kind in ("email", "ip", "card", "phone")]
        listed = ",".join(f"{k}:{s}:{e}" for k, s, e in spans)
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == counts
        assert r.base_sha256 == digest(listed)
        assert set(filter(None, listed.split(","))) <= set(r.spans.split(","))


def test_token_columns(spark, sf0001, docs):
    encoding = byte_bpe.load_encoding(vocabulary("byte_bpe_50k.tiktoken"))
    found = by_id(queries.document_token_ids(spark, sf0001))
    assert set(found) == set(docs)
    for i, r in found.items():
        text = docs[i].text or ""
        ids = encoding.encode_ordinary(text)
        assert (r.n_tokens, r.ids_sha256, r.decoded_sha256) == (
            len(ids), digest(" ".join(map(str, ids))), digest(text))


def test_shard_and_language_columns(spark, sf0001, docs):
    shards = by_id(queries.shard_documents(spark, sf0001))
    langs = by_id(queries.document_languages(spark, sf0001))
    assert set(shards) == set(langs) == set(docs)
    for i, r in shards.items():
        data = (docs[i].text or "").encode()
        assert (r["size"], r.text_crc32, r.law, r.grown_shard) == (len(data) + 1, zlib.crc32(data), "bytes", None)
        assert 0 <= r.shard < 8
        assert langs[i].held_out == (zlib.crc32(str(i).encode()) % 4 == 2) and 0 <= langs[i].score <= 1
    held = [(langs[i].lang_pred, docs[i].lang) for i in docs if langs[i].held_out and docs[i].lang and docs[i].text]
    assert sum(a == b for a, b in held) >= 0.9 * len(held)


def test_archive_columns(spark, sf0001):
    pages = {r.page_id: (r.html or "").encode() for r in spark.read.parquet(f"{sf0001}/pages.parquet").collect()}
    found = by_id(queries.archive_pages(spark, sf0001), "page_id")
    assert set(found) == set(pages)
    for i, r in found.items():
        first = min(j for j, data in pages.items() if data == pages[i])
        assert (r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) == (
            len(pages[i]), base64.b32encode(hashlib.sha1(pages[i]).digest()).decode(),
            "response" if first == i else "revisit", None if first == i else first)


def test_quality_and_group_columns(spark, sf0001, docs):
    kept = by_id(queries.document_quality(spark, sf0001))
    prints = by_id(queries.near_duplicate_documents(spark, sf0001))
    for i, r in kept.items():
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words,
                r.base_failed) == plain_counts(docs[i].text)
        assert prints[i].fingerprint == "%016x" % plain_fingerprint(docs[i].text)
    ids = sorted(docs)
    sets = [plain_set(docs[i].text) for i in ids]
    found = by_id(queries.overlapping_documents(spark, sf0001))
    assert {i: (r.n_shingles, r.component_id) for i, r in found.items()} == {
        i: (len(own), ids[group]) for i, own, group in zip(ids, sets, plain_groups(sets))}


def test_manifest_columns(spark, sf0001, docs):
    def leaf(row, text):
        fields = [row.doc_id, row.source, row.lang, row.n_chars, text]
        return digest("".join("-" if f is None else f"{len(str(f).encode())}:{f}" for f in fields))

    trees = {}
    for i in sorted(docs, key=lambda i: (docs[i].lang is not None, (docs[i].lang or "").encode(), i)):
        trees.setdefault(docs[i].lang, []).append(i)
    built = [plain_root([leaf(docs[i], docs[i].text) for i in ids]) for ids in trees.values()]
    root, above = plain_root([subroot for subroot, _ in built])
    found = by_id(queries.document_manifest(spark, sf0001))
    for ids, (subroot, proofs), top in zip(trees.values(), built, above):
        for i, proof in zip(ids, proofs):
            text, r = docs[i].text, found.pop(i)
            changed = text is not None and zlib.crc32(str(i).encode()) % 3 == 0 and re.search("[A-Z]", text) is not None
            assert (r.leaf, r.subroot, r.root, r.proof_sha256) == (
                leaf(docs[i], text), subroot, root, digest("".join(proof + top)))
            assert r.verified == (not changed) == (r.folded_root == root)
    assert not found


def test_vector_columns(spark, sf0001):
    rows = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{sf0001}/embeddings.parquet").collect()]
    usable = [(i, [int(np.floor(x * 1024)) for x in v]) for i, v in rows
              if v is not None and len(v) == 64 and all(x is not None and np.isfinite(x) for x in v)]
    centroids, expected = plain_clusters(usable, 10)
    found = by_id(queries.embedding_clusters(spark, sf0001), "vec_id")
    assert sorted((r.vec_id, r.cluster, r.distance) for r in found.values()) == sorted(expected)
    assert {r.centroid_sha256 for r in found.values()} <= {digest(",".join(map(str, c))) for c in centroids}
    near = queries.nearest_embeddings(spark, sf0001).collect()
    assert {r.query_id for r in near} == {i for i, _ in usable if i % 50 == 0}
    assert all(r.query_id != r.vec_id for r in near)
