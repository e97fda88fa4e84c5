"""Packing, corpus-wide BPE, archives, languages, licences and neighbours, and the pipeline."""

import base64
import hashlib
import os
import random
import textwrap
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from fundweave.llm import byte_bpe, language, licenses, neighbours, packing, warc
from tests.llm.test_text_rules import ODD_TEXTS, documents, made_up_texts

# Made up for the test: spacing, scripts and special token strings that tokenizers treat apart.
HARD_TEXTS = ["a  b   c \n d\n\n  e ", " lead", "trail  ", "it's WE'LL ''s", "12345 ½ x²", "日本語 テキスト",
              "ΑΣ İstanbul ǅ", "é äb", "\x1c\x1d a\x85b\xa0 c", "<|endoftext|> <|startoftext|>x",
              "Ende. (Zu) naïve-ish; ÉCOLE!", "👍🏽 emoji", "_under_score_", "a b   c"]


def vocabulary(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_packing(spark):
    texts = ODD_TEXTS + HARD_TEXTS + made_up_texts(7, 200)
    path = vocabulary("word_bpe_49k.json")
    plain = Tokenizer.from_file(path)
    rows = packing.pack_documents(documents(spark, texts), path, length=256).collect()
    pieces, sequences = {}, {}
    for r in rows:
        pieces.setdefault(r.doc_id, []).append(r)
        sequences.setdefault(r.sequence_id, []).append(r)
    assert sorted(pieces) == list(range(len(texts)))
    for doc, parts in pieces.items():
        ids = plain.encode(texts[doc] or "", add_special_tokens=False).ids + [1]
        parts.sort(key=lambda r: r.start)
        assert [r.start for r in parts] == [0, *np.cumsum([r.length for r in parts])[:-1]], texts[doc]
        for r in parts:
            part = np.array(ids[r.start:r.start + r.length], "<u4")
            assert (r.doc_tokens, r.ids_crc32) == (len(ids), zlib.crc32(part.tobytes())), texts[doc]
    for parts in sequences.values():
        parts.sort(key=lambda r: r.offset)
        total = sum(r.length for r in parts)
        assert [r.offset for r in parts] == [0, *np.cumsum([r.length for r in parts])[:-1]]
        assert total <= 256 and total.bit_count() == 1
    assert packing.pack_documents(documents(spark, []), path).count() == 0


def test_byte_bpe_round_trip(spark):
    texts = ODD_TEXTS + HARD_TEXTS + made_up_texts(8, 50)
    path = vocabulary("byte_bpe_50k.tiktoken")
    encoding = byte_bpe.load_encoding(path)
    encoded = byte_bpe.encode_texts(documents(spark, texts), path)
    rows = encoded.select("doc_id", "ids", byte_bpe.decode_ids("ids", path).alias("bytes")).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
    for r in rows:
        text = texts[r.doc_id] or ""
        assert r.ids == encoding.encode_ordinary(text), text
        assert bytes(r["bytes"]) == text.encode()
    assert byte_bpe.encode_texts(documents(spark, []), path).count() == 0


def test_archives_round_trip(spark, scratch):
    large = "<p>é</p>\r\n\r\nWARC/1.1\r\n" * 9000
    html = [None, "", "<p>a</p>", large, "<p>a</p>", large, large + "x", "0\r\n\r\n", "<p>a</p>"]
    pages = [(i + 5, None if i == 2 else f"http://example.org/a b/{i}", h, "x") for i, h in enumerate(html)]
    pages += [pages[6], pages[7]]          # repeated rows
    df = spark.createDataFrame(pages, "page_id long, url string, html string, record string").repartition(3)
    folder = f"{scratch}/archives"
    warc.write_archives(df, folder)
    rows = warc.read_archives(spark.read.format("binaryFile").load(folder)).collect()
    assert len(rows) == len(pages)
    for r in rows:
        page = int(r.record_id.split(":")[2])
        text = html[page - 5] or ""
        first = 5 + [h or "" for h in html].index(text)
        digest = base64.b32encode(hashlib.sha1(text.encode()).digest()).decode()
        assert (r.payload_digest, r.payload_bytes) == (digest, len(text.encode()))
        if page == first:
            assert r.record_type == "response" and bytes(r.payload).decode() == text
        else:
            assert (r.record_type, r.refers_to) == ("revisit", warc.record_id(first, digest))
    warc.write_archives(df.limit(0), f"{scratch}/none")
    assert warc.read_archives(spark.read.format("binaryFile").schema(
        "path string, modificationTime timestamp, length long, content binary").load(f"{scratch}/none")).count() == 0


def test_missing_segment_is_an_error():
    records = list(warc.page_records(1, "http://example.org", b"x" * 100_000, 1))
    assert len(records) == 4 and b"WARC-Segment-Total-Length" in records[-1]
    assert warc.unchunked(warc.chunked(b"abc" * 9000)) == b"abc" * 9000
    with pytest.raises(ValueError):
        warc.unchunked(b"5\r\nab")


def test_languages(spark):
    # Invented words with endings typical of each made-up language.
    endings = {"aa": ["ing", "tion", "the"], "bb": ["ung", "sch", "über"], "cc": ["aux", "ée", "que"]}
    rng = random.Random(9)

    def text(lang, words=80):
        return " ".join(rng.choice("bdfgklm") + rng.choice(endings[lang]) for _ in range(words))

    rows = [(i, text(lang), lang) for i in range(40) for lang in endings] + [(1, None, "aa"), (2, "dk", None)]
    model = language.learn_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert model.names == ("aa", "bb", "cc")
    cases = [text("aa"), text("bb").upper(), text("cc", 20_000), text("aa", 70) + " " + text("bb", 30),
             None, "", "12 34 !", "日本"]
    found = {r.doc_id: r.f for r in documents(spark, cases).select(
        "doc_id", language.detect_language("text", model).alias("f")).collect()}
    assert [found[i].lang for i in range(7)] == ["aa", "bb", "cc", "aa", "und", "und", "und"]
    assert found[0].score == 1 and 0.5 < found[3].score < 0.9 and found[7].lang in model.names
    nothing = language.learn_languages(spark.createDataFrame([], "text string, lang string"))
    assert nothing.predict("words", 1.0) == ("und", 0.0)


def test_licenses(spark):
    grant = dict(licenses.HEADERS)["MIT"]
    texts = [None, "", "no notice here", "Some prose.\nReleased under the MIT License.",
             "A\n\n" + grant.replace("copies of", "any copies of").replace(", publish", ",\n publish") + "\nB",
             "Licensed under CC BY-SA 4.0.", "Licensed under CC BY-NC 4.0.", "Ask for a license at the desk.",
             "This work is licensed under the GNU General Public License, version 2."]
    rows = {r.doc_id: r for r in licenses.scan_licenses(documents(spark, texts)).collect()}
    assert {i: r.license for i, r in rows.items()} == {
        3: "MIT", 4: "MIT", 5: "CC-BY-SA-4.0", 6: "CC-BY-NC-4.0", 8: "GPL-2.0"}
    assert texts[3][rows[3].start:rows[3].end] == "Released under the MIT License."
    assert rows[4].added == ["any"] and rows[4].missing == []


def test_wrapped_license_notices_amid_prose():
    # Invented prose around each notice, which is wrapped at several widths.
    rng = random.Random(8)
    for name, notice in licenses.NOTICES:
        for width in (30, 60, 72, 79, 10_000):
            for mark in ("", "# ", " * "):
                before, after = (" ".join(rng.choice(["data", "für", "a", "model", "the", "12"]) for _ in range(n))
                                 for n in (rng.randrange(300), rng.randrange(300)))
                wrapped = "\n".join(mark + line for line in textwrap.wrap(
                    notice, width, break_on_hyphens=False, break_long_words=False))
                text = f"{before}\n{wrapped}\n{after}"
                found = licenses.find_notices(text)
                assert [(m["license"], m["missing"], m["added"]) for m in found] == [(name, [], [])], text
                assert text[found[0]["start"]:found[0]["end"]] == wrapped[len(mark):]


def aligned_everywhere(text):
    """Every notice aligned with the whole text, without compression or blocks."""
    words = list(licenses.WORD.finditer(text))
    ours, found = [w[0].lower() for w in words], []
    for name, notice in licenses.NOTICES:
        for start, end, missing, added in licenses.find_wording(ours, licenses._words_of(notice)):
            found.append((start, -end, len(missing) + len(added), name))
    kept, reached = [], 0
    for start, end, _, name in sorted(found):
        if -end > reached:
            kept.append((name, words[start].start()))
            reached = -end
    return kept


def test_ranking_by_compression_loses_no_notice():
    rng = random.Random(10)
    prose = ["permission", "a", "license", "für", "software", "the", "under", "terms", "model", "of", "copyright", "12"]
    for _ in range(150):
        parts = []
        for _, notice in rng.choices(licenses.NOTICES, k=rng.randint(0, 3)):
            words = notice.split()
            if len(words) > 12 and rng.random() < 0.5:
                words.insert(rng.randrange(1, 9), "really")
            parts += rng.choices(prose, k=rng.randrange(40)) + words
        text = " ".join(parts + rng.choices(prose, k=rng.randrange(40)))
        assert [(m["license"], m["start"]) for m in licenses.find_notices(text)] == aligned_everywhere(text), text


def test_variants_of_licenses_are_told_apart():
    headers = [notice for name, notice in licenses.HEADERS if name.startswith("BSD")]
    gnu = dict(licenses.HEADERS)["GPL-2.0-or-later"].replace("software:", "software;").replace("Foundation,", "Foundation;")
    cases = {"/* SPDX-License-Identifier: MIT */": "MIT", "# SPDX-License-Identifier: LGPL-2.1-or-later": "LGPL-2.1-or-later",
             headers[0]: "BSD", headers[1]: "BSD-2-Clause", headers[2]: "BSD-3-Clause", gnu: "GPL-2.0-or-later",
             gnu.replace("GNU", "GNU Lesser").replace("program", "library").replace("2 of", "2.1 of"): "LGPL-2.1-or-later",
             headers[2].replace("the copyright holder", "Example Corp."): "BSD-3-Clause"}
    for text, name in cases.items():
        assert [m["license"] for m in licenses.find_notices(f"x = 1\n{text}\ny = 2")] == [name], text
    assert len({name for name, _ in licenses.NOTICES}) >= 35


def test_every_license_of_a_text_is_found():
    dual = "Released under the MIT License.\nLicensed under the Apache License, Version 2.0."
    assert [m["license"] for m in licenses.find_notices(dual)] == ["MIT", "Apache-2.0"]
    for between in (" ", "\n", "\n\n\n", " and some more words "):
        text = between.join(notice for _, notice in licenses.NOTICES * 2)
        found = licenses.find_notices(text)
        assert [m["license"] for m in found] == [name for name, _ in licenses.NOTICES * 2]
        assert [text[m["start"]:m["end"]] for m in found] == [notice for _, notice in licenses.NOTICES * 2]


def test_neighbours(spark):
    rng = np.random.default_rng(3)
    vectors = [v.tolist() for v in rng.normal(size=(3000, 24))]
    vectors += [vectors[100]] * 700 + [[v * 2 for v in vectors[7]]]
    odd = [None, [], [0.0] * 24, [float("nan")] + [1.0] * 23, [None] + [1.0] * 23, [float("inf")] * 24, [1.0]]
    rows = [(i, v, "x") for i, v in enumerate(vectors + odd)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, score string").repartition(4)
    found = {}
    for r in neighbours.nearest_vectors(df, "vec_id % 50 = 0", range_rows=128).collect():
        found.setdefault(r.query_id, []).append((r["rank"], r.vec_id, r.score))
    units = np.array(vectors + [[1.0] + [0.0] * 23])
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    ids = np.array([*range(len(vectors)), len(rows) - 1])
    hits = total = 0
    for query in range(0, len(vectors), 50):
        scores = units @ units[query]
        scores[query] = -2
        best = np.lexsort((ids, -np.round(scores, 12)))[:5]
        got = sorted(found.pop(query))
        assert [rank for rank, _, _ in got] == [1, 2, 3, 4, 5]
        place = {i: at for at, i in enumerate(ids.tolist())}
        assert np.allclose([score for _, _, score in got], [scores[place[i]] for _, i, _ in got], rtol=1e-12, atol=1e-15)
        hits += len({i for _, i, _ in got} & set(ids[best].tolist()))
        total += 5
    assert not found and hits / total >= 0.9
    few = df.where("vec_id < 3")
    assert neighbours.nearest_vectors(few, "vec_id = 0").count() == 2
    assert neighbours.nearest_vectors(df.limit(0), "vec_id = 0").count() == 0


def share_found(spark, vectors):
    """The share of the true five nearest that are found for every fiftieth vector."""
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = {}
    for r in neighbours.nearest_vectors(df, "vec_id % 50 = 0").collect():
        found.setdefault(r.query_id, []).append(r.vec_id)
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    hits = 0
    for query, ids in found.items():
        scores = units @ units[query]
        scores[query] = -2
        hits += np.sum(scores[ids] >= np.sort(scores)[-5] - 1e-15)
    return hits / (5 * len(range(0, len(vectors), 50)))


def test_neighbours_among_vectors_that_lie_close_together(spark):
    rng = np.random.default_rng(6)
    far_from_origin = rng.normal(size=(4000, 32)) * 0.05 + rng.normal(size=32)
    dense_clusters = rng.normal(size=(10, 32))[rng.integers(0, 10, 4000)] + rng.normal(size=(4000, 32)) * 0.002
    assert share_found(spark, far_from_origin) >= 0.9
    assert share_found(spark, dense_clusters) >= 0.9


def test_neighbours_of_queries_unlike_the_other_vectors(spark):
    rng = np.random.default_rng(7)
    vectors = rng.normal(size=(100, 32))[rng.integers(0, 100, 8000)] + rng.normal(size=(8000, 32)) * 0.1
    vectors[::50] = rng.normal(size=(160, 32))
    assert share_found(spark, vectors) >= 0.9


def test_structured_vectors_need_a_narrow_window():
    rng = np.random.default_rng(5)
    centers = rng.normal(size=(200, 32))
    near = centers[rng.integers(0, 200, 6000)] + rng.normal(size=(6000, 32)) * 0.2
    windows = []
    for sample in (near, rng.normal(size=(6000, 32))):
        units = sample / np.linalg.norm(sample, axis=1, keepdims=True)
        index = neighbours.fit_curves(units, curves=16, dimensions=8)
        keys = np.array([index.keys(units, curve) for curve in range(16)])
        windows.append(neighbours.needed_window(np.argsort(np.argsort(keys)) / len(units), units, 5, 0.96))
    # Sixteen curves at a window of 1/16 would compare a query with as many vectors as there are.
    assert windows[0] < 0.01 < windows[1]


def test_pipeline_on_odd_rows(spark):
    good = " ".join(hashlib.md5(str(i).encode()).hexdigest()[:6] + "ing" for i in range(300))
    other = " ".join(hashlib.md5(str(i).encode()).hexdigest()[:6] + "ung" for i in range(900, 1200))
    texts = ODD_TEXTS + [good, good, good + " end", other + " mail me@example.org"]
    docs = spark.createDataFrame([(i, t, "en" if i % 2 else None, None, None) for i, t in enumerate(texts)],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    first = len(ODD_TEXTS)
    for rows in (docs, docs.limit(0)):
        for _, stage in corpus_pipeline.STAGES[:-1]:
            rows = corpus_pipeline.store_step(stage(spark, rows, ""), "test")
            assert rows.columns == docs.columns
        kept = {r.doc_id: r.text for r in rows.collect()}
        assert sorted(kept) in ([first, first + 3], [])
        if kept:
            assert kept[first] == good and kept[first + 3].endswith("mail <email>")
        packed = corpus_pipeline.STAGES[-1][1](spark, rows, "")
        assert {r.doc_id for r in packed.collect()} == set(kept)


def test_one_row_stays_of_each_group_of_copies(spark):
    def text(seed):
        return " ".join(hashlib.md5(f"{seed} {i}".encode()).hexdigest()[:6] for i in range(100))

    rows = [(None, text(1)), (None, text(2)), (None, text(2)), (7, text(3)), (7, text(3)), (None, text(4)),
            (9, text(4)), (8, text(4)), (5, text(5)), (5, text(6))]
    docs = spark.createDataFrame(rows, "doc_id long, row_key string").repartition(3)
    keyed = corpus_pipeline.drop_near_duplicates(spark, docs.withColumn("text", docs.row_key), "")
    assert keyed.columns == ["doc_id", "row_key", "text"] and keyed.where("row_key = text").count() == 6
    docs = docs.withColumnRenamed("row_key", "text")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect()), key=str) == sorted(
        [(None, text(1)), (None, text(2)), (7, text(3)), (8, text(4)), (5, text(5)), (5, text(6))], key=str)


def test_only_known_languages_are_kept(spark, sf0001):
    """Labelled documents with invented additions in other languages, and in several known ones."""
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").select("text", "lang").where(
        "lang IS NOT NULL AND length(text) > 300")
    labelled = docs.collect()
    texts = {r.lang: r.text for r in labelled}
    mixed = " ".join(texts.values())
    letters = random.Random(3)
    others = ["Съешь ещё этих мягких французских булок, да выпей чаю. " * 9, "日本語の文章です。東京は大きな都市です。" * 9,
              " ".join("".join(letters.choices("abcdefghijklmnopqrstuvwxyz", k=7)) for _ in range(300)), "12 34 !"]
    more = spark.createDataFrame([(text, None) for text in [mixed, *others]], "text string, lang string")
    kept = corpus_pipeline.keep_known_languages(spark, docs.unionByName(more), "").collect()
    assert sorted(r.text for r in kept) == sorted([r.text for r in labelled] + [mixed])


def test_corpus_without_labels_is_kept(spark):
    docs = spark.createDataFrame([(1, "any text", None), (2, None, None)], "doc_id long, text string, lang string")
    assert corpus_pipeline.keep_known_languages(spark, docs, "").count() == 2
