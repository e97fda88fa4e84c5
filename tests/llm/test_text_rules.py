"""Fingerprints, shards, personal data and quality rules against plain versions of each."""

import hashlib
import random
import re
import zlib

import xxhash

from fundweave.llm import pii, quality, sharding, simhash

WORD = re.compile(r"[^\x20\x09-\x0D]+")
ODD_TEXTS = [None, "", "   ", "a", "A b", "\n\n", "one two three four", "x" * 50_000,
             "a b c\x1cd   e", "É é Ǆ ß " * 30, "same line\nsame line\nsame line",
             "w " * 20_000, "# $ % & | < > *"]


def documents(spark, texts, **more):
    rows = [(i, text, "left as it is") for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, fingerprint string").repartition(3)


def made_up_texts(seed, n):
    """Texts invented for the test: few distinct words, so that passages repeat."""
    rng = random.Random(seed)
    words = ["data", "Spark", "für", "the", "a", "|", "re-run", "x.y"]
    return ["".join(rng.choice(words) + rng.choice([" ", " ", "  ", "\n", "\t"])
                    for _ in range(rng.choice([3, 20, 90, 200]))) for _ in range(n)]


def plain_fingerprint(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum((2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit for bit in range(64))


def test_near_duplicate_groups(spark):
    base = [f"word{i}" for i in range(400)]
    near = [" ".join(base[:i] + ["changed"] + base[i + 1:]) for i in range(0, 400, 7)]
    texts = ODD_TEXTS + made_up_texts(1, 60) + near + near[:5]
    rows = simhash.near_duplicate_groups(documents(spark, texts)).collect()
    prints = {i: plain_fingerprint(text) for i, text in enumerate(texts)}
    assert {r.doc_id: int(r.fingerprint, 16) for r in rows} == prints
    group = {i: i for i in prints}
    for _ in range(len(texts)):
        new = {i: min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 4) for i in prints}
        if new == group:
            break
        group = new
    assert {r.doc_id: r.component_id for r in rows} == group
    assert len(set(group.values())) < len(texts) - 40
    assert simhash.near_duplicate_groups(documents(spark, [])).count() == 0


def test_grid_finds_every_close_pair(spark):
    rng = random.Random(5)
    bits = {rng.getrandbits(64) for _ in range(150)}
    for value in list(bits):
        for _ in range(6):
            for bit in rng.sample(range(64), rng.randint(1, 6)):
                value ^= 1 << bit
            bits.add(value)
    bits = sorted(bits)
    points = spark.createDataFrame(
        [(i, b - (1 << 64) if b >> 63 else b) for i, b in enumerate(bits)], "node long, bits long")
    found = {(min(r), max(r)) for r in simhash.close_fingerprints(points).collect()}
    close = {(i, j) for j in range(len(bits)) for i in range(j) if (bits[i] ^ bits[j]).bit_count() <= 4}
    assert found <= close

    def groups(links):
        root = list(range(len(bits)))
        for _ in range(len(bits)):
            before = list(root)
            for a, b in links:
                root[a] = root[b] = min(root[a], root[b])
            if root == before:
                return root

    assert groups(found) == groups(close)


def test_balanced_shards(spark):
    texts = ODD_TEXTS[:8] + made_up_texts(2, 300) + ["copied text"] * 60 + [None] * 5
    rows = sharding.balanced_shards(documents(spark, texts), shards=8).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
    shard_of, loads, slots = {}, [0] * 8, [[] for _ in range(8)]
    for r in rows:
        data = (texts[r.doc_id] or "").encode()
        assert (r["size"], r.text_crc32) == (len(data) + 1, zlib.crc32(data))
        assert shard_of.setdefault(data, r.shard) == r.shard
        loads[r.shard] += r["size"]
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots)
    rest = sorted(loads)[:-1]          # the 50,000 characters of one text fill a shard
    assert max(rest) - min(rest) < 0.02 * max(rest)
    assert sharding.balanced_shards(documents(spark, [])).count() == 0


def test_deal_matches_one_by_one():
    rng = random.Random(4)
    sizes = sorted((rng.choice([3, 10, 50, 51, 900]) for _ in range(500)), reverse=True)
    loads = [0] * 8
    for size in sizes:
        loads[loads.index(min(loads))] += size
    classes = [(s, sizes.count(s), s * sizes.count(s)) for s in set(sizes)]
    bulk = [0] * 8
    for size, ends in sharding.deal_classes(classes, 8):
        assert ends[-1] == sizes.count(size)
        for i, end in enumerate(ends):
            bulk[i] += size * (end - (ends[i - 1] if i else 0))
    assert sorted(bulk) == sorted(loads)


def plain_spans(text):
    def valid(kind, item):
        digits = re.sub("[^0-9]", "", item)
        if kind == "ip":
            return all(int(part) <= 255 for part in item.split("."))
        if kind == "card":
            total = sum(sum(divmod(int(d) * 2, 10)) if i % 2 else int(d) for i, d in enumerate(digits[::-1]))
            return 16 <= len(digits) <= 19 and total % 10 == 0
        return kind == "email" or 8 <= len(digits) <= 15

    patterns = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
                "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", "card": r"[0-9]([\x20-]?[0-9])+",
                "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}
    return [(kind, m.start(), m.end()) for kind, pattern in patterns.items()
            for m in re.finditer(pattern, text) if valid(kind, m[0])]


def test_personal_data_matches_patterns():
    rng = random.Random(6)
    # Made up for the test: random runs of the characters that the patterns care about.
    texts = ["".join(rng.choice("@@..--++00114499 ()a%_é") for _ in range(rng.randint(1, 80)))
             for _ in range(20_000)]
    texts += ["mail a.b@c.example.org, 4111 1111 1111 1111 or +1 (377) 555-0271 at 10.0.0.255.",
              "4111111111111111-5500005555555559 1.2.3.4.5.6.7.8 a@b.c@d.e +123+12345678 9" + "9" * 6000]
    for text in texts:
        assert [s for s in pii.find_spans(text) if s[0] in pii.BASE_KINDS] == plain_spans(text), text


def test_added_personal_data():
    # The account numbers and the login are made up.
    text = "IBAN: DE89 3704 0044 0532 0130 00. account no 123456-789, see ftp://me:pw@host.example."
    found = [(kind, text[s:e]) for kind, s, e in pii.find_spans(text)]
    assert ("account", "DE89 3704 0044 0532 0130 00") in found
    assert ("account", "123456-789") in found
    assert ("login", "ftp://me:pw@host.example.") in found
    assert pii.masked("write to a@b.org now") == "write to <email> now"
    assert pii.masked("nothing here") == "nothing here"


def test_account_numbers_before_capitals():
    # Example numbers from public IBAN documentation; the last one's country code is made up.
    for number in ("DE89 3704 0044 0532 0130 00", "GB82WEST12345698765432", "NO93 8601 1117 947",
                   "MT84 MALT 0110 0001 2345 MTLC AST0 01S", "ZZ22 3704 0044 0532 0130 00"):
        for after in ("", ".", " BIC COBADEFFXXX", " EUR", " EUR 250", " A", " 12 EUR", " and more", "\nBIC X"):
            text = f"IBAN {number}{after}"
            assert pii.masked(text) == f"IBAN <account>{after}", text
    assert pii.masked("IBAN DE89370400440532013000EUR") == "IBAN <account>EUR"
    assert pii.masked("IBAN DE88 3704 0044 0532 0130 00 BIC") == "IBAN DE88 3704 0044 0532 0130 00 BIC"


def test_mask_keeps_rows_and_columns(spark):
    docs = documents(spark, [None, "", "a@b.org", "plain"])
    rows = {r.doc_id: r for r in pii.mask_personal_data(docs).collect()}
    assert [rows[i].text for i in range(4)] == [None, "", "<email>", "plain"]
    assert rows[0].fingerprint == "left as it is"
    spans = {r.doc_id: r.s for r in docs.select("doc_id", pii.personal_spans("text").alias("s")).collect()}
    assert spans[0] == [] and [tuple(s) for s in spans[2]] == [("email", 0, 7)]


def plain_counts(text):
    text = text or ""
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    counts = {}
    for window in windows:
        counts[window] = counts.get(window, 0) + 1
    repeated = {i + k for i, window in enumerate(windows) if counts[window] > 1 for k in range(3)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            len(lines) - len(set(lines)), len(repeated),
            len(words) < 50 or 100 * len(repeated) > 50 * len(words))


def test_quality_counts(spark):
    varied = " ".join(hashlib.md5(str(i).encode()).hexdigest() for i in range(300))
    passage = varied[:3000]
    texts = ODD_TEXTS + made_up_texts(3, 100) + [varied, passage + " " + passage + " " + varied]
    docs = documents(spark, texts)
    rows = {r.doc_id: r.q for r in docs.select("doc_id", quality.repetition("text").alias("q")).collect()}
    for i, text in enumerate(texts):
        q = rows[i]
        assert (q.n_words, q.word_chars, q.n_symbols, q.n_dup_lines, q.n_repeat_words,
                q.base_failed) == plain_counts(text), text
        assert not (q.base_failed and q.kept)
    assert rows[len(texts) - 2].kept and not rows[len(texts) - 1].kept
    kept = quality.keep_good_documents(docs)
    assert kept.columns == docs.columns and kept.count() == sum(q.kept for q in rows.values())
