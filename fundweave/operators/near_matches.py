"""Pairs of similar short texts, such as misspelt names, found without comparing all pairs."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundweave.session import store_step


def name_and_city() -> Column:
    """First name, last name and city of a raw contact in lower case, one space between words."""
    parts = [F.coalesce(name, F.lit("")) for name in ("FirstName", "LastName", "MailingCity")]
    return F.lower(F.trim(F.regexp_replace(F.concat_ws(" ", *parts), " +", " ")))


#: Pieces are counted in so many buckets, which is enough to tell rare ones from common ones.
BUCKETS = 1 << 16


def bucket(pieces: np.ndarray) -> np.ndarray:
    return (pieces.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(48)).astype(np.int64)


def letter_pieces(texts: pa.Array, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct runs of three characters of each text as numbers, the rarest first, and how many each text has."""
    texts = texts.to_pylist()
    letters = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32).astype(np.int64)
    owner = np.repeat(np.arange(len(texts)), np.fromiter(map(len, texts), np.int64, len(texts)))
    pieces = letters[:-2] << 42 | letters[1:-1] << 21 | letters[2:]
    inside = owner[:-2] == owner[2:]
    pieces, owner = pieces[inside], owner[:-2][inside]
    order = np.lexsort((pieces, counts[bucket(pieces)], owner))
    pieces, owner = pieces[order], owner[order]
    new = np.ones(len(pieces), bool)
    new[1:] = (pieces[1:] != pieces[:-1]) | (owner[1:] != owner[:-1])
    return pieces[new], np.bincount(owner[new], minlength=len(texts))


#: Pairs of texts whose bits one step compares.
TILE = 1 << 18


def similar_pairs(records: DataFrame, least: float = 0.7, id_col: str = "id", text_col: str = "text",
                  block: int = 50_000) -> DataFrame:
    """(id, other_id, similarity) of every pair of ids whose texts' pieces overlap enough.

    A text's pieces are its distinct runs of three characters; similarity is the number of shared
    pieces over the number that either text has.  Texts that are similar enough share one of their
    rarest pieces, so only texts with such a piece in common are compared.  If more than ``block``
    texts may have a piece, they are dealt to blocks, and each two blocks are compared on their own.
    Equal texts are compared once and paired in the end.  Texts shorter than a piece, NULL
    included, match nothing.
    """
    if not 0.5 < least <= 1:
        raise ValueError("the least similarity must be over 0.5 and at most 1")
    rows = store_step(records.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
                      .where(F.length("text") >= 3), "text_rows")
    texts = store_step(rows.select("text").distinct().withColumn("text_id", F.monotonically_increasing_id()), "texts")
    counts = piece_counts(texts)

    def take_apart(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pieces, sizes = letter_pieces(batch["text"], counts)
            ends = pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32())
            yield pa.RecordBatch.from_pydict({
                "text_id": batch["text_id"], "pieces": pa.ListArray.from_arrays(ends, pa.array(pieces)),
                "texts": pa.ListArray.from_arrays(ends, pa.array(counts[bucket(pieces)]))})

    # Similar texts share at least this many pieces; room for the rounding of the product.
    needed = F.ceil(F.size("pieces") * least - 1e-9)
    rare = texts.mapInArrow(take_apart, "text_id long, pieces array<long>, texts array<long>").select(
        "text_id", "pieces", F.posexplode(F.slice("texts", F.lit(1), (F.size("pieces") - needed + 1).cast("int")))
        .alias("place", "texts")).where("texts > 1")
    blocks = F.ceil(F.col("texts") / block)
    cells = (rare.select("text_id", "pieces", "place", F.pmod("text_id", blocks).alias("own"),
                         F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)).alias("other"))
             .select("text_id", "pieces", "place", "own", F.get("pieces", F.col("place")).alias("key"),
                     F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high")))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for one, other, similarity in similar_sets(pa.Table.from_batches(batches), counts, least):
            yield pa.RecordBatch.from_pydict({"a": one, "b": other, "similarity": similarity})

    similar = cells.groupBy("key", "low", "high").applyInArrow(compare, "a long, b long, similarity double")
    same = texts.select(F.col("text_id").alias("a"), F.col("text_id").alias("b"), F.lit(1.0).alias("similarity"))
    members = store_step(rows.join(texts, "text").select("id", "text_id"), "text_members")
    first, second = (members.select(F.col("id").alias(f"id_{side}"), F.col("text_id").alias(side)) for side in "ab")
    pairs = similar.unionByName(same).join(first, "a").join(second, "b")
    return (pairs.where((F.col("a") != F.col("b")) | (F.col("id_a") < F.col("id_b")))
            .select(F.least("id_a", "id_b").alias("id"), F.greatest("id_a", "id_b").alias("other_id"), "similarity"))


def piece_counts(texts: DataFrame) -> np.ndarray:
    """How many texts have the pieces of each bucket; the table is equally small for any number of texts."""
    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            pieces, _ = letter_pieces(batch["text"], found)
            found += np.bincount(bucket(pieces), minlength=BUCKETS)
        some = np.flatnonzero(found)
        yield pa.RecordBatch.from_pydict({"bucket": some, "texts": found[some]})

    total = texts.mapInArrow(tally, "bucket long, texts long").groupBy("bucket").agg(F.sum("texts").alias("texts"))
    counts = np.zeros(BUCKETS, np.int64)
    for row in total.collect():
        counts[row["bucket"]] = row["texts"]
    return counts


def similar_sets(table: pa.Table, counts: np.ndarray,
                 least: float) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Similar texts among those that have one piece, each pair only where that is the rarest that both have.

    ``place`` is the piece's place among a text's pieces, which ascend by rarity.  Texts of one block
    (``own``) are compared with those of the other, or with each other if there is only one.
    """
    sizes = table["pieces"].combine_chunks().value_lengths().to_numpy()
    order = np.argsort(sizes, kind="stable")
    table, sizes = table.take(order), sizes[order].astype(np.int64)
    ids, places, own = (table[c].to_numpy() for c in ("text_id", "place", "own"))
    pieces, numbers = np.unique(table["pieces"].combine_chunks().flatten().to_numpy(), return_inverse=True)
    by_rarity = np.empty(len(pieces), np.int64)
    by_rarity[np.lexsort((pieces, counts[bucket(pieces)]))] = np.arange(len(pieces))
    numbers = by_rarity[numbers]
    # One row per text; what is left of a row is filled with numbers that no piece has.
    column = np.arange(sizes[-1])
    sets = np.tile((len(numbers) + column).astype(np.int32), (len(ids), 1))
    filled = column < sizes[:, None]
    sets[filled] = numbers
    # One bit per piece, set if an odd number of pieces fall on it: two texts differ in at least as
    # many pieces as their bits differ.
    bits = [np.bitwise_xor.reduce(np.where(filled, np.uint64(1) << (slot % 64).astype(np.uint64), np.uint64(0)), axis=1)
            for slot in (sets, sets // 64 + sets * 5)]
    differ = (1 - least) / (1 + least)
    # The shorter of two texts shares more of its pieces, so the first shared one stands further ahead.
    ahead = places <= sizes - np.ceil(sizes * (1 - differ) - 1e-9)
    low, high = table["low"][0].as_py(), table["high"][0].as_py()
    for block, other in {(low, high), (high, low)}:
        shorter, longer = np.flatnonzero(ahead & (own == block)), np.flatnonzero(own == other)
        start = 0
        while start < len(shorter):
            begin = np.searchsorted(sizes[longer], sizes[shorter[start]])
            x = shorter[start:start + max(1, TILE // max(1, len(longer) - begin))]
            start += len(x)
            y = longer[begin:np.searchsorted(sizes[longer], sizes[x[-1]] / least + 1e-9, "right")]
            if not len(y):
                continue
            most = np.minimum((sizes[x[-1]] + sizes[y]) * differ + 1e-9, 64).astype(np.uint8)
            near = np.flatnonzero(np.bitwise_count(bits[0][x, None] ^ bits[0][y]) <= most)
            x, y, most = x[near // len(y)], y[near % len(y)], most[near % len(y)]
            near = (np.bitwise_count(bits[1][x] ^ bits[1][y]) <= most) & (
                (sizes[x] < sizes[y]) | (sizes[x] == sizes[y]) & (ids[x] < ids[y]))
            x, y = x[near], y[near]
            if not len(x):
                continue
            width = sizes[y].max()
            both = np.sort(np.concatenate([sets[x, :width], sets[y, :width]], axis=1), axis=1)
            twice = both[:, 1:] == both[:, :-1]
            common = np.count_nonzero(twice, axis=1) - (width - sizes[y])
            similarity = common / (sizes[x] + sizes[y] - common)
            # The first number that stands twice is the rarest shared piece.
            first = both[np.arange(len(x)), twice.argmax(axis=1)]
            good = (similarity >= least) & (first == sets[x, places[x]])
            yield ids[x[good]], ids[y[good]], similarity[good]
