"""Byte-level BPE ids of whole texts, encoding each distinct word of the corpus once.

Texts are split into words (the matches of the split pattern) in blocks of documents.  A
block keeps its documents as sequences of word numbers and sends only its distinct words
out.  Those are shuffled by a hash of the word, so that equal words of all blocks meet and
are encoded once, and their ids go back to the blocks, where every document is put together
again from its word numbers.  Words, numbers and ids travel in compressed lists.
"""

from __future__ import annotations

import base64
import json
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The split pattern of the vocabulary.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The same for Python, where ``\s`` would also match the four ASCII separators.
WORDS = regex.compile(PATTERN.replace(r"[^\s", r"[^\p{White_Space}").replace(r"\s", r"\p{White_Space}")
                      .replace(r"\S", r"\P{White_Space}"))
#: A space inside a run of white space; elsewhere a space always starts a new word.
INNER_SPACE = re.compile(r"\s (?:\s|\Z)")
BLOCK_CHARS = 6_000_000
#: Fewest and most parts that the distinct words are dealt to.
BUCKETS = (64, 65_536)
WORD_ROW = "block long, mark long, bucket int, numbers binary, words binary"
IDS_ROW = "block long, mark long, numbers binary, sizes binary, ids binary"
DOCS_ROW = "block long, mark long, doc long, numbers binary"


class Block:
    """Some documents as sequences of word numbers, and their distinct words."""

    def __init__(self):
        self.numbers: dict[str, int] = {}
        self.known: dict[str, bytes] = {}
        self.docs: list[tuple[int, bytes]] = []
        self.chars = 0
        self.mark = 0

    def _number(self, words: list[str]) -> bytes:
        numbers = self.numbers
        return b"".join([numbers.setdefault(w, len(numbers)).to_bytes(4, "little") for w in words])

    def _number_after_space(self, rest: str) -> bytes:
        """Word numbers of the stretch from a space to the next one."""
        words = [" " + rest] if rest.isalpha() else WORDS.findall(" " + rest)
        found = self._number(words)
        if len(rest) < 64:
            self.known[rest] = found
        return found

    def add(self, doc: int, text: str) -> None:
        if INNER_SPACE.search(text):
            found = self._number(WORDS.findall(text))
        else:
            first, *rests = text.split(" ")
            known, new = self.known, self._number_after_space
            found = self._number(WORDS.findall(first)) + b"".join(
                [known[r] if r in known else new(r) for r in rests])
        self.docs.append((doc, found))
        self.chars += len(text)
        self.mark = zlib.crc32(found, self.mark)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, Block]]:
    """Number the blocks of this task; the same input always gives the same blocks."""
    name, block = TaskContext.get().partitionId() << 24, Block()
    for batch in batches:
        texts = batch.column(1)
        for at, doc in enumerate(batch.column(0).to_pylist()):
            block.add(doc, texts[at].as_py() or "")
            if block.chars >= BLOCK_CHARS:
                yield name, block
                name, block = name + 1, Block()
    if block.docs:
        yield name, block


@lru_cache(maxsize=None)
def _compressor(level: int) -> zstandard.ZstdCompressor:
    """One compressor per process: each holds a large work space."""
    return zstandard.ZstdCompressor(level=level)


@lru_cache(maxsize=1)
def _decompressor() -> zstandard.ZstdDecompressor:
    return zstandard.ZstdDecompressor()


def pack_ints(values: np.ndarray) -> bytes:
    """Non-negative 32-bit integers, compressed.

    Bytes of equal weight lie together, so the mostly zero high bytes cost nothing.
    """
    planes = np.ascontiguousarray(values, "<u4").view(np.uint8).reshape(-1, 4).T
    return _compressor(1).compress(planes.tobytes())


def unpack_ints(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(_decompressor().decompress(packed), np.uint8)
    return np.ascontiguousarray(planes.reshape(4, -1).T).view("<u4").ravel().astype(np.int64)


def _batch(ddl: str, rows: list[tuple]) -> pa.RecordBatch:
    kinds = {"long": pa.int64(), "int": pa.int32(), "binary": pa.binary()}
    fields = [field.split() for field in ddl.split(", ")]
    columns = list(zip(*rows)) or [()] * len(fields)
    return pa.record_batch([pa.array(column, kinds[kind]) for column, (_, kind) in zip(columns, fields)],
                           names=[name for name, _ in fields])


def _distinct_words(batches, buckets: int):
    """A row per bucket of a block's distinct words; the bucket depends on the word alone."""
    for name, block in _blocks(batches):
        words = np.array(list(block.numbers), object)
        bucket = np.fromiter((zlib.crc32(w.encode()) % buckets for w in words), np.int64, len(words))
        order = np.argsort(bucket, kind="stable")
        ends = np.cumsum(np.bincount(bucket, minlength=buckets))
        rows = []
        for i, own in enumerate(np.split(order, ends[:-1])):
            if len(own):
                rows.append((name, block.mark, i, pack_ints(np.diff(own, prepend=0)),
                             _compressor(3).compress(json.dumps(words[own].tolist()).encode())))
        yield _batch(WORD_ROW, rows)


def _numbered_documents(batches):
    for name, block in _blocks(batches):
        yield _batch(DOCS_ROW, [(name, block.mark, doc, pack_ints(np.frombuffer(found, "<u4")))
                                for doc, found in block.docs])


@lru_cache(maxsize=2)
def load_ranks(path: str) -> dict[bytes, int]:
    """The vocabulary: token bytes in base64 and their id, one pair per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


@lru_cache(maxsize=2)
def load_encoding(path: str) -> tiktoken.Encoding:
    return tiktoken.Encoding("corpus", pat_str=PATTERN, mergeable_ranks=load_ranks(path), special_tokens={})


def encode_texts(docs: DataFrame, ranks_path: str, id_col: str = "doc_id", text_col: str = "text",
                 buckets: int | None = None) -> DataFrame:
    """(id, ids) per document: the ids of the whole text, without special tokens.

    A NULL or empty text has no ids, and an empty table gives no rows.  The ranks file must
    be readable on every machine.  ``docs`` is read twice and must give the same rows in the
    same order both times, as a stored table does; if it doesn't, the job fails.  A task
    holds the distinct words of one of the ``buckets`` at a time; unless their number is given,
    there are as many as blocks of documents, so that a bucket doesn't grow with the corpus.
    """
    if buckets is None:
        chars = docs.agg(F.sum(F.length(text_col))).first()[0] or 0
        buckets = min(max(chars // BLOCK_CHARS, BUCKETS[0]), BUCKETS[1])
    texts = docs.select(F.col(id_col).cast("long"), F.col(text_col))
    words = texts.mapInArrow(lambda batches: _distinct_words(batches, buckets), WORD_ROW)
    numbered = texts.mapInArrow(_numbered_documents, DOCS_ROW)

    def encode(batches):
        encoding, bucket, known = load_encoding(ranks_path), None, {}
        for batch in batches:
            rows = []
            for block, mark, own, numbers, packed in zip(*(column.to_pylist() for column in batch.columns)):
                if own != bucket:
                    bucket, known = own, {}
                ids = []
                for word in json.loads(_decompressor().decompress(packed)):
                    if word not in known:
                        known[word] = np.array(encoding.encode_ordinary(word), "<u4").tobytes()
                    ids.append(known[word])
                sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
                rows.append((block, mark, numbers, pack_ints(sizes),
                             pack_ints(np.frombuffer(b"".join(ids), "<u4"))))
            yield _batch(IDS_ROW, rows)

    encoded = words.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(encode, IDS_ROW)

    def reassemble(own_words: pa.Table, own_docs: pa.Table) -> pa.Table:
        lists = [[unpack_ints(x) for x in own_words[name].to_pylist()] for name in ("numbers", "sizes", "ids")]
        total = sum(map(len, lists[0]))
        sizes, starts = np.zeros(total, np.int64), np.zeros(total, np.int64)
        flat, begin = np.concatenate([*lists[2], np.zeros(0, np.int64)]).astype(np.int32), 0
        for steps, size, ids in zip(*lists):
            number = np.cumsum(steps)
            sizes[number] = size
            starts[number] = begin + np.cumsum(size) - size
            begin += len(ids)
        del lists
        batches = []
        for batch in own_docs.select(["doc", "numbers"]).to_batches(max_chunksize=500):
            parts = []
            for packed in batch.column(1):
                number = unpack_ints(packed.as_py())
                if len(number) and number.max() >= total:
                    raise RuntimeError("the documents changed between two reads; store them first")
                size = sizes[number]
                ends = np.cumsum(size)
                parts.append(flat[np.repeat(starts[number] - ends + size, size) + np.arange(size.sum())])
            offsets = np.cumsum([0, *map(len, parts)]).astype(np.int32)
            ids = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(parts), pa.int32()))
            batches.append(pa.record_batch([batch.column(0), ids], names=["doc", "ids"]))
        if not batches:
            raise RuntimeError("the documents changed between two reads; store them first")
        return pa.Table.from_batches(batches)

    keys = ("block", "mark")
    return (encoded.groupBy(*keys).cogroup(numbered.groupBy(*keys))
            .applyInArrow(reassemble, "doc long, ids array<int>").withColumnRenamed("doc", id_col))


def decode_ids(column: Column | str, ranks_path: str) -> Column:
    """The bytes that a column of id arrays stands for; ids outside the vocabulary are an error."""
    @F.arrow_udf("binary")
    def decode(lists: pa.Array) -> pa.Array:
        token = _token_bytes(ranks_path)
        return pa.array([None if ids is None else b"".join(map(token.__getitem__, ids.tolist()))
                         for ids in (x.values.to_numpy() if x.is_valid else None for x in lists)],
                        pa.binary())

    return decode(column)


@lru_cache(maxsize=2)
def _token_bytes(path: str) -> dict[int, bytes]:
    return {rank: token for token, rank in load_ranks(path).items()}
