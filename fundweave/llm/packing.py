"""Fixed-length training sequences packed from tokenized documents.

Every task packs the documents it reads, one after the other, with the sum-of-squares rule:
a document goes to the fill level that leaves the smallest sum of squared counts of
partially filled windows.  That keeps windows of every level at hand, so later documents
find one they complete.  No shuffle is needed, and a task that is run again gives the same
sequences.
"""

from __future__ import annotations

import re
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

END_OF_DOCUMENT = 1
#: Windows kept open at a time; beyond it their documents are joined into full windows.
OPEN_WINDOWS = 4096
PIECES_DDL = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
              "sequence_id long, offset long")


#: Letters of western European languages, then ASCII punctuation without apostrophes, which may start a contraction,
#: and without "<", which may start a special token.
PLAIN_WORD = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:;=>?@\[-`{-~]*)")
BYTES_AS_LETTERS = ByteLevel(add_prefix_space=False, use_regex=False)


class WordTokenizer:
    """Token ids of texts, by a tokenizer whose tokens never span white space.

    Each distinct word is tokenized once and remembered; the memory is emptied when it holds
    ``capacity`` words.  Ids are kept as little-endian 32-bit integers.
    """

    def __init__(self, path: str, capacity: int = 1_000_000):
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.known: dict[str, bytes] = {"": b""}
        self.capacity = capacity

    def encode(self, text: str) -> bytes:
        words = text.replace("\n", " ").split(" ")
        try:
            return b"".join(map(self.known.__getitem__, words))
        except KeyError:
            new = list(set(words).difference(self.known))
        fresh = dict(zip(new, map(self._encode_word, new)))
        found = b"".join([self.known[w] if w in self.known else fresh[w] for w in words])
        if len(self.known) + len(fresh) > self.capacity:
            self.known = {"": b""}
        self.known.update((w, ids) for w, ids in fresh.items() if len(w) < 64)
        return found

    def _encode_word(self, word: str) -> bytes:
        plain = PLAIN_WORD.fullmatch(word)
        if not plain:
            return array("I", self.tokenizer.encode(word, add_special_tokens=False).ids).tobytes()
        # Such a word needs no normalizing but lower case, and splits into its letters and its
        # punctuation, so the model takes the parts directly.
        letters, marks = plain.groups()
        found = self.known.get(letters) if marks else None
        if found is None:
            found = self._model_ids(letters.lower())
        return found + self._model_ids(marks) if marks else found

    def _model_ids(self, part: str) -> bytes:
        if not part.isascii():
            part = BYTES_AS_LETTERS.pre_tokenize_str(part)[0][0]
        return array("I", [token.id for token in self.model.tokenize(part)]).tobytes()


class Packer:
    """Places pieces of documents into windows of ``length`` tokens."""

    def __init__(self, length: int, first_sequence: int):
        self.length = length
        self.next_sequence = first_sequence
        self.counts = np.zeros(length + 1, np.int64)
        #: Open windows by fill level; each is a list of (doc, start, ids, doc_tokens).
        self.levels: list[list[list]] = [[] for _ in range(length + 1)]
        self.rows: list[tuple] = []

    def add(self, doc: int, ids: np.ndarray) -> None:
        """Cut off whole windows, then place the rest by the sum-of-squares rule."""
        total, whole = len(ids), len(ids) // self.length * self.length
        for start in range(0, whole, self.length):
            self._close([(doc, start, ids[start:start + self.length], total)])
        if whole < total:
            self._place((doc, whole, ids[whole:].copy(), total))

    def _place(self, piece: tuple) -> None:
        size = len(piece[2])
        # Moving a window from level h to h + size changes the sum of squares by
        # 2 * (counts[h + size] - counts[h] + 1); a new window by 2 * counts[size] + 1;
        # a window that becomes full leaves the sum.
        cost = 2 * (self.counts[size:] - self.counts[:self.length + 1 - size] + 1)
        cost[-1] -= 2 * self.counts[self.length] + 1
        cost[self.counts[:len(cost)] == 0] = np.iinfo(np.int64).max
        cost[0] = 2 * self.counts[size] + 1
        level = len(cost) - 1 - int(np.argmin(cost[::-1]))
        window = self.levels[level].pop() if level else []
        if level:
            self.counts[level] -= 1
        window.append(piece)
        if level + size == self.length:
            self._close(window)
            return
        self.levels[level + size].append(window)
        self.counts[level + size] += 1
        if self.counts.sum() >= OPEN_WINDOWS:
            self.join_open(keep_last=True)

    def join_open(self, keep_last: bool = False) -> None:
        """Join the open windows end to end and cut them into full ones.

        The tokens left over fill sequences whose lengths are powers of two, which need no
        padding, or with ``keep_last`` stay open for later documents.
        """
        waiting = [piece for level in reversed(self.levels) for window in level for piece in window]
        self.levels = [[] for _ in range(self.length + 1)]
        self.counts[:] = 0
        left, window, room = sum(len(piece[2]) for piece in waiting), [], 0
        for doc, start, ids, total in waiting:
            while len(ids):
                if not room:
                    room = self.length
                    if left < self.length and not keep_last:
                        room = 1 << (left.bit_length() - 1)
                part = ids[:room]
                window.append((doc, start, part, total))
                start, ids = start + len(part), ids[room:]
                room, left = room - len(part), left - len(part)
                if not room:
                    self._close(window)
                    window = []
        if window:
            level = self.length - room
            self.levels[level].append(window)
            self.counts[level] = 1

    def _close(self, window: list) -> None:
        offset = 0
        for doc, start, ids, total in window:
            self.rows.append((doc, start, len(ids), zlib.crc32(ids.tobytes()), total,
                              self.next_sequence, offset))
            offset += len(ids)
        self.next_sequence += 1

    def take_rows(self) -> pa.RecordBatch:
        rows, self.rows = self.rows, []
        names = [field.split()[0] for field in PIECES_DDL.split(", ")]
        columns = list(zip(*rows)) or [()] * len(names)
        return pa.record_batch([pa.array(column, pa.int64()) for column in columns], names=names)


def pack_documents(docs: DataFrame, tokenizer_path: str, length: int = 2048, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """One row per piece of a document: its place in the document and in its sequence.

    A document's tokens are its text's ids followed by ``END_OF_DOCUMENT``; a NULL text counts
    as empty, so it still gives one token.  Every token lies in exactly one piece.  Sequences
    hold ``length`` tokens, except for each task's last few, whose lengths are powers of two.
    ``ids_crc32`` is the checksum of the piece's ids as little-endian 32-bit integers.  The
    tokenizer file must be readable on every machine.  An empty table gives no rows.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _tokenizer(tokenizer_path)
        packer = Packer(length, TaskContext.get().partitionId() << 33)
        end = np.array([END_OF_DOCUMENT], "<u4").tobytes()
        for batch in batches:
            texts = batch.column(1)
            for doc, at in zip(batch.column(0).to_pylist(), range(len(texts))):
                packer.add(doc, np.frombuffer(words.encode(texts[at].as_py() or "") + end, "<u4"))
            yield packer.take_rows()
        packer.join_open()
        yield packer.take_rows()

    pieces = docs.select(F.col(id_col).cast("long"), F.col(text_col)).mapInArrow(pack, PIECES_DDL)
    return pieces.withColumnRenamed("doc_id", id_col)


_tokenizers: dict[str, WordTokenizer] = {}


def _tokenizer(path: str) -> WordTokenizer:
    """One tokenizer per worker process, so that words stay known between tasks."""
    if path not in _tokenizers:
        _tokenizers[path] = WordTokenizer(path)
    return _tokenizers[path]
