"""Quality rules on repetition, for filtering documents."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundweave.llm.words import character_counts, text_bytes

SYMBOLS = b"#*$%&|<>"
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
REPORT = pa.struct([
    ("n_words", pa.int64()), ("word_chars", pa.int64()), ("n_symbols", pa.int64()),
    ("n_dup_lines", pa.int64()), ("n_repeat_words", pa.int64()),
    ("dup_line_share", pa.float64()), ("dup_ngram_share", pa.float64()),
    ("base_failed", pa.bool_()), ("kept", pa.bool_())])
REPORT_DDL = ("struct<n_words:long,word_chars:long,n_symbols:long,n_dup_lines:long,"
              "n_repeat_words:long,dup_line_share:double,dup_ngram_share:double,"
              "base_failed:boolean,kept:boolean>")


@dataclass(frozen=True)
class RepetitionLimits:
    """Largest shares of a text's word characters that may lie in repeated passages.

    ``ngrams`` maps a length in words to the share allowed inside n-grams of that length
    that occur more than once; ``lines`` is the share allowed in repeats of earlier lines.
    """

    min_words: int = 50
    repeat_words_percent: int = 50
    lines: float = 0.30
    ngrams: tuple[tuple[int, float], ...] = ((5, 0.40), (7, 0.40), (10, 0.40))


def repeated_words(hashes: np.ndarray, length: int) -> np.ndarray:
    """Which words lie in a window of ``length`` words that occurs twice or more.

    ``hashes`` are the rolling hashes of the windows by start; the first occurrence counts.
    """
    inside = np.zeros(len(hashes) + length - 1, bool)
    if len(hashes) < 2:
        return inside
    ordered = np.sort(hashes)
    repeated = ordered[1:][ordered[1:] == ordered[:-1]]
    if len(repeated):
        repeated = repeated[np.concatenate(([True], repeated[1:] != repeated[:-1]))]
        at = np.minimum(np.searchsorted(repeated, hashes), len(repeated) - 1)
        starts = repeated[at] == hashes
        for i in range(length):
            inside[i:i + len(hashes)] |= starts
    return inside


def repetition_report(text: bytes, limits: RepetitionLimits) -> tuple:
    """The fields of ``REPORT`` for one UTF-8 text."""
    words = text.split()
    n = len(words)
    chars = character_counts(words) if n else np.zeros(0, np.int64)
    total = int(chars.sum())
    symbols = len(text) - len(text.translate(None, SYMBOLS))

    seen, dup_lines, dup_line_chars = set(), 0, 0
    for line in text.split(b"\n") if n else ():
        if line in seen:
            dup_lines += 1
            dup_line_chars += int(character_counts(line.split()).sum())
        elif line.strip():
            seen.add(line)

    repeat_words, worst, over = 0, 0.0, False
    wanted = dict(limits.ngrams)
    word_hash = np.fromiter(map(hash, words), np.int64, n).view(np.uint64)
    rolling = word_hash
    for length in range(2, max(3, *wanted) + 1):
        if n < length:
            break
        rolling = rolling[:-1] * MULTIPLIER + word_hash[length - 1:]
        if length == 3:
            repeat_words = int(repeated_words(rolling, length).sum())
        if length in wanted:
            share = float(chars[repeated_words(rolling, length)].sum()) / total
            worst, over = max(worst, share), over or share > wanted[length]

    line_share = dup_line_chars / total if total else 0.0
    failed = n < limits.min_words or 100 * repeat_words > limits.repeat_words_percent * n
    return (n, total, symbols, dup_lines, repeat_words, line_share, worst, failed,
            not (failed or over or line_share > limits.lines))


def repetition(column: Column | str, limits: RepetitionLimits = RepetitionLimits()) -> Column:
    """A struct column with word, symbol and repetition measures of a text and the verdict.

    A NULL or empty text has no words, so it fails.  ``kept`` is false if the text has too
    few words, too many words in repeated three-word windows, or too large a share of its
    characters inside repeated lines or repeated longer n-grams.
    """
    @F.arrow_udf(REPORT_DDL)
    def report(texts: pa.Array) -> pa.Array:
        rows = [repetition_report(text, limits) for text in text_bytes(texts)]
        columns = zip(*rows) if rows else [[] for _ in REPORT]
        return pa.StructArray.from_arrays(
            [pa.array(list(values), field.type) for values, field in zip(columns, REPORT)],
            fields=list(REPORT))

    return report(column)


def keep_good_documents(docs: DataFrame, text_col: str = "text",
                        limits: RepetitionLimits = RepetitionLimits()) -> DataFrame:
    """The rows of ``docs`` whose text passes the repetition rules, all columns unchanged."""
    return docs.where(repetition(F.col(text_col), limits)["kept"])
