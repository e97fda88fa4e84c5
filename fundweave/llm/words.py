"""Words of UTF-8 texts, as the text jobs of this package count them."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def text_bytes(texts: pa.Array) -> list[bytes]:
    """The UTF-8 bytes of each text; empty for NULL.

    ``bytes.split()`` then separates words at exactly space, tab, line feed, vertical tab,
    form feed and carriage return, and leaves other Unicode white space inside a word.
    """
    return [b"" if text is None else text for text in texts.cast(pa.large_binary()).to_pylist()]


def character_counts(words: list[bytes]) -> np.ndarray:
    """Code points of each word."""
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    joined = b"".join(words)
    if joined.isascii():
        return sizes
    begins = np.concatenate(([0], np.cumsum((np.frombuffer(joined, np.uint8) & 0xC0) != 0x80)))
    ends = np.cumsum(sizes)
    return begins[ends] - begins[ends - sizes]
