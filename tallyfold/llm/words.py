"""Words and word shingles of whole texts as 64-bit hashes, for use inside Arrow tasks.

A word is a maximal run of characters other than the ASCII white space
characters (space, tab, line feed, vertical tab, form feed, carriage return).
Those bytes never occur inside a multi-byte UTF-8 character, so texts are
split as bytes, which also accepts text that isn't valid UTF-8.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash

_STEP = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xBF58476D1CE4E5B9)


def text_bytes(column: pa.Array | pa.ChunkedArray) -> Iterator[bytes | None]:
    """The UTF-8 bytes of each text of an Arrow string column, one at a time."""
    for value in column.cast(pa.binary()):
        yield value.as_py()


def hash_words(words: list[bytes]) -> np.ndarray:
    """A 64-bit hash for each word."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    values = (values ^ (values >> np.uint64(30))) * _MIX
    return values ^ (values >> np.uint64(31))


def windows(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash for each run of ``length`` consecutive words, in order."""
    count = len(hashes) - length + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    out = hashes[:count].copy()
    for shift in range(1, length):
        out = mix(out * _STEP + hashes[shift : shift + count])
    return out


def shingle_set(text: bytes | None, length: int) -> np.ndarray:
    """The sorted distinct shingle hashes of a text, after lower-casing A-Z.

    A text with fewer than ``length`` words has its whole word sequence as
    its only shingle; one without words (or a null) has none.
    """
    words = (text or b"").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    return np.unique(windows(hash_words(words), min(length, len(words))))
