"""Words of many texts at once, as byte positions and 64-bit fingerprints.

Texts arrive as Arrow string arrays.  Their bytes are read in place, a few
megabytes at a time, so a task's memory does not depend on how many texts a
batch holds; a single text longer than that is a piece of its own.

A fingerprint is a polynomial of random byte codes modulo 2**64, mixed at the
end.  A-Z have the codes of a-z, so words that differ only in the case of
these letters share a fingerprint.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PIECE_BYTES = 4 << 20
PIECE_TEXTS = 2048
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def mixed(x: np.ndarray) -> np.ndarray:
    """Each 64-bit value scrambled one to one (the finalizer of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _codes(separators: list[int]) -> np.ndarray:
    codes = mixed(np.arange(1, 257, dtype=np.uint64)) | np.uint64(1)
    codes[65:91] = codes[97:123]
    codes[separators] = 0
    return codes


#: Words between white space: ``[^\x20\x09-\x0D]+``.
SPACED = _codes([32, *range(9, 14)])
#: Words of digits, letters and everything beyond ASCII: ``[^\x00-\x2F\x3A-\x60\x7B-\x7F]+`` in lower case.
ALPHANUMERIC = _codes([*range(48), *range(58, 65), *range(91, 97), *range(123, 128)])
#: Words of letters and everything beyond ASCII: ``[^\x00-\x40\x5B-\x60\x7B-\x7F]+`` in lower case.
LETTERS = _codes([*range(65), *range(91, 97), *range(123, 128)])


class Words(NamedTuple):
    """Words in reading order.  ``first`` has each text's first word and, at its end, the number of words."""

    first: np.ndarray
    start: np.ndarray
    end: np.ndarray
    prints: np.ndarray

    def text_of(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def short_batches(batches: Iterator[pa.Array], rows: int = 512) -> Iterator[pa.Array]:
    """The same values in smaller arrays, so that results leave a worker as they are made."""
    for batch in batches:
        for at in range(0, len(batch), rows):
            yield batch.slice(at, rows)


def pieces(texts: pa.Array, size: int = PIECE_BYTES) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Consecutive texts as (bytes, offsets of the texts in them); null is an empty text."""
    for begin in range(0, len(texts), PIECE_TEXTS):
        part = pc.fill_null(texts.slice(begin, PIECE_TEXTS), "").cast(pa.large_string())
        offsets = np.frombuffer(part.buffers()[1], np.int64)[part.offset : part.offset + len(part) + 1]
        data = np.frombuffer(part.buffers()[2] or b"", np.uint8)
        at = 0
        while at < len(part):
            to = max(int(np.searchsorted(offsets, offsets[at] + size, side="right")) - 1, at + 1)
            yield data[offsets[at] : offsets[to]], offsets[at : to + 1] - offsets[at]
            at = to


_powers = np.ones(1, np.uint64)


def _factors(n: int) -> np.ndarray:
    global _powers
    if len(_powers) < n:
        steps = np.full(max(n, PIECE_BYTES // 4), _FACTOR)
        steps[0] = 1
        _powers = np.cumprod(steps, dtype=np.uint64)
    return _powers[:n]


def find_words(data: np.ndarray, offsets: np.ndarray, codes: np.ndarray) -> Words:
    """The words of each text; ``codes`` says which bytes belong to words."""
    inside = (codes != 0)[data]
    before, after = np.empty_like(inside), np.empty_like(inside)
    before[1:], after[:-1] = inside[:-1], inside[1:]
    filled = np.flatnonzero(np.diff(offsets))
    before[offsets[filled]] = False
    after[offsets[filled + 1] - 1] = False
    start, end = np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1
    first = np.searchsorted(start, offsets)
    if not len(start):
        return Words(first, start, end, np.empty(0, np.uint64))
    # The byte at position k of its word has factor k; separators have code 0.
    data, begins = data[start[0] :], start - start[0]
    place = np.arange(len(data)) - np.repeat(begins, np.diff(np.append(begins, len(data))))
    longest = int((end - start).max())
    terms = codes[data] * _factors(longest + 1)[np.minimum(place, longest)]
    return Words(first, start, end, mixed(np.add.reduceat(terms, begins)))


def runs(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of each ``length`` consecutive words of a text, and the text of each.

    A text with fewer words, but not none, gives its whole sequence as one.
    """
    counts = np.diff(words.first)
    text = words.text_of()
    factors = mixed(np.arange(1, length + 1, dtype=np.uint64)) | np.uint64(1)
    whole = np.flatnonzero(np.arange(len(text)) + length <= words.first[1:][text])
    short = np.flatnonzero((counts > 0) & (counts < length))
    total, rest = np.zeros(len(whole), np.uint64), counts[short].astype(np.uint64)
    for k in range(length):
        total += words.prints[whole + k] * factors[k]
        has = counts[short] > k
        rest[has] += words.prints[words.first[short[has]] + k] * factors[k]
    return mixed(np.append(total, rest)), np.append(text[whole], short)
