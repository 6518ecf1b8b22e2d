"""Benchmark passages in documents, by Wu-Manber search for many patterns at once.

The symbols of the search are words.  Every run of ``window`` words of a
benchmark item is a pattern.  A shift table says for each block of two words
how far a pattern's end can lie beyond it at least, so most positions are never looked at;
where the shift is 0, the block selects a bucket of patterns that end in it,
and comparing all their words confirms an occurrence.

The search runs over all texts of a piece in parallel lanes, each over its own
stretch of the words.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skywatts.llm.words import ALPHANUMERIC, find_words, mixed, pieces

WINDOW = 10
#: Characters of benchmark text that are searched for at once; a larger benchmark takes more passes.
BLOCK_CHARS = 16_000_000
_LANE = 512


class Patterns(NamedTuple):
    """Patterns of one length with their search tables, sorted by their last block."""

    words: np.ndarray
    last: np.ndarray
    shift: np.ndarray
    owner_first: np.ndarray
    owners: np.ndarray


def _blocks(words: np.ndarray, end: np.ndarray, size: int) -> np.ndarray:
    """The block of ``size`` words (1 or 2) that ends at each position."""
    return mixed(words[end] + words[end - 1] * np.uint64(3)) if size == 2 else words[end]


def build_patterns(texts: pa.Array, window: int = WINDOW) -> list[Patterns]:
    """The windows of these items, one table for each length that occurs; owners are the items' positions."""
    found: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {}
    base = 0
    for data, offsets in pieces(texts):
        words = find_words(data, offsets, ALPHANUMERIC)
        counts = np.diff(words.first)
        for length in np.unique(np.minimum(counts[counts > 0], window)):
            items = np.flatnonzero(counts == length if length < window else counts >= window)
            each = counts[items] - length + 1
            start = np.repeat(words.first[items] - np.append(0, np.cumsum(each)[:-1]), each) + np.arange(each.sum())
            rows = words.prints[start[:, None] + np.arange(length)]
            found.setdefault(int(length), []).append((rows, np.repeat(items + base, each)))
        base += len(counts)
    return [_tables(length, *map(np.concatenate, zip(*parts, strict=True))) for length, parts in sorted(found.items())]


def _tables(length: int, rows: np.ndarray, owner: np.ndarray) -> Patterns:
    rows, which = np.unique(rows, axis=0, return_inverse=True)
    size = min(2, length)
    last = _blocks(rows.T, np.array(length - 1), size)
    order = np.argsort(last, kind="stable")
    place = np.empty_like(order)
    place[order] = np.arange(len(order))
    pairs = np.unique(np.stack([place[which.ravel()], owner], axis=1), axis=0)
    bits = max(16, int(np.ceil(np.log2(8 * rows.size))))
    shift = np.full(1 << bits, length - size + 1, np.uint8)
    for end in range(size - 1, length):
        slots = (_blocks(rows.T, np.array(end), size) >> np.uint64(64 - bits)).astype(np.int64)
        shift[slots] = np.minimum(shift[slots], length - 1 - end)
    first = np.searchsorted(pairs[:, 0], np.arange(len(rows) + 1))
    return Patterns(rows[order], last[order], shift, first, pairs[:, 1])


def occurrences(words: np.ndarray, patterns: Patterns) -> tuple[np.ndarray, np.ndarray]:
    """(first word, pattern) of every place where a pattern's words stand consecutively."""
    length = patterns.words.shape[1]
    size = min(2, length)
    drop = np.uint64(64 - (len(patterns.shift).bit_length() - 1))
    at = np.arange(0, len(words), _LANE)
    stop = np.minimum(at + _LANE, len(words))
    at[:1] = length - 1
    starts, which = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    while True:
        going = at < stop
        at, stop = at[going], stop[going]
        if not len(at):
            return np.concatenate(starts), np.concatenate(which)
        blocks = _blocks(words, at, size)
        shift = patterns.shift[(blocks >> drop).astype(np.int64)]
        ends, own = at[shift == 0], blocks[shift == 0]
        first, after = np.searchsorted(patterns.last, own), np.searchsorted(patterns.last, own, side="right")
        while len(ends := ends[first < after]):
            first, after = first[first < after], after[first < after]
            same = (words[ends[:, None] + np.arange(1 - length, 1)] == patterns.words[first]).all(axis=1)
            starts.append(ends[same] - length + 1)
            which.append(first[same])
            first = first + 1
        at = at + np.maximum(shift, 1)


_HIT = "struct<n_words:long,n_hit:long,items:array<string>,starts:array<int>,ends:array<int>>"


def _finder(patterns: object, names: list[str | None]) -> Callable[..., Column]:
    """Column function: (text, earlier result) to the result with this block's passages added."""

    @F.arrow_udf(_HIT)
    def find(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        tables = patterns.value
        for texts, before in batches:
            rows, at = [], 0
            for data, offsets in pieces(texts):
                rows += _passages(find_words(data, offsets, ALPHANUMERIC), tables, names, before, at)
                at += len(offsets) - 1
            yield pa.array(rows, pa.struct([("n_words", pa.int64()), ("n_hit", pa.int64()), ("items", pa.list_(pa.string())), ("starts", pa.list_(pa.int32())), ("ends", pa.list_(pa.int32()))]))

    return find


def _passages(words, tables: list[Patterns], names: list[str | None], before: pa.Array, at: int) -> list[dict]:
    counts = np.diff(words.first)
    text = words.text_of()
    hits: dict[int, tuple[list, set]] = {}
    for patterns in tables:
        start, which = occurrences(words.prints, patterns)
        length = patterns.words.shape[1]
        inside = text[start] == text[start + length - 1]
        start, which = start[inside], which[inside]
        order = np.lexsort((start, text[start]))
        start, which = start[order], which[order]
        found, first = np.unique(text[start], return_index=True)
        for t, own, used in zip(found, np.split(start, first[1:]), np.split(which, first[1:]), strict=False):
            spans, items = hits.setdefault(int(t), ([], set()))
            spans += [(int(s), int(s) + length) for s in own - words.first[t]]
            for p in set(used.tolist()):
                items.update(patterns.owners[patterns.owner_first[p] : patterns.owner_first[p + 1]].tolist())
    rows = [{"n_words": int(n), "n_hit": 0, "items": [], "starts": [], "ends": []} for n in counts]
    for t, row in enumerate(rows):
        earlier = before[at + t]
        spans, items = hits.get(t, ([], set()))
        known = earlier.as_py() if earlier.is_valid else None
        if known:
            spans = spans + list(zip(known["starts"], known["ends"], strict=True))
        if spans:
            joined: list[list[int]] = []
            for s, e in sorted(spans):
                if joined and s <= joined[-1][1]:
                    joined[-1][1] = max(joined[-1][1], e)
                else:
                    joined.append([s, e])
            row["starts"], row["ends"] = [s for s, _ in joined], [e for _, e in joined]
            row["n_hit"] = sum(e - s for s, e in joined)
            row["items"] = sorted({names[i] for i in items if names[i] is not None} | set(known["items"] if known else ()))
    return rows


def _item_blocks(items: DataFrame, block_chars: int) -> Iterator[tuple[list[str | None], list[str]]]:
    """Names and texts of the items, in blocks of bounded size."""
    names, texts, size = [], [], 0
    for name, text in items.toLocalIterator():
        names.append(name)
        texts.append(text)
        size += len(text)
        if size >= block_chars:
            yield names, texts
            names, texts, size = [], [], 0
    if names:
        yield names, texts


def benchmark_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    text_column: str = "text",
    item_column: str = "item_id",
    item_text_column: str = "text",
    window: int = WINDOW,
    result: str = "benchmark",
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """``docs`` with a struct column ``result`` about the benchmark passages in each text.

    Words are runs of digits, letters and characters beyond ASCII, A-Z in lower
    case.  A passage is any occurrence of ``window`` consecutive words of an item, or of a
    shorter item as a whole.  The struct has ``n_words``, ``n_hit`` (words inside passages),
    ``items`` (ids of the items with passages, as sorted text; an item without an id counts in
    ``n_hit`` but isn't listed)
    and ``starts`` and ``ends`` (word positions of the joined passages).

    Null and empty texts have no words; an empty benchmark hits nothing.  All rows and
    columns of ``docs`` stay, except that a column named like ``result`` is replaced.

    The benchmark is broadcast in blocks of about ``block_chars`` characters.  After
    each block but the last, the documents are checkpointed, so tasks hold one block at a time.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col(item_column).cast("string"), F.coalesce(item_text_column, F.lit("")))
    found = docs.withColumn(result, F.lit(None).cast(_HIT))
    blocks = 0
    for names, texts in _item_blocks(items, block_chars):
        found = found.checkpoint() if blocks else found
        patterns = spark.sparkContext.broadcast(build_patterns(pa.array(texts, pa.string()), window))
        found = found.withColumn(result, _finder(patterns, names)(text_column, result))
        blocks += 1
    if not blocks:
        none = spark.sparkContext.broadcast([])
        found = found.withColumn(result, _finder(none, [])(text_column, result))
    return found
