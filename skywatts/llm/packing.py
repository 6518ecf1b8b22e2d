"""Packs tokenized documents into training sequences, in order and with little padding.

The documents of a task follow each other as one row of tokens, and sequences are windows
on it.  Windows may end where a document or a sentence does, and elsewhere only
where no such place is near.  Dynamic programming chooses the ends: a sequence costs
its padding, and each cut through a document costs a penalty.  The cheapest beginning of a
window that ends here is the least of a sliding range, which a queue with ascending costs
keeps at its front, so the work is in proportion to the places.

Tokens beyond the last window of a block wait for the next block, so only a task's end can leave a
short sequence.  There, any place may be cut.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skywatts.llm.byte_pairs import Vocabulary, _byte_signs, _encoded, _Memory
from skywatts.llm.words import short_batches

#: Costs in tokens of padding: of each sequence, of a cut between sentences and of one within a sentence.
SEQUENCE, BETWEEN, WITHIN = 16, 8, 32
#: A longer run of tokens without a sentence's end may be cut each time it reaches this length.
STRETCH = 64
#: Tokens that are packed at a time.
BLOCK_TOKENS = 1 << 20


class LibraryVocabulary(Vocabulary):
    """A vocabulary whose new words are encoded by the model of the ``tokenizers`` library."""

    def encode_words(self, words: list[str]) -> list[list[int]]:
        if not words:
            return []
        signs = {byte: sign for sign, byte in _byte_signs().items()}
        tokenize = self._library.model.tokenize
        # Byte 255 is in no UTF-8 text, so all words are translated at once with it between them.
        written = b"\xff".join(map(str.encode, words)).decode("latin-1").translate(signs).split(signs[255])
        return [[token.id for token in tokenize(word)] for word in written]

    @cached_property
    def memory(self) -> _Memory:
        """The words that a worker process has met, in all of its tasks."""
        return _Memory(self)


class Sentences:
    """Where sentences end in a row of tokens: at line ends, and at stops in front of white space."""

    def __init__(self, tokens: list[bytes]) -> None:
        closed = [token.rstrip(b" \"')]}") for token in tokens]
        self.stop = np.array([token.endswith((b".", b"!", b"?")) for token in closed])
        self.line = np.array([b"\n" in token or token.endswith(("。".encode(), "！".encode(), "？".encode())) for token in tokens])
        self.space = np.array([token[:1].isspace() for token in tokens])

    def ends(self, ids: np.ndarray) -> np.ndarray:
        """The positions behind the last token of each sentence."""
        after = np.append(self.space[ids[1:]], True) if len(ids) else np.empty(0, bool)
        return np.flatnonzero(self.line[ids] | (self.stop[ids] & after)) + 1


def places(documents: np.ndarray, sentences: np.ndarray, tokens: int, anywhere: int) -> tuple[np.ndarray, np.ndarray]:
    """Ascending positions from 0 to ``tokens`` where a window may end, and the penalty for a cut at each.

    ``documents`` and ``sentences`` are the ends of these; every position from ``anywhere`` on is one.
    """
    penalty = np.full(tokens + 1, -1)
    penalty[max(anywhere, 0) :] = WITHIN
    penalty[sentences] = BETWEEN
    penalty[documents] = penalty[0] = 0
    found = np.flatnonzero(penalty >= 0)
    more = (np.diff(found) - 1) // STRETCH
    steps = np.arange(more.sum()) - np.repeat(np.cumsum(more) - more, more) + 1
    penalty[np.repeat(found[:-1], more) + steps * STRETCH] = WITHIN
    found = np.flatnonzero(penalty >= 0)
    return found, penalty[found]


def cheapest_cuts(at: np.ndarray, penalty: np.ndarray, length: int, to_end: bool) -> np.ndarray:
    """Where windows of at most ``length`` tokens begin and end so that padding and penalties are least.

    A window is padded to ``length`` unless it holds a power of two of tokens.  Neighbouring places are no
    further apart than ``length``.  Unless ``to_end``, the last cut is the cheapest within the last ``length`` tokens.
    """
    begins, ends = [], []
    for k in range((length - 1).bit_length()):
        begin = np.minimum(np.searchsorted(at, at - (1 << k)), len(at) - 1)
        exact = np.flatnonzero(at[begin] == at - (1 << k))
        begins.append(begin[exact])
        ends.append(exact)
    order = np.argsort(np.concatenate(ends), kind="stable")
    begins, ends = np.concatenate(begins)[order].tolist(), [*np.concatenate(ends)[order].tolist(), -1]

    place, penalty = at.tolist(), penalty.tolist()
    cost, back, short = [0] * len(place), [0] * len(place), 0
    key, queue = [0] * len(place), deque([0])
    for j in range(1, len(place)):
        while place[queue[0]] < place[j] - length:
            queue.popleft()
        back[j] = queue[0]
        least = key[queue[0]] + length - place[j]
        while ends[short] == j:
            if cost[begins[short]] < least:
                back[j] = begins[short]
                least = cost[back[j]]
            short += 1
        cost[j] = least + SEQUENCE + penalty[j]
        key[j] = cost[j] + place[j]
        while queue and key[queue[-1]] >= key[j]:
            queue.pop()
        queue.append(j)

    j = len(place) - 1
    if not to_end:
        first = int(np.searchsorted(at, at[-1] - length, side="right"))
        j = first + int(np.argmin(cost[first:]))
    cuts = [j]
    while j:
        j = back[j]
        cuts.append(j)
    return at[cuts[::-1]]


class _Waiting:
    """Documents whose tokens aren't all packed yet."""

    def __init__(self, names: pa.Array, ids: np.ndarray, ends: np.ndarray) -> None:
        self.names, self.ids, self.ends = names, ids, ends
        self.before = np.zeros(len(ends), np.int64)  # tokens of each document in earlier blocks

    def add(self, names: pa.Array, ids: np.ndarray, ends: np.ndarray) -> None:
        self.names = pa.concat_arrays([self.names, names])
        self.ends = np.append(self.ends, ends + len(self.ids))
        self.ids = np.append(self.ids, ids)
        self.before = np.append(self.before, np.zeros(len(ends), np.int64))

    def pack(self, sentences: Sentences, length: int, last: bool) -> tuple[int, list[pa.Array]]:
        """Takes out the next sequences: their number, and a column for each of the result's but the sequence's id."""
        tokens = len(self.ids)
        if not tokens:
            return 0, []
        at, penalty = places(self.ends, sentences.ends(self.ids), tokens, tokens - length if last else tokens)
        cuts = cheapest_cuts(at, penalty, length, last)
        starts = np.delete(np.append(0, self.ends), -1)
        borders = np.union1d(cuts, starts[starts < cuts[-1]])
        begin, size = borders[:-1], np.diff(borders)
        document = np.searchsorted(self.ends, begin, side="right")
        sequence = np.searchsorted(cuts, begin, side="right") - 1
        packed = pa.py_buffer(self.ids[: cuts[-1]].astype("<u4").tobytes())
        pieces = [
            self.names.take(pa.array(document)),
            begin - starts[document] + self.before[document],
            size,
            (self.ends - starts + self.before)[document],
            sequence,
            begin - cuts[sequence],
            pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(begin), [None, pa.py_buffer(borders * 4), packed]),
        ]
        done = int(np.searchsorted(self.ends, cuts[-1], side="right"))
        self.before[done : done + 1] += cuts[-1] - starts[done : done + 1]
        self.names, self.before = self.names.slice(done), self.before[done:]
        self.ids, self.ends = self.ids[cuts[-1] :], self.ends[done:] - cuts[-1]
        return len(cuts) - 1, pieces


def pack_documents(
    docs: DataFrame, vocabulary: str, id_column: str = "doc_id", text_column: str = "text", length: int = 2048, end_token: int = 1
) -> DataFrame:
    """Packs all documents into sequences of at most ``length`` tokens; returns one row per piece of a document.

    A document's tokens are those of its text and then ``end_token``; null and empty texts have only that.
    ``vocabulary`` is a file of the ``tokenizers`` library on the driver.  Columns: the document's id, ``start``
    (its tokens in front of the piece), ``length``, ``doc_tokens``, ``sequence_id``, ``offset`` (where the piece stands in the
    sequence) and ``tokens`` (the piece's ids as little-endian unsigned 32-bit integers).

    Every token is in exactly one piece, also of rows that repeat or have a null id.  Documents keep the order of ``docs``
    within each of its partitions; sequences don't reach across partitions, and their ids depend on these.  Other columns are ignored.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(LibraryVocabulary(vocabulary))
    named = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memory, sentences = shared.value.memory, Sentences(shared.value.bytes)
        number, waiting = TaskContext.get().partitionId() << 33, None

        def packed(last: bool) -> Iterator[pa.RecordBatch]:
            nonlocal number
            made, columns = waiting.pack(sentences, length, last)
            if made:
                columns[4] = columns[4] + number
                number += made
                columns[6] = columns[6].cast(pa.binary())
                yield pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns], names)

        for batch in batches:
            for part in short_batches([batch]):
                found = _encoded(part.column(1), memory)
                sizes = np.diff(found.offsets.to_numpy()).astype(np.int64)
                ids = np.insert(found.values.to_numpy(), np.cumsum(sizes), end_token)
                ends = np.cumsum(sizes + 1)
                if waiting is None:
                    waiting = _Waiting(part.column(0), ids, ends)
                else:
                    waiting.add(part.column(0), ids, ends)
                if len(waiting.ids) > BLOCK_TOKENS:
                    yield from packed(False)
        if waiting is not None:
            yield from packed(True)

    names = ["id", "start", "length", "doc_tokens", "sequence_id", "offset", "tokens"]
    kind = named.schema["id"].dataType.simpleString()
    pieces = named.mapInArrow(pack, f"id {kind}, start long, length long, doc_tokens long, sequence_id long, offset long, tokens binary")
    return pieces.withColumnRenamed("id", id_column)
