"""Byte-level BPE: texts to token ids and back, equal to the ``tokenizers`` library.

Words are encoded by speculation.  Taking the longest token again and again
proposes a word's tokens.  A proposal is right exactly if no merge rule would
have joined the tokens on either side of any of its borders, and that is
tested for the borders of all new words at once.  Only words that fail are
merged rule by rule.
"""

from __future__ import annotations

import heapq
import json
import re
import unicodedata
from array import array
from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import cached_property
from itertools import accumulate, chain, count, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from skywatts.llm.words import short_batches

#: How the pre-tokenizer splits a text: contractions, letters, digits, other signs, white space.
WORD = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: The same for ASCII texts, for which the standard engine with plain ranges is faster.
ASCII_WORD = re.compile(r" ?(?:[A-Za-z]+|[0-9]+)|'(?:s|t|re|ve|m|ll|d)| ?[^\t-\r A-Za-z0-9]+|[\t-\r ]+(?![^\t-\r ])|[\t-\r ]+")
NEVER = np.int64(1) << 40
#: Words whose tokens a task remembers; it starts afresh beyond that.
REMEMBERED = 300_000
PIECE_CHARS = 1_000_000


def _byte_signs() -> dict[str, int]:
    """The characters that stand for the 256 bytes in the vocabulary file.

    Printable bytes stand for themselves; the others follow from U+0100 on.
    """
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}


class Vocabulary:
    """Tokens and merge rules of a ``tokenizers`` file with a byte-level BPE model.

    Tokens are kept as text with one character for each byte.
    """

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            self.source = file.read()
        parsed = json.loads(self.source)
        signs = _byte_signs()
        plain = lambda token: "".join(chr(signs[c]) for c in token)
        self.special = {t["content"]: t["id"] for t in parsed["added_tokens"]}
        ids = {plain(t): i for t, i in parsed["model"]["vocab"].items() if t not in self.special}
        count = max([*ids.values(), *self.special.values()]) + 1
        self.left, self.right = np.zeros(count, np.int64), np.zeros(count, np.int64)
        self.rank = np.full(count, -1)
        self.rules: dict[tuple[int, int], tuple[int, int]] = {}
        for rank, rule in enumerate(parsed["model"]["merges"]):
            a, b = map(plain, rule.split(" ") if isinstance(rule, str) else rule)
            token = ids[a + b]
            self.rules[ids[a], ids[b]] = rank, token
            self.left[token], self.right[token], self.rank[token] = ids[a], ids[b], rank
        pairs = np.array([[a << 32 | b, rank] for (a, b), (rank, _) in self.rules.items()], np.int64).reshape(-1, 2)
        self._pairs, self._ranks = pairs[np.argsort(pairs[:, 0])].T
        made = self.rank >= 0
        sound = ~made
        sound[made] = ~self.joined_across(self.left[made], self.right[made], 2 * self.rank[made])
        while (now := sound & sound[self.left] & sound[self.right] | ~made).sum() < sound.sum():
            sound = now
        # Tokens that no text leads to are never proposed.
        self.ids = {token: i for token, i in ids.items() if sound[i]}
        self.bytes = [b""] * count
        for token, i in ids.items():
            self.bytes[i] = token.encode("latin-1")
        for token, i in self.special.items():
            self.bytes[i] = token.encode()
        #: Tokens and their beginnings; a beginning that is no token has -1.
        self.beginnings = dict.fromkeys((t[:k] for t in self.ids for k in range(1, len(t))), -1) | self.ids

    def joined_across(self, a: np.ndarray, b: np.ndarray, until: np.ndarray | None = None) -> np.ndarray:
        """Whether merging would join text across the border of neighbouring tokens a and b.

        Goes back in time from the finished tokens: before the later of the two
        was made, one of its halves stood at the border, until the rank of that merge.
        A rule for the two tokens at the border that comes earlier joins them.  Of
        equal ranks, the one further left is first, so times are doubled ranks.
        """
        a, b, result, open_ = a.copy(), b.copy(), np.zeros(len(a), bool), np.arange(len(a))
        until = np.full(len(a), 2 * NEVER) if until is None else until.copy()
        while len(open_):
            x, y = a[open_], b[open_]
            key = x << 32 | y
            slot = np.minimum(np.searchsorted(self._pairs, key), len(self._pairs) - 1)
            joined = (self._pairs[slot] == key) & (2 * self._ranks[slot] < until[open_])
            result[open_[joined]] = True
            from_left = self.rank[x] > self.rank[y]
            until[open_] = np.where(from_left, 2 * self.rank[x], 2 * self.rank[y] + 1)
            a[open_], b[open_] = np.where(from_left, self.right[x], x), np.where(from_left, y, self.left[y])
            open_ = open_[~joined & (np.maximum(self.rank[x], self.rank[y]) >= 0)]
        return result

    def proposed(self, word: str) -> list[int]:
        """The longest token at each place."""
        if (whole := self.ids.get(word)) is not None:
            return [whole]
        tokens, at, end, get = [], 0, len(word), self.beginnings.get
        while at < end:
            token, after, to = -1, at, at + 1
            while to <= end and (longer := get(word[at:to])) is not None:
                if longer >= 0:
                    token, after = longer, to
                to += 1
            if token < 0:
                raise ValueError(f"the vocabulary has no token for byte {ord(word[at])}")
            tokens.append(token)
            at = after
        return tokens

    def merged(self, word: str) -> list[int]:
        """The tokens that the merge rules give, lowest rank first and leftmost among equals."""
        tokens = [self.ids[c] for c in word]
        after, before = [*range(1, len(tokens) + 1)], [*range(-1, len(tokens) - 1)]
        waiting = [(*rule, k, a, b) for k, (a, b) in enumerate(zip(tokens, tokens[1:], strict=False)) if (rule := self.rules.get((a, b)))]
        heapq.heapify(waiting)
        while waiting:
            _, token, k, a, b = heapq.heappop(waiting)
            n = after[k]
            if tokens[k] != a or n >= len(tokens) or tokens[n] != b:
                continue
            tokens[k], tokens[n], after[k] = token, -1, after[n]
            if after[k] < len(tokens):
                before[after[k]] = k
            for i in (before[k], k):
                if i >= 0 and (j := after[i]) < len(tokens) and (rule := self.rules.get((tokens[i], tokens[j]))):
                    heapq.heappush(waiting, (*rule, i, tokens[i], tokens[j]))
        return [t for t in tokens if t >= 0]

    def encode_words(self, words: list[str]) -> list[list[int]]:
        """Tokens of each word."""
        found = [self.proposed(word.encode().decode("latin-1")) for word in words]
        flat = np.fromiter((t for tokens in found for t in tokens), np.int64)
        word = np.repeat(np.arange(len(found)), [len(tokens) for tokens in found])
        borders = np.flatnonzero(word[1:] == word[:-1])
        pairs, which = np.unique(flat[borders] << 32 | flat[borders + 1], return_inverse=True)
        wrong = self.joined_across(pairs >> 32, pairs & 0xFFFFFFFF)[which]
        for k in np.unique(word[borders[wrong]]):
            found[k] = self.merged(words[k].encode().decode("latin-1"))
        return found

    @cached_property
    def _special_texts(self) -> regex.Pattern | None:
        longest_first = sorted(self.special, key=len, reverse=True)
        return regex.compile("(" + "|".join(map(regex.escape, longest_first)) + ")") if longest_first else None

    @cached_property
    def _library(self):
        from tokenizers import Tokenizer

        return Tokenizer.from_str(self.source)

    def split(self, text: str) -> list[str]:
        """The words of a text; a special token's text is a word of its own."""
        parts = self._special_texts.split(text) if self._special_texts else [text]
        if text.isascii():
            cut = ASCII_WORD.findall
        # Engines differ in which code points of newer Unicode versions are letters; the library decides.
        elif any(unicodedata.category(c) == "Cn" for c in set(text)):
            cut = lambda part: [part[a:b] for _, (a, b) in self._library.pre_tokenizer.pre_tokenize_str(part)]
        else:
            cut = WORD.findall
        return cut(text) if len(parts) == 1 else [w for k, part in enumerate(parts) for w in ([part] if k % 2 else cut(part))]


def gathered(values: np.ndarray, ends: np.ndarray, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The chosen segments of ``values`` one after another, and the end of each; segment k is ``ends[k]:ends[k + 1]``."""
    sizes = ends[which + 1] - ends[which]
    stops = np.cumsum(sizes)
    return values[np.arange(stops[-1] if len(stops) else 0) + np.repeat(ends[which] - stops + sizes, sizes)], stops


class _Memory:
    """Tokens of the words that a task has met."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.vocabulary = vocabulary
        self.clear()

    def clear(self) -> None:
        #: Each word's number; looking up a new word gives it the next one.
        self.known: defaultdict[str, int] = defaultdict(count().__next__)
        self.tokens, self.ends = array("i"), array("q", [0])
        for text in self.vocabulary.special:
            self.known[text]
        self.add([[token] for token in self.vocabulary.special.values()])

    def add(self, tokens: list[list[int]]) -> None:
        """Remember the tokens of the next words."""
        self.tokens.extend(chain.from_iterable(tokens))
        self.ends.extend(accumulate(map(len, tokens), initial=self.ends.pop()))

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of these texts one after another, and the end of each text."""
        if len(self.known) > REMEMBERED:
            self.clear()
        split = [self.vocabulary.split(text) for text in texts]
        which = np.fromiter(map(self.known.__getitem__, chain.from_iterable(split)), np.int64, sum(map(len, split)))
        new = list(islice(reversed(self.known), len(self.known) - len(self.ends) + 1))
        self.add(self.vocabulary.encode_words(new[::-1]))
        ids, stops = gathered(np.array(self.tokens, np.int32), np.array(self.ends), which)
        ends = np.append(0, stops)[np.cumsum([len(words) for words in split], dtype=np.int64)]
        return ids, ends


def _encoded(batch: pa.Array, memory: _Memory) -> pa.Array:
    ids, ends, texts, size = [np.empty(0, np.int32)], [np.zeros(1, np.int64)], [], 0
    for k, text in enumerate(batch):
        texts.append(text.as_py() or "")
        size += len(texts[-1])
        if size > PIECE_CHARS or k == len(batch) - 1:
            found, stops = memory.encode(texts)
            ids.append(found)
            ends.append(ends[-1][-1] + stops)
            texts, size = [], 0
    return pa.ListArray.from_arrays(pa.array(np.concatenate(ends), pa.int32()), pa.array(np.concatenate(ids)))


class _Texts:
    """The bytes of all tokens in a row."""

    def __init__(self, tokens: list[bytes]) -> None:
        self.values = np.frombuffer(b"".join(tokens), np.uint8)
        self.ends = np.append(0, np.cumsum([len(t) for t in tokens] + [0]))  # one more for what is no token

    def decode(self, batch: pa.Array) -> pa.Array:
        made = [pa.array([], pa.string())]
        for at in range(0, len(batch), 512):
            part, none = batch.slice(at, 512), len(self.ends) - 2
            ids = part.flatten().fill_null(none).to_numpy(zero_copy_only=False).astype(np.int64)
            data, stops = gathered(self.values, self.ends, np.where((ids >= 0) & (ids < none), ids, none))
            sizes = part.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
            bounds = np.append(0, stops)[np.append(0, np.cumsum(sizes, dtype=np.int64))]
            texts = pa.StringArray.from_buffers(len(part), pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(data))
            try:
                texts.validate(full=True)
            except pa.ArrowInvalid:
                texts = pa.array([bytes(data[a:b]).decode(errors="replace") for a, b in zip(bounds, bounds[1:], strict=False)], pa.string())
            made.append(pc.if_else(part.is_valid(), texts, pa.scalar(None, pa.string())))
        return pa.concat_arrays(made)


def encoder(spark: SparkSession, path: str) -> Callable[[Column | str], Column]:
    """Column function: text to its token ids, as the library's ``encode`` without added special tokens.

    The text of a special token becomes that token.  Null and empty texts give an
    empty array.  ``path`` is a vocabulary file on the driver; its tables are broadcast.
    """
    vocabulary = spark.sparkContext.broadcast(Vocabulary(path))

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        memory = _Memory(vocabulary.value)
        for batch in short_batches(batches):
            yield _encoded(batch, memory)

    return encode


def decoder(spark: SparkSession, path: str) -> Callable[[Column | str], Column]:
    """Column function: token ids to text, special tokens included.

    Null gives null.  Ids outside the vocabulary and null ids give nothing, bytes
    that aren't UTF-8 give U+FFFD.
    """
    tokens = spark.sparkContext.broadcast(Vocabulary(path).bytes)

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        texts = _Texts(tokens.value)
        for batch in short_batches(batches):
            yield texts.decode(batch)

    return decode


def round_trip(spark: SparkSession, path: str) -> Callable[[Column | str], Column]:
    """Column function: text to its ``ids`` as by ``encoder``, and the ``text`` decoded from them as by ``decoder``.

    Both run in one worker, so the ids don't go back and forth.
    """
    vocabulary = spark.sparkContext.broadcast(Vocabulary(path))

    @F.arrow_udf("struct<ids:array<int>,text:string>")
    def there_and_back(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        memory, texts = _Memory(vocabulary.value), _Texts(vocabulary.value.bytes)
        for batch in short_batches(batches):
            ids = _encoded(batch, memory)
            yield pa.StructArray.from_arrays([ids, texts.decode(ids)], ["ids", "text"])

    return there_and_back
