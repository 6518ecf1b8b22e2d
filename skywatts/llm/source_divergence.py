"""Audits how differently the sources of each language use its words.

Every source gives each word of its language a smoothed probability, and two sources differ by the
sum of these probabilities' differences over all words.  A probability depends only on how often the
word occurs in the source, its count level.  So it is enough to know, for two sources, how many words
have level a in one and level b in the other.

One-hot level products give these numbers for all sources at once: a block of words becomes a matrix with
a column for each source and level, and the matrix transposed and multiplied by itself holds
every joint table.  Each table is then priced with the differences between its levels' probabilities.  Blocks hold a
bounded number of words, products are cut into bounded tiles, and all numbers are whole and exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skywatts.llm.words import LETTERS, find_words, pieces
from skywatts.session import TemporaryTables

#: Probabilities are counted in units of one to this number.
UNITS = 1_000_000_000
#: Words in a block on average, and columns in a tile of the level matrix.
BLOCK_WORDS, TILE_COLUMNS = 1024, 2048
#: Bytes of text that are counted at a time.
PIECE_BYTES = 16 << 20

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def _spelled(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> pa.Array:
    """The words at these places, A-Z in lower case."""
    ends = np.append(0, np.cumsum(end - start))
    letters = _LOWER[data[np.arange(ends[-1]) + np.repeat(start - ends[:-1], end - start)]]
    return pa.LargeStringArray.from_buffers(len(start), pa.py_buffer(ends), pa.py_buffer(letters.tobytes())).cast(pa.string())


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each piece of text and each group of it, its words with their occurrences and documents."""
    for batch in batches:
        langs, sources = (pc.dictionary_encode(pc.fill_null(batch.column(k), "")) for k in (0, 1))
        group = langs.indices.to_numpy().astype(np.int64) * len(sources.dictionary) + sources.indices.to_numpy()
        done = 0
        for data, offsets in pieces(batch.column(2), PIECE_BYTES):
            words = find_words(data, offsets, LETTERS)
            text = words.text_of()
            _, place, word = np.unique(words.prints, return_index=True, return_inverse=True)
            kinds = max(len(place), 1)
            own, times = np.unique(text * kinds + word, return_counts=True)
            pairs, which = np.unique(group[done + own // kinds] * kinds + own % kinds, return_inverse=True)
            found, place = pairs // kinds, place[pairs % kinds]
            columns = [
                langs.dictionary.take(pa.array(found // len(sources.dictionary))),
                sources.dictionary.take(pa.array(found % len(sources.dictionary))),
                _spelled(data, words.start[place], words.end[place]),
                pa.array(np.bincount(which, times, len(pairs)).astype(np.int64)),
                pa.array(np.bincount(which, minlength=len(pairs))),
            ]
            done += len(offsets) - 1
            yield pa.RecordBatch.from_arrays(columns, ["lang", "source", "word", "count", "docs"])


def common_words(docs: DataFrame, min_documents: int) -> DataFrame:
    """Counts of each (lang, source, word) whose word is in at least ``min_documents`` documents of the language.

    ``lang_count`` is the word's count in the whole language.  Rows are summed per task and group first, so no
    word is frequent in the shuffle, and all that follows uses the same partitions.
    """
    counted = docs.mapInArrow(_count, "lang string, source string, word string, count long, docs long")
    counted = counted.repartition("lang", "word").groupBy("lang", "source", "word").agg(F.sum("count").alias("count"), F.sum("docs").alias("docs"))
    same = Window.partitionBy("lang", "word")
    counted = counted.withColumn("all_docs", F.sum("docs").over(same)).withColumn("lang_count", F.sum("count").over(same))
    return counted.where(F.col("all_docs") >= min_documents).select("lang", "source", "word", "count", "lang_count")


def _probability(count: str, total: str, words: str, prior: int) -> Column:
    """The smoothed probability in whole units, one at least; decimals keep the product exact."""
    above = f"cast({UNITS} as decimal(10)) * cast({count} + {prior} as decimal(20))"
    return F.expr(f"if({words} = 0, 0, 1 + {above} div cast({total} + {prior} * {words} as decimal(20)))")


def _tiles(sizes: np.ndarray) -> Iterator[tuple[int, int]]:
    """Runs of sources with no more than ``TILE_COLUMNS`` levels together, or a single source."""
    begin, columns = 0, 0
    for k, size in enumerate(sizes.tolist()):
        if k > begin and columns + size > TILE_COLUMNS:
            yield begin, k
            begin, columns = k, 0
        columns += size
    yield begin, len(sizes)


def level_differences(word: np.ndarray, source: np.ndarray, price: np.ndarray, absent: np.ndarray) -> np.ndarray:
    """For each two sources the sum over all words of how far their prices are apart.

    Word ``word[i]`` has ``price[i]`` in ``source[i]``, each pair once; a source without it has the price ``absent[source]``.
    """
    words, sources = int(word.max(initial=-1)) + 1, len(absent)
    keys = np.append(np.stack([np.arange(sources), absent]), np.stack([source, price]), axis=1)
    levels, column = np.unique(keys, axis=1, return_inverse=True)
    column = column.ravel()
    first = np.searchsorted(levels[0], np.arange(sources + 1))

    def one_hot(begin: int, end: int) -> np.ndarray:
        matrix = np.zeros((words, first[end] - first[begin]), np.float32)
        matrix[:, column[begin:end] - first[begin]] = 1
        here = (source >= begin) & (source < end)
        matrix[word[here], column[source[here]] - first[begin]] = 0
        matrix[word[here], column[sources:][here] - first[begin]] = 1
        return matrix

    result = np.zeros((sources, sources), np.int64)
    tiles = list(_tiles(np.diff(first)))
    for k, (a, a_end) in enumerate(tiles):
        left = one_hot(a, a_end)
        for b, b_end in tiles[k:]:
            # Sums of ones up to the number of words, which single precision holds exactly.
            joint = (left.T @ (left if a == b else one_hot(b, b_end))).astype(np.int64)
            joint *= np.abs(levels[1, first[a] : first[a_end], None] - levels[1, first[b] : first[b_end]])
            sums = np.add.reduceat(np.add.reduceat(joint, first[a:a_end] - first[a], axis=0), first[b:b_end] - first[b], axis=1)
            result[a:a_end, b:b_end] = sums
            result[b:b_end, a:a_end] = sums.T
    return result


def _compare(block: pa.Table) -> pa.Table:
    """All pairs of a block's sources; rows without a word give each source's price for absent words."""
    block = block.combine_chunks()
    heads = block.filter(pc.is_null(block["word"]))
    rows = block.filter(pc.is_valid(block["word"]))
    names, absent = heads["source"].combine_chunks(), heads["price"].to_numpy()
    source = pc.index_in(rows["source"], value_set=names).to_numpy()
    word = np.unique(rows["word"].to_numpy(), return_inverse=True)[1]
    sums = level_differences(word, source.astype(np.int64), rows["price"].to_numpy(), absent)
    a, b = np.nonzero(~np.eye(len(names), dtype=bool))
    lang = heads["lang"].combine_chunks().take(pa.array(np.zeros(len(a), np.int64)))
    return pa.Table.from_arrays([lang, names.take(pa.array(a)), names.take(pa.array(b)), pa.array(sums[a, b])], ["lang", "source", "item", "value"])


def source_divergence(docs: DataFrame, min_documents: int = 30, prior: int = 5, top: int = 50) -> DataFrame:
    """Compares the sources of each language by the words that ``min_documents`` or more documents of it have.

    ``docs`` has ``text``, ``lang`` and ``source``; null counts as an empty string in each, and other columns are ignored.
    Words are runs of letters and characters beyond ASCII, with A-Z in lower case.  A word's probability in a source
    is its count plus ``prior``, over the source's sum of these, in units of one to 1,000,000,000.

    Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``.  Rows of part ``pair`` have each other source of
    the language and the sum of differences to it.  Rows of part ``term`` have the ``top`` words that the source uses more than
    the language does, and by how much.  ``rank`` counts from 1 at the largest value; equal values are in the items' order.
    A source without words stays in the comparison, and a language without common words has only differences of 0.
    """
    docs = docs.select(*(F.coalesce(name, F.lit("")).alias(name) for name in ("lang", "source", "text")))
    with TemporaryTables(docs.sparkSession, "source-divergence") as tables:
        words = tables.store(common_words(docs, min_documents))
        langs = words.groupBy("lang", "word").agg(F.first("lang_count").alias("n")).groupBy("lang")
        langs = langs.agg(F.count("*").alias("words"), F.sum("n").alias("lang_total"))
        totals = words.groupBy("lang", "source").agg(F.sum("count").alias("total"))
        groups = docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(langs, "lang", "left")
        groups = tables.store(groups.fillna(0, ["total", "words", "lang_total"]))

        blocks = F.greatest(F.ceil(F.col("words") / BLOCK_WORDS), F.lit(1)).cast("long")
        priced = words.join(groups, ["lang", "source"]).withColumn("price", _probability("count", "total", "words", prior))
        rows = priced.select("lang", F.pmod(F.xxhash64("word"), blocks).alias("block"), F.xxhash64("word").alias("word"), "source", "price")
        absent = _probability("0L", "total", "words", prior).alias("price")
        heads = groups.select("lang", F.explode(F.sequence(F.lit(0), blocks - 1)).alias("block"), F.lit(None).cast("long").alias("word"), "source", absent)
        pairs = rows.unionByName(heads).groupBy("lang", "block").applyInArrow(_compare, "lang string, source string, item string, value long")
        pairs = pairs.groupBy("lang", "source", "item").agg(F.sum("value").alias("value")).withColumn("part", F.lit("pair"))

        more = F.col("price") - _probability("lang_count", "lang_total", "words", prior)
        terms = priced.select("lang", "source", F.col("word").alias("item"), more.alias("value"), F.lit("term").alias("part")).where("value > 0")
        order = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
        terms = terms.withColumn("rank", order).where(F.col("rank") <= top)
        found = pairs.withColumn("rank", order).unionByName(terms)
        return tables.keep(found.select("lang", "source", "part", "item", "value", "rank"))
