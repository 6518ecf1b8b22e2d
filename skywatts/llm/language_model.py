"""Scores whole documents with language models learned from a training part of them.

Word counts come from one aggregation over all training documents.  The most
frequent words, a bounded number, are broadcast; all rarer words of the scored
documents meet their counts in a join, in which no key is frequent.

The recurrent model reads every training document.  Each task trains a copy on
its own documents, and the copies are averaged by the number of tokens they read.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skywatts.llm.recurrent_model import END, OTHER, Model
from skywatts.llm.words import SPACED, find_words, pieces
from skywatts.session import TemporaryTables

#: Words with broadcast counts (16 bytes each).
FREQUENT = 1 << 16
#: The recurrent model tells those of them apart that training has this often, and so many in any case.
OFTEN, VOCABULARY = 1000, 1022
#: Fingerprint of the end of a document.
END_PRINT = 0


class _Known(NamedTuple):
    """Counts of the frequent words by fingerprint, and each one's symbol in the model."""

    prints: np.ndarray
    counts: np.ndarray
    symbols: np.ndarray

    def find(self, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The place of each fingerprint, and whether it is there."""
        if not len(self.prints):
            return np.zeros(len(prints), np.int64), np.zeros(len(prints), bool)
        at = np.minimum(np.searchsorted(self.prints, prints), len(self.prints) - 1)
        return at, self.prints[at] == prints


def _tokens(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Fingerprints of the tokens of each piece, ends included, and where each text begins."""
    for data, offsets in pieces(texts):
        words = find_words(data, offsets, SPACED)
        first = words.first + np.arange(len(words.first))
        prints = np.full(first[-1], END_PRINT, np.int64)
        prints[np.arange(len(words.prints)) + words.text_of()] = words.prints.view(np.int64)
        yield prints, first


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for prints, _ in _tokens(batch.column(0)):
            yield pa.RecordBatch.from_arrays(list(map(pa.array, np.unique(prints, return_counts=True))), ["token", "count"])


def token_totals(texts: DataFrame) -> DataFrame:
    """``token`` (fingerprint, 0 for ends of documents) and ``count`` over a DataFrame with one text column."""
    return texts.mapInArrow(_count, "token long, count long").groupBy("token").agg(F.sum("count").alias("count"))


def _frequent(totals: DataFrame) -> DataFrame:
    """The tokens above the lowest count that leaves no more than ``FREQUENT`` of them.

    The limit comes from a small histogram, so no task sorts or gathers all tokens.
    """
    level = F.floor(F.log2("count") * 64)
    found, lowest = 0, math.inf
    for here, size in totals.groupBy(level.alias("level")).count().orderBy(F.desc("level")).collect():
        found += size
        if found > FREQUENT:
            break
        lowest = here
    return totals.where(level >= lowest) if lowest < math.inf else totals.limit(0)


def _symbols(texts: pa.Array, known: _Known) -> np.ndarray:
    found = [np.empty(0, np.int64)]
    for prints, _ in _tokens(texts):
        at, there = known.find(prints)
        found.append(np.where(there, known.symbols[at] if len(known.symbols) else OTHER, OTHER))
    return np.concatenate(found)


def _trained(texts: DataFrame, known, start: Model) -> Model:
    """The average of copies of a model, each trained on one task's texts."""

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = Model(np.ones(1))
        model.__dict__.update(start.__dict__)
        model.load(start.flat())
        if size := model.train_on(_symbols(batch.column(0), known.value) for batch in batches):
            yield _weighted(size, model.flat())

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size, total = 0, None
        for batch in batches:
            for n, weights in zip(batch["size"].to_pylist(), batch["weights"], strict=True):
                own = n * np.frombuffer(weights.as_buffer(), np.float32).astype(np.float64)
                size, total = size + n, own + (0 if total is None else total)
        if size:
            yield _weighted(size, total / size)

    copies = texts.mapInArrow(train, "size long, weights binary")
    # As many averages as each of them has copies, so that neither a task nor the driver gets them all.
    sums = copies.repartition(max(1, math.isqrt(texts.rdd.getNumPartitions()))).mapInArrow(add, "size long, weights binary")
    size, total = 0, 0
    for n, weights in sums.toLocalIterator():
        size, total = size + n, total + n * np.frombuffer(weights, np.float32).astype(np.float64)
    if size:
        start.load((total / size).astype(np.float32))
    return start


def _weighted(size: int, weights: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([size]), pa.array([weights.astype(np.float32).tobytes()], pa.binary())], ["size", "weights"])


def _scorer(known, model):
    """Column function: text to its sums over frequent words, the model's score, and its rarer tokens."""

    @F.arrow_udf("struct<n_tokens:long,n_known:long,logs:double,n_other:long,other_logs:double,model:double,rare:array<long>>")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        logs = np.log10(known.value.counts + 1.0)
        for texts in batches:
            columns, rare, rare_ends, symbols = [], [np.empty(0, np.int64)], [np.zeros(1, np.int64)], [np.empty(0, np.int64)]
            for prints, first in _tokens(texts):
                at, there = known.value.find(prints)
                own = np.where(there, logs[at] if len(logs) else 0.0, 0.0)
                symbol = np.where(there, known.value.symbols[at] if len(logs) else OTHER, OTHER)
                other = symbol == OTHER
                per_text = lambda x, first=first: np.add.reduceat(x, first[:-1])  # each text has its end
                columns.append([np.diff(first), per_text(there.astype(np.int64)), per_text(own), per_text(other.astype(np.int64)), per_text(own * other)])
                rare.append(prints[~there])
                rare_ends.append(rare_ends[-1][-1] + np.cumsum(np.diff(first) - columns[-1][1]))
                symbols.append(symbol)
            sizes = np.concatenate([np.empty(0, np.int64), *(c[0] for c in columns)])
            scores = model.value.score(np.concatenate(symbols), np.append(0, np.cumsum(sizes))) / np.log(10)
            fields = [pa.array(np.concatenate(c)) for c in zip(*columns, strict=True)] if columns else [pa.array([], t) for t in (pa.int64(), pa.int64(), pa.float64(), pa.int64(), pa.float64())]
            lists = pa.ListArray.from_arrays(pa.array(np.concatenate(rare_ends), pa.int32()), pa.array(np.concatenate(rare)))
            yield pa.StructArray.from_arrays([*fields, pa.array(scores), lists], ["n_tokens", "n_known", "logs", "n_other", "other_logs", "model", "rare"])

    return score


def document_likelihood(docs: DataFrame, training: DataFrame, id_columns: list[str], text_column: str = "text") -> DataFrame:
    """log10 probabilities of each text under a unigram and a recurrent model of the ``training`` texts.

    Tokens are runs between white space, A-Z in lower case, and one end for each text.
    Returns ``id_columns`` and ``n_tokens``, ``n_known`` (tokens that training has),
    ``train_tokens``, ``base_score`` (unigrams with one added to each count, one more
    word being possible) and ``score``: the recurrent model's.  For a word outside its vocabulary
    that has the chance of such a word here, times the word's smoothed share among all such words.

    Null texts are empty: only an end.  Without training texts all counts are 0 and
    the model knows no word.  Repeated rows and null ids each keep their own row.
    Names in ``id_columns`` that equal a result's name are not allowed.
    """
    spark = docs.sparkSession
    texts = training.select(F.col(text_column))
    with TemporaryTables(spark, "language-model") as tables:
        totals = tables.store(token_totals(texts))
        train_tokens, types = totals.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count("*")).first()
        top = _frequent(totals).toPandas().sort_values(["count", "token"], ascending=[False, True])
        words = top[top.token != END_PRINT]
        vocabulary = max(VOCABULARY, int((words["count"] >= OFTEN).sum()))
        symbol = dict(zip(words.token[:vocabulary], range(OTHER + 1, vocabulary + 2), strict=False)) | {END_PRINT: END}
        top = top.sort_values("token")
        known = _Known(top.token.to_numpy(np.int64), top["count"].to_numpy(np.int64), top.token.map(symbol).fillna(OTHER).to_numpy(np.int64))
        counts = np.bincount(known.symbols, known.counts, minlength=vocabulary + 2)
        counts[OTHER] += train_tokens - counts.sum()
        other_tokens, other_types = float(counts[OTHER]), types - int((known.symbols != OTHER).sum())
        shared = spark.sparkContext.broadcast(known)
        model = spark.sparkContext.broadcast(_trained(texts, shared, Model(counts)))

        scored = docs.select(*id_columns, _scorer(shared, model)(text_column).alias("s")).select(*id_columns, "s.*")
        scored = tables.store(scored.withColumn("row", F.monotonically_increasing_id()))
        rare = scored.select("row", F.explode("rare").alias("token")).join(totals, "token")
        rare = rare.groupBy("row").agg(F.count("*").alias("found"), F.sum(F.log10(F.col("count") + 1)).alias("found_logs"))
        both = scored.drop("rare").join(rare, "row", "left").na.fill(0, ["found", "found_logs"])
        return tables.keep(
            both.select(
                *id_columns,
                "n_tokens",
                (F.col("n_known") + F.col("found")).alias("n_known"),
                F.lit(train_tokens).cast("long").alias("train_tokens"),
                (F.col("logs") + F.col("found_logs") - F.col("n_tokens") * math.log10(train_tokens + types + 1)).alias("base_score"),
                (F.col("model") + F.col("other_logs") + F.col("found_logs") - F.col("n_other") * math.log10(other_tokens + other_types + 1)).alias("score"),
            )
        )
