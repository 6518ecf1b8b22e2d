"""Text quality from how well two compression dictionaries fit.

One zstandard dictionary is built from good and one from bad labelled text.
Every text is compressed with both, in short blocks so that a long text doesn't become
its own dictionary.  The difference of the two sizes for each byte, with the
compressed share and the length, becomes a score by logistic regression.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skywatts.llm.words import pieces
from skywatts.session import TemporaryTables

BLOCK_BYTES = 512
DICTIONARY_BYTES = 262_144
#: Labelled texts of each kind that dictionaries and regression are fitted on at most, and blocks from each.
SAMPLE_TEXTS, SAMPLE_BLOCKS = 8000, 4


class Classifier(NamedTuple):
    """Dictionaries of good and bad text and the weights of the regression."""

    good: bytes
    bad: bytes
    weights: np.ndarray


def _dictionary(blocks: list[bytes]) -> bytes:
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, blocks).as_bytes()
    except zstandard.ZstdError:  # too little text to find what is common in it
        return b"".join(blocks)[-DICTIONARY_BYTES:]


def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    return zstandard.ZstdCompressor(
        level=3, dict_data=zstandard.ZstdCompressionDict(dictionary), write_content_size=False, write_checksum=False, write_dict_id=False
    )


def _measures(texts: pa.Array, good: bytes, bad: bytes) -> np.ndarray:
    """Difference of the sizes for each byte, log of the compressed share, log of the length, and 1."""
    compress = [_compressor(good).compress, _compressor(bad).compress]
    rows = [np.empty((0, 4))]
    for data, offsets in pieces(texts):
        data = memoryview(data)
        sizes = np.array([
            [sum(len(f(data[k : min(k + BLOCK_BYTES, b)])) for k in range(a, b, BLOCK_BYTES)) for f in compress]
            for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)
        ])
        length = np.diff(offsets) + 1.0
        rows.append(np.stack([(sizes[:, 1] - sizes[:, 0]) / length, np.log((sizes[:, 0] + 1) / length), np.log(length), np.ones(len(length))], axis=1))
    return np.concatenate(rows)


def _regression(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Logistic regression by Newton's method, slightly held to 0."""
    weights = np.zeros(x.shape[1])
    hold = 1e-3 * np.eye(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        weights += np.linalg.solve((x * (p * (1 - p) + 1e-9)[:, None]).T @ x + hold, x.T @ (y - p) - hold @ weights)
    return weights


def fit_classifier(
    docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text", label_column: str = "quality"
) -> Classifier:
    """Learns from up to ``SAMPLE_TEXTS`` documents labelled 1 (good) and as many labelled 0 (bad), chosen by a hash of the id.

    Labels without a document and texts that are null are left out of that number; other labels are
    ignored, and an id with both labels counts for both.  If a kind is missing, nothing can be told
    apart, and every text scores 1 without bad examples, else 0.
    """
    with TemporaryTables(docs.sparkSession, "quality-classifier") as tables:
        named = labels.select(F.col(id_column).alias("id"), F.col(label_column).alias("label")).distinct()
        chosen = [named.where(F.col("label") == label).orderBy(F.xxhash64("id"), "id").limit(SAMPLE_TEXTS) for label in (1, 0)]
        own = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).where("text is not null")
        # At most 2 * SAMPLE_TEXTS ids are broadcast.
        own = tables.store(own.join(F.broadcast(chosen[0].union(chosen[1])), "id").select("id", "text", F.col("label").cast("int")))
        place = lambda k: (F.pmod(F.xxhash64("id", F.lit(k)), F.greatest(F.lit(1), F.length("text") - BLOCK_BYTES)) + 1).cast("int")
        picked = F.array_distinct(F.array(*(F.substring("text", place(k), F.lit(BLOCK_BYTES)) for k in range(SAMPLE_BLOCKS))))
        blocks: dict[int, list[bytes]] = {1: [], 0: []}
        for label, texts in own.select("label", picked).orderBy("label", F.xxhash64("id"), "text").toLocalIterator():
            blocks[label] += [text.encode() for text in texts]
        if not blocks[0] or not blocks[1]:
            return Classifier(b"", b"", np.array([0, 0, 0, -30.0 if blocks[0] else 30.0]))
        good, bad = _dictionary(blocks[1]), _dictionary(blocks[0])
        measure = F.arrow_udf(_measuring(good, bad), "array<double>")
        rows = own.select(measure("text"), "label").collect()
        return Classifier(good, bad, _regression(np.array([r[0] for r in rows]), np.array([r[1] for r in rows])))


def _measuring(good: bytes, bad: bytes) -> Callable[[Iterator[pa.Array]], Iterator[pa.Array]]:
    def measure(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array(list(_measures(texts, good, bad)), pa.list_(pa.float64()))

    return measure


def quality_score(classifier: Classifier) -> Callable[[Column | str], Column]:
    """Column function: text to the chance (0 to 1) that it is good.  Null is an empty text; both have a score."""

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            x = _measures(texts, classifier.good, classifier.bad) @ classifier.weights
            yield pa.array(1 / (1 + np.exp(-np.clip(x, -30, 30))))

    return score
