"""Token counts of texts under a unigram vocabulary, without writing out the tokens.

The distinct words of a batch are walked in sorted order, which is the order of a
trie's branches: the best scores and token counts up to each character stay on a stack,
and a word only adds those beyond the beginning that it shares with the one before.
Each word's count is stored where its branch ends.
"""

from __future__ import annotations

import math
import os
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

_WORD = re.compile(r"[^\x20\x09-\x0D]+")
_BEGIN = "▁"
REMEMBERED = 300_000


def piece_scores(path: str) -> dict[str, float]:
    """Log probabilities of a sentencepiece vocabulary's pieces, by Zipf's law from their order of rank."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    usable = [i for i in range(len(model)) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    ranked = sorted(usable, key=lambda i: (-model.get_score(i), i))
    total = sum(1 / (k + 1) for k in range(len(ranked)))
    return {model.id_to_piece(i): -math.log((k + 1) * total) for k, i in enumerate(ranked)}


def count_words(words: list[str], scores: dict[str, float], endings: set[str]) -> dict[str, tuple[int, float]]:
    """(tokens, score) of the best segmentation of each word.

    ``endings`` holds every end of a piece.  A character that no piece covers costs one token for each
    byte, each less likely than the rarest piece.
    """
    byte = min(scores.values(), default=0.0) - 10
    best, tokens, before, found = [0.0], [0], "", {}
    for word in sorted(words):
        shared = len(os.path.commonprefix([before, word]))
        del best[shared + 1 :], tokens[shared + 1 :]
        for end in range(shared + 1, len(word) + 1):
            size = len(word[end - 1].encode())
            top, count = best[end - 1] + size * byte, tokens[end - 1] + size
            start = end - 1
            while start >= 0 and (piece := word[start:end]) in endings:
                score = scores.get(piece)
                if score is not None and best[start] + score > top:
                    top, count = best[start] + score, tokens[start] + 1
                start -= 1
            best.append(top)
            tokens.append(count)
        found[word], before = (tokens[-1], best[-1]), word
    return found


def token_counter(spark: SparkSession, path: str) -> Callable[[Column | str], Column]:
    """Column function: text to ``n_words``, ``n_tokens`` and ``score``, the log probability of the best segmentation.

    Words are runs between ASCII white space, each with a mark for its beginning.  Null
    and empty texts have no words.  ``path`` is a sentencepiece model on the driver.
    """
    vocabulary = spark.sparkContext.broadcast(piece_scores(path))

    @F.arrow_udf("struct<n_words:long,n_tokens:long,score:double>")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scores = vocabulary.value
        endings = {piece[k:] for piece in scores for k in range(len(piece))}
        known: dict[str, tuple[int, float]] = {}
        for texts in batches:
            rows = []
            for at in range(0, len(texts), 256):
                split = [_WORD.findall(text.as_py() or "") for text in texts.slice(at, 256)]
                if len(known) > REMEMBERED:
                    known.clear()
                new = set().union(*split) - known.keys()
                known.update((word[1:], value) for word, value in count_words([_BEGIN + w for w in new], scores, endings).items())
                for words in split:
                    own = [known[word] for word in words]
                    rows.append({"n_words": len(own), "n_tokens": sum(n for n, _ in own), "score": math.fsum(s for _, s in own)})
            yield pa.array(rows, pa.struct([("n_words", pa.int64()), ("n_tokens", pa.int64()), ("score", pa.float64())]))

    return count
