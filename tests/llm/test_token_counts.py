import math
import os

import pytest

from skywatts.llm.token_counts import count_words, piece_scores, token_counter


def best(word, scores, byte):
    """The best segmentation by trying every piece at every place."""
    found = [(0.0, 0)]
    for end in range(1, len(word) + 1):
        size = len(word[end - 1].encode())
        options = [(found[end - 1][0] + size * byte, found[end - 1][1] + size)]
        options += [(found[k][0] + scores[word[k:end]], found[k][1] + 1) for k in range(end) if word[k:end] in scores]
        found.append(max(options, key=lambda o: o[0]))
    return found[-1]


def test_words_equal_an_exhaustive_search(texts):
    scores = piece_scores(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    assert math.isclose(sum(map(math.exp, scores.values())), 1)
    words = list({"▁" + w for t in texts for w in (t or "").split() if len(w) < 50})
    found = count_words(words, scores, {p[k:] for p in scores for k in range(len(p))})
    for word in words:
        score, count = best(word, scores, min(scores.values()) - 10)
        assert found[word][0] == count
        assert found[word][1] == pytest.approx(score)


def test_documents(spark, documents, no_documents):
    count = token_counter(spark, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    rows = documents.select("text", count("text").alias("c")).collect()
    assert all((r.c.n_words == 0) == (r.c.n_tokens == 0) == (r.c.score == 0) for r in rows)
    assert [r.c.n_words for r in rows if not r.text] == [0] * 4
    assert no_documents.select(count("text")).collect() == []
