import math
import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pytest

from skywatts.llm import language_model
from skywatts.llm.recurrent_model import END, Model


def tokens(text):
    return [*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")), None]


@pytest.mark.parametrize("frequent", [1 << 17, 5])
def test_base_score_equals_plain_counts(documents, texts, frequent, monkeypatch):
    monkeypatch.setattr(language_model, "FREQUENT", frequent)
    counts = Counter(t for k, text in enumerate(texts) if k % 3 for t in tokens(text))
    total, types = sum(counts.values()), len(counts)
    found = language_model.document_likelihood(documents, documents.where("doc_id % 3 > 0"), ["doc_id"]).collect()
    assert len(found) == len(texts)
    for row in found:
        own = tokens(texts[row.doc_id])
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(own), sum(t in counts for t in own), total)
        assert row.base_score == pytest.approx(sum(math.log10((counts[t] + 1) / (total + types + 1)) for t in own))
        assert row.score < 0


def test_model_learns_order():
    """In this made-up stream each symbol follows from the one before."""
    rng = random.Random(0)
    stream = np.array([x for _ in range(4000) for x in [rng.randrange(2, 9), *range(2, 9), END]])
    first = np.flatnonzero(np.append(END, stream[:-1]) == END)[-200:]
    first, held_out = np.append(first, len(stream)) - first[0], stream[first[0] :]
    model = Model(np.bincount(stream, minlength=9))
    before = model.score(held_out, first).sum()
    for _ in range(5):
        model.train(stream[: -len(held_out)])
    assert model.score(held_out, first).sum() > before / 3


def test_every_symbol_is_learned_from(monkeypatch):
    read, gradient = [], Model._gradient
    monkeypatch.setattr(Model, "_gradient", lambda self, h, window: read.extend(window.T.ravel()) or gradient(self, h, window))
    batches = np.split(np.arange(30_000) % 9, [700, 701, 9999, 9999, 20_000])
    assert Model(np.ones(9)).train_on(batches) == 30_000
    assert np.bincount(read).tolist() == np.bincount(np.concatenate(batches)).tolist()


def test_probabilities_sum_to_one_and_do_not_depend_on_neighbours():
    model = Model(np.arange(1, 10))
    model.load(model.flat() + np.random.default_rng(0).normal(0, 0.3, model.flat().shape).astype(np.float32))
    documents = [np.array([a, b, END]) for a in range(9) for b in range(9)] + [np.arange(9).repeat(40)]
    first = np.append(0, np.cumsum([len(d) for d in documents]))
    together = model.score(np.concatenate(documents), first)
    alone = [model.score(d, np.array([0, len(d)]))[0] for d in documents]
    assert together == pytest.approx(alone, rel=1e-4)
    start = np.zeros((9, model.carry.shape[0]), np.float32)
    assert np.exp(model.log_likelihood(start, np.arange(9))).sum() == pytest.approx(1, abs=1e-3)


def noisy_model(symbols, spread):
    model = Model(np.arange(1, symbols + 1))
    model.load(model.flat() + np.random.default_rng(1).normal(0, spread, model.flat().shape).astype(np.float32))
    return model


def test_gradients_are_slopes_of_the_likelihood():
    model, lanes = noisy_model(9, 0.3), 5
    window = np.random.default_rng(2).integers(0, 9, (12, lanes))
    symbols = window.T.ravel()
    first = np.unique([0, *np.flatnonzero(symbols == END) + 1, *range(0, len(symbols) + 1, len(window))])
    _, gradients = model._gradient(np.zeros((model.carry.shape[0], lanes), np.float32), window)
    assert set(gradients) == set(Model.NAMES)
    for name, (rows, gradient) in gradients.items():
        weights = getattr(model, name)
        whole = np.zeros_like(weights)
        whole[rows] = gradient
        length = np.sqrt((whole**2).sum())
        losses = []
        for way in (0.01, -0.01):
            setattr(model, name, weights + np.float32(way) * whole / length)
            losses.append(-model.score(symbols, first).sum() / lanes)
        setattr(model, name, weights)
        assert (losses[0] - losses[1]) / 0.02 == pytest.approx(length, rel=1e-2)


def test_large_weights_leave_probabilities_finite():
    model = noisy_model(9, 100)
    state = np.full((9, model.carry.shape[0]), 0.9, np.float32)
    found = model.log_likelihood(state, np.arange(9))
    logits = state[0].astype(float) @ model.classes[:-1] + model.classes[-1]
    inner = np.einsum("s,csp->cp", state[0].astype(float), model.places[:, :-1]) + model.places[:, -1]
    share = lambda x: x - x.max(axis=-1, keepdims=True) - np.log(np.exp(x - x.max(axis=-1, keepdims=True)).sum(axis=-1, keepdims=True))
    assert found == pytest.approx((share(logits)[:, None] + share(inner)).ravel(), rel=1e-3, abs=1e-2)


def test_no_table_holds_the_probabilities_of_all_symbols():
    """Such a table leaves the cache, and each step over it waits for memory."""
    model, x = Model(np.ones(10_000)), np.arange(30_000) % 10_000
    states = np.zeros((len(x), model.carry.shape[0]), np.float32)
    tracemalloc.start()
    model.log_likelihood(states, x)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < len(x) * model.width * states.itemsize


def test_frequent_words_are_told_apart_beyond_the_smallest_vocabulary(spark, monkeypatch):
    """In these made-up texts the second half of a pair follows from the first."""
    monkeypatch.setattr(language_model, "VOCABULARY", 4)
    monkeypatch.setattr(language_model, "OFTEN", 100)
    rng = random.Random(3)
    texts = [" ".join(f"first{k} second{k}" for k in rng.choices(range(20), k=50)) for _ in range(3000)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string").coalesce(1)
    found = language_model.document_likelihood(docs, docs, ["doc_id"]).collect()
    assert sum(r.score for r in found) > 0.9 * sum(r.base_score for r in found)


def test_nothing_to_learn_from(documents, no_documents):
    found = language_model.document_likelihood(documents, no_documents, ["doc_id"]).collect()
    assert {(r.n_known, r.train_tokens, r.base_score) for r in found} == {(0, 0, 0.0)}
    assert language_model.document_likelihood(no_documents, documents, ["doc_id"]).collect() == []
