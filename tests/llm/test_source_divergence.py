import numpy as np
import pytest

from skywatts.llm import source_divergence as operator


@pytest.mark.parametrize("columns", [2048, 7])
def test_level_differences(monkeypatch, columns):
    """Equal to adding up the differences word by word, in one tile and in many."""
    monkeypatch.setattr(operator, "TILE_COLUMNS", columns)
    rng = np.random.default_rng(3)
    prices = rng.integers(1, 6, (50, 9)) * 10**12
    absent = rng.integers(1, 6, 9) * 10**12
    there = rng.random((50, 9)) < 0.4
    there[-1] = True
    word, source = np.nonzero(there)
    full = np.where(there, prices, absent)
    expected = np.abs(full[:, :, None] - full[:, None]).sum(axis=0)
    assert (operator.level_differences(word, source, prices[there], absent) == expected).all()


def test_odd_groups(spark):
    """No common words, a source without words, repeated rows, a single source, and names that stand in for null."""
    rows = [("a b", "x", "s")] * 3 + [(None, "x", None), ("12", "x", "t"), ("a", None, "s"), ("a", "", "t"), ("q", "y", "s")]
    docs = spark.createDataFrame(rows, "text string, lang string, source string").selectExpr("*", "1 as word", "2 as price")
    found = {tuple(r) for r in operator.source_divergence(docs, min_documents=3, prior=1).collect()}
    zero = {("x", a, "pair", b, 0) for a in ("", "s", "t") for b in ("", "s", "t") if a != b} | {("", a, "pair", b, 0) for a, b in ("st", "ts")}
    assert {row[:5] for row in found} == zero
    assert operator.source_divergence(docs.where("false")).collect() == []


def test_many_blocks(spark, monkeypatch):
    rows = [(f"w{chr(97 + k % 26)}{chr(97 + k // 26)} common", "x", f"s{k % 3}") for k in range(300)] * 2
    docs = spark.createDataFrame(rows, "text string, lang string, source string")
    whole = set(map(tuple, operator.source_divergence(docs, min_documents=2).collect()))
    monkeypatch.setattr(operator, "BLOCK_WORDS", 20)
    assert set(map(tuple, operator.source_divergence(docs, min_documents=2).collect())) == whole
