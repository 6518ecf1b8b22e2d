import hashlib

import pytest
from pyspark.sql import functions as F

from skywatts.llm import dataset_manifest as operator
from skywatts.session import TemporaryTables


def root(nodes):
    while len(nodes) > 1:
        nodes = [hashlib.sha256("".join(nodes[k : k + 8]).encode()).hexdigest() for k in range(0, len(nodes), 8)]
    return nodes[0]


@pytest.fixture(scope="module")
def leaves(spark):
    """Parts of 0 to 700 rows on both sides of a tree's and a block's size, with repeated and missing keys."""
    sizes = {None: 1, "": 8, "b": 9, "a": 512, "é": 513, "hot": 700}
    rows = [(part, None if k == 3 else k // 2, f"{part}{k // 2}", k) for part, n in sizes.items() for k in range(n)]
    leaves = spark.createDataFrame(rows, "part string, id long, value string, root int").repartition(5)
    return leaves.withColumn("leaf", operator.row_hash(F.col("value"), F.col("id"))).select("part", "id", "leaf", "value", "root")


@pytest.mark.parametrize("depth", [1, 3])
def test_every_leaf_is_proved(spark, leaves, monkeypatch, depth):
    monkeypatch.setattr(operator, "DEPTH", depth)
    with TemporaryTables(spark, "manifest") as tables:
        proved = operator.dataset_manifest(leaves, "part", "id", tables)
        assert proved.columns == ["part", "id", "leaf", "value", "proof", "subroot", "root"]
        rows = proved.withColumn("folded", operator.folded(F.col("leaf"), F.col("proof"))).collect()
    given = {}
    for r in leaves.collect():
        given.setdefault(r.part, []).append(((r.id is not None, r.id or 0), r.leaf))
    assert len(rows) == sum(map(len, given.values()))
    subroots = {part: root([leaf for _, leaf in sorted(own)]) for part, own in given.items()}
    total = root([subroots[part] for part in sorted(subroots, key=lambda part: (part is not None, (part or "").encode()))])
    assert {(r.part, r.subroot) for r in rows} == set(subroots.items())
    assert {r.root for r in rows} == {r.folded for r in rows} == {total}


def test_single_row_and_no_rows(spark, leaves):
    with TemporaryTables(spark, "manifest") as tables:
        one = operator.dataset_manifest(leaves.where("part is null"), "part", "id", tables).first()
        assert one.leaf == one.subroot == one.root
        assert one.proof == []
        assert operator.dataset_manifest(leaves.where("false"), "part", "id", tables).collect() == []


def test_row_hash_tells_values_apart(spark):
    rows = spark.createDataFrame([("a", "b"), ("ab", ""), ("ab", None), (None, "ab"), ("é", "-")], "x string, y string")
    found = [r[0] for r in rows.select(operator.row_hash(F.col("x"), F.col("y"))).collect()]
    assert found == [hashlib.sha256(text.encode()).hexdigest() for text in ("1:a1:b", "2:ab0:", "2:ab-", "-2:ab", "2:é1:-")]
