"""The pipeline on a small corpus that is made up for the test."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.conftest import ODD, edited, prose


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rng = random.Random(8)
    good = [prose(rng, 150) for _ in range(60)]
    bad = [" ".join(w + "$$$" for w in t.split()) for t in good[:20]]
    copies = [good[0]] * 3 + [edited(rng, good[1], 2)]
    leaked = [good[2][:200] + " the answer to this question is never to be seen in training " + good[3][:200]]
    texts = good + bad + copies + leaked + ODD
    rows = [(k, t, "en", "a", len(t or "")) for k, t in enumerate(texts)] + [(5, good[5], "en", "a", 1), (None, good[6] + " x", None, None, None)]
    path = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{path}/documents.parquet")
    labels = [(k, int(k < 60), 0) for k in range(0, 80)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    items = [(1, "The answer to this question is never to be seen in training")]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def test_clean_documents_stay_once(spark, folder):
    found = corpus_pipeline.run(spark, folder).collect()
    assert sorted(r.doc_id for r in found) == list(range(60))
    assert all(r.round_trip and r.n_tokens == len(r.token_ids) > 0 for r in found)


def test_boilerplate_does_not_reach_later_stages(spark, folder):
    texts = [prose(random.Random(k), 50).replace("\n", " ") for k in range(30)]
    docs = spark.createDataFrame([(k, f"{t}\nHome and contact", "a") for k, t in enumerate(texts)], "doc_id long, text string, source string")
    found = {r.doc_id: r.text for r in corpus_pipeline.apply_quality_rules(spark, docs, folder).collect()}
    assert sorted(found) == list(range(30))
    assert sum(found[k] == texts[k] for k in found) == 29


def test_stages_keep_the_columns_and_take_empty_tables(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, folder).columns == docs.columns
        assert stage(spark, docs.where(F.lit(False)), folder).count() == 0
