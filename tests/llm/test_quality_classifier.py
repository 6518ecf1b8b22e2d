import random

from pyspark.sql import functions as F

from skywatts.llm.quality_classifier import fit_classifier, quality_score


def test_held_out_texts_are_told_apart(spark, texts):
    """Bad texts are made from good ones by adding signs to each word."""
    rng = random.Random(1)
    good = [t for t in texts[:60] if len(t) > 200]
    bad = [" ".join(w + rng.choice(["$$$", "###", "%%%"]) for w in t.split()) for t in good]
    rows = [(k, t, q) for k, pair in enumerate(zip(good, bad, strict=True)) for t, q in zip(pair, (1, 0), strict=True)]
    rows = [(2 * k + q, t, q) for k, t, q in rows]
    docs = spark.createDataFrame(rows, "doc_id int, text string, quality int")
    score = quality_score(fit_classifier(docs, docs.where("doc_id % 3 > 0").select("doc_id", "quality")))
    held_out = docs.where("doc_id % 3 = 0").select("quality", score("text").alias("score")).collect()
    right = [(r.score >= 0.5) == (r.quality == 1) for r in held_out]
    assert sum(right) >= 0.95 * len(right)


def test_missing_labels_and_odd_texts(documents, no_documents):
    for label, expected in ((1, 1.0), (0, 0.0)):
        score = quality_score(fit_classifier(documents, documents.select("doc_id", F.lit(label).alias("quality"))))
        assert {round(r[0], 6) for r in documents.select(score("text")).collect()} == {expected}
    score = quality_score(fit_classifier(documents, documents.select("doc_id", (F.col("doc_id") % 2).alias("quality"))))
    assert all(0 <= r[0] <= 1 for r in documents.select(score("text")).collect())
    assert no_documents.select(score("text")).collect() == []
    assert fit_classifier(no_documents, documents.select("doc_id", F.lit(1).alias("quality"))).weights[-1] > 0
