import re

from pyspark.sql import functions as F

from skywatts.llm.license_notices import NOTICES, license_notices


def places(text, phrase):
    words, own = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")), phrase.split()
    return len(words), [k for k in range(len(words)) if words[k : k + len(own)] == own]


def test_exact_notices_equal_a_plain_search(spark, texts):
    notices = ["Released under the MIT License.", "CC-BY-NC", "Apache License, Version 2", "xcc by nc", "cc by ncs", "cc by nc cc by nc cc by nc"]
    made = [f"{(t or '')[:300]} {n}\n{(t or '')[:50]} {m}" for t in texts for n, m in zip(notices, notices[::-1], strict=True)]
    rows = spark.createDataFrame(list(enumerate(made + texts)), "id int, text string").withColumn("r", license_notices()("text"))
    for row in rows.collect():
        for _, phrase in NOTICES[:3]:
            n_words, starts = places(row.text, phrase)
            assert row.r.n_words == n_words
            assert [n.word for n in row.r.notices if n.phrase == phrase and n.errors == 0] == starts


def test_errors_are_bounded(spark):
    """Deliberately misspelled notices."""
    cases = {
        "see it under the mit licence today": [("mit", 1, 2, 6)],
        "Apache Licens Version 2": [("apache-2", 1, 0, 4)],
        "apache license version 1": [],
        "gnu genral public licence": [("gpl", 2, 0, 4)],
        "under the gnu licence": [],
        "a Creative Commons Attribution-NonCommercial 4.0 license": [("cc-by-nc", 0, 1, 5)],
        "Creative Commons Attribution Non-Commercial": [("cc-by-nc", 1, 0, 5)],
        "Creative Commons Attribution 4.0": [("cc-by", 0, 0, 3)],
        "all right reserved": [("reserved", 1, 0, 3)],
    }
    rows = spark.createDataFrame([(t,) for t in cases], "t string").select("t", F.explode_outer(license_notices()("t")["notices"]).alias("n"))
    found = {t: [] for t in cases}
    for t, n in rows.collect():
        found[t] += [(n.label, n.errors, n.word, n.end_word)] if n else []
    assert found == cases
