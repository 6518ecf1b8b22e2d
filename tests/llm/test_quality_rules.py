import re
from collections import Counter

from skywatts.llm.quality_rules import quality_rules


def expected(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[k : k + 5]) for k in range(len(words) - 4)]
    counts = Counter(windows)
    repeated = {k + i for k, w in enumerate(windows) if counts[w] > 1 for i in range(5)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    failed = len(words) < 10 or 100 * len(repeated) > 20 * len(words)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated), failed


def test_counts_equal_plain_python(spark, texts):
    made = texts + [f"{t}\n{t} #a|b" for t in texts[:20]] + [f"{t} {t[:60]} {t[:60]}" for t in texts[:20]]
    docs = spark.createDataFrame([(k, t, None) for k, t in enumerate(made)], "doc_id int, text string, source string")
    rows = {r.doc_id: r for r in quality_rules(docs).collect()}
    assert [tuple(rows[k])[2:8] for k in range(len(made))] == [expected(t) for t in made]


def test_common_lines_deplete_documents(spark):
    menu = "home about contact terms of use privacy cookies help and more links"
    article = "this line stands only here and its words number more than ten number "
    rows = [(k, menu + ("\n" + article + str(k) if k % 2 else "\n" + menu.upper() + f" {k}" * (k > 20)), "a") for k in range(40)]
    rows += [(100 + k, article + "copied", "a") for k in range(40)] + [(200, menu, "b"), (201, menu, None)]
    found = {r.doc_id: r for r in quality_rules(spark.createDataFrame(rows, "doc_id int, text string, source string"), line_limit=5).collect()}
    assert all(found[k].kept and found[k].own_words >= 10 for k in range(1, 40, 2))
    assert all(found[k].kept for k in (*range(100, 140), 200, 201))
    few = quality_rules(spark.createDataFrame([(k, menu + f"\n{k}", "a") for k in range(30)], "doc_id int, text string, source string"))
    assert sorted(r.own_words for r in few.collect()) == [1] * 29 + [13]
    assert few.where("kept").count() == 1


def test_common_lines_are_removed(spark):
    """Only one text keeps the common lines; a text that has hardly more than these is depleted."""
    menu = [f"menu entry {k} of this site leads elsewhere" for k in range(30)]
    own = "these ten words stand in text number {0} and nowhere else{0}"
    rows = [(k, "\n".join([menu[0].upper(), "", own.format(k), " " + menu[1]]), "a") for k in range(30)]
    rows += [(100 + k, "\n".join([*menu, f"only six words are own {k}"]), "a") for k in range(30)]
    found = {r.doc_id: r for r in quality_rules(spark.createDataFrame(rows, "doc_id int, text string, source string")).collect()}
    clean = [k for k in range(30) if found[k].clean_text == "\n" + own.format(k)]
    assert len(clean) >= 28
    assert all(found[k].kept and found[k].own_words == 11 for k in clean)
    depleted = [k for k in range(100, 130) if found[k].clean_text == f"only six words are own {k - 100}"]
    assert len(depleted) >= 28
    assert not any(found[k].kept for k in depleted)
    assert {found[k].own_words for k in depleted} == {6}


def test_repeated_boilerplate_lines_are_no_own_words(spark):
    menu = [" ".join(f"entry{k}word{i}" for i in range(6)) for k in range(30)]
    rows = [(k, "\n".join([*menu[k:], *menu[:k], menu[k]]), "a") for k in range(30)]
    found = quality_rules(spark.createDataFrame(rows, "doc_id int, text string, source string")).collect()
    assert not any(r.base_failed for r in found)
    assert sorted(r.own_words for r in found) == [0] * 29 + [186]
    assert sum(r.kept for r in found) == 1


def test_odd_documents(documents, no_documents):
    assert quality_rules(documents).count() == documents.count()
    assert quality_rules(no_documents).collect() == []
