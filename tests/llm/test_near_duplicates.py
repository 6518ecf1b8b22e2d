import random
import re

import pytest

from skywatts.llm import near_duplicates as operator
from skywatts.llm.near_duplicates import near_duplicates
from tests.llm.conftest import edited


def expected_groups(rows, shingle, percent):
    """Brute force over all pairs."""
    sets = {}
    for i, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(words[k : k + shingle]) for k in range(max(1, len(words) - shingle + 1))} if words else set()
    root = {i: i for i in sets}
    for i in sets:
        for j in sets:
            if i < j and sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                a, b = sorted((root[i], root[j]))
                root = {k: a if r == b else r for k, r in root.items()}
    return {i: (len(sets[i]), root[i]) for i in sets}


@pytest.mark.parametrize(("shingle", "percent"), [(3, 85), (5, 80)])
def test_equals_brute_force(documents, texts, shingle, percent):
    found = near_duplicates(documents, shingle=shingle, similarity=percent / 100).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == expected_groups(list(enumerate(texts)), shingle, percent)
    assert all(r.kept == r.stays == (r.doc_id == r.component_id) for r in found)


def test_links_that_only_a_common_neighbour_shows(spark):
    """A chain: each text shares 90 % with the next, the ends share little."""
    words = [f"w{k}" for k in range(400)]
    rows = [(k, " ".join(words[10 * k : 10 * k + 200])) for k in range(15)]
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), shingle=3, similarity=0.85)
    assert {r.component_id for r in found.collect()} == {0}


def test_many_edited_copies(spark):
    """Copies with few to many edits, some of them copied and edited again."""
    rng = random.Random(4)
    base = " ".join(f"w{rng.randrange(5000)}" for _ in range(150))
    made = [base] + [edited(rng, base, rng.randint(0, 12)) for _ in range(250)]
    made += [edited(rng, made[rng.randrange(200, 250)], rng.randint(1, 3)) for _ in range(50)]
    found = near_duplicates(spark.createDataFrame(list(enumerate(made)), "doc_id long, text string"), shingle=3, similarity=0.85).collect()
    expected = expected_groups(list(enumerate(made)), 3, 85)
    assert len({root for _, root in expected.values()}) > 20
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == expected


@pytest.fixture()
def compared(monkeypatch):
    """The number of pairs that each step compares."""
    counts, confirmed = [], operator._confirmed

    def counted(pairs, *rest):
        counts.append(pairs.count())
        return confirmed(pairs, *rest)

    monkeypatch.setattr(operator, "_confirmed", counted)
    return counts


def check(spark, made, shingle=3, percent=85):
    """Compares with brute force and returns the number of groups."""
    found = near_duplicates(spark.createDataFrame(list(enumerate(made)), "doc_id long, text string"), shingle=shingle, similarity=percent / 100).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == expected_groups(list(enumerate(made)), shingle, percent)
    return len({r.component_id for r in found})


def test_large_families_in_one_group(spark, compared):
    """Two versions of a template that are alike but below the limit: neither family's pairs are listed."""
    rng = random.Random(6)
    first = [f"w{k}" for k in range(300)]
    second = first[:264] + [f"v{k}" for k in range(36)]
    made = [edited(rng, " ".join(first), 2) for _ in range(150)] + [edited(rng, " ".join(second), 2) for _ in range(100)]
    assert check(spark, made) == 2
    assert sum(compared) < 1000


def test_copies_with_many_edits(spark, compared):
    """Copies that were all like the original but hardly any like each other."""
    rng = random.Random(7)
    base = " ".join(f"w{k}" for k in range(150))
    made = [edited(rng, base, rng.randint(4, 12)) for _ in range(400)]
    assert check(spark, made, shingle=5, percent=80) > 250
    assert sum(compared) < 8000


def test_template_with_few_choices(spark, compared):
    """Every place of the template has three fillings, so all differences are common ones."""
    rng, base = random.Random(8), [f"w{k}" for k in range(60)]
    made = []
    for _ in range(400):
        for place in range(0, 60, 10):
            base[place] = f"c{place}-{rng.randrange(3)}"
        made.append(" ".join(base))
    check(spark, made, shingle=5, percent=80)
    assert sum(compared) < len(set(made)) ** 2 / 8


def test_null_and_repeated_ids(spark):
    text = "one two three four five six seven"
    rows = [(None, text), (3, text), (3, text), (2, text + " eight"), (None, "other words stand here alone"), (9, None)]
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), shingle=3, similarity=0.8).collect()
    groups = sorted((r.doc_id is not None, r.doc_id or 0, r.component_id, r.stays) for r in found if r.component_id is not None)
    assert groups == [(False, 0, 2, False), (True, 2, 2, True), (True, 3, 2, False), (True, 3, 2, False), (True, 9, 9, True)]
    assert [(r.doc_id, r.kept, r.stays) for r in found if r.component_id is None] == [(None, True, True)]


def test_no_documents(no_documents):
    assert near_duplicates(no_documents).collect() == []
