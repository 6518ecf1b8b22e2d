"""The queries on a small folder of tables, column by column against plain Python."""

import hashlib
import math
import re
import struct
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from skywatts.llm import queries
from tests.llm.test_near_duplicates import expected_groups

SPACED, ALPHANUMERIC = re.compile(r"[^\x20\x09-\x0D]+"), re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LETTERS = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
NOTICES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}


def small(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def tables(spark, texts, tmp_path_factory):
    """A data folder, and its rows of documents, pages and benchmark."""
    folder = str(tmp_path_factory.mktemp("corpus"))
    notices = ["Files are Under the MIT license; under the mit  license.", "cc-by-nc, or Apache License, Version 2 (see there)"]
    passages = [" ".join(texts[3].split()[5:25]), "two words", None, texts[4]]
    texts = [*texts, *notices, f"before {passages[0]} after"]
    langs, sources = ["en", "en", "de", None, "en", ""], ["hot", "hot", None, "a", "b", "é"]
    docs = [(k * 3, t, langs[k % 6], "alone" if k == 2 else sources[k % 5], None if k % 9 == 0 else len(t or "")) for k, t in enumerate(texts)]
    items = [(f"i{k}" if k else None, t) for k, t in enumerate(passages)]
    urls = ["http://News.example.ORG/es/x?q#f", "https://a.org", "x", None, "http://b.com/de/", "http://c.com/fr/1", "http://a.net/x.org\n/y"]
    pages = [(k, urls[k % len(urls)], None if k % 11 == 0 else (texts[k // 2] or "") * (1 + k % 3)) for k in range(60)]
    write = lambda rows, schema, name: spark.createDataFrame(rows, schema).repartition(3).write.parquet(f"{folder}/{name}.parquet")
    write(docs, "doc_id long, text string, lang string, source string, n_chars long", "documents")
    write(items, "item_id string, text string", "benchmark")
    write(pages, "page_id long, url string, html string", "pages")
    return folder, docs, pages, items


def rows(found, key="doc_id"):
    return {r[key]: r for r in found.collect()}


def documents_tokens(docs):
    library = Tokenizer.from_file(queries.vocabulary_path("byte_bpe_50k.json"))
    return library, {d[0]: library.encode(d[1] or "", add_special_tokens=False).ids for d in docs}


def test_encoded_documents(spark, tables):
    folder, docs, *_ = tables
    library, ids = documents_tokens(docs)
    found = rows(queries.encoded_documents(spark, folder))
    for i, own in ids.items():
        decoded = library.decode(own, skip_special_tokens=False)
        assert found[i][1:] == (len(own), digest(",".join(map(str, own))), digest(decoded))


def test_packed_documents(spark, tables):
    folder, docs, *_ = tables
    _, ids = documents_tokens(docs)
    found, sequences = defaultdict(list), defaultdict(list)
    for r in queries.packed_documents(spark, folder).collect():
        found[r.doc_id].append(r)
        sequences[r.sequence_id].append((r.offset, r.length))
    assert found.keys() == ids.keys()
    for i, own in ids.items():
        at = 0
        for r in sorted(found[i], key=lambda r: r.start):
            part = [*own, 1][at : at + r.length]
            assert (r.start, r.doc_tokens) == (at, len(own) + 1)
            assert r.length == len(part) > 0
            assert r.ids_crc32 == zlib.crc32(struct.pack(f"<{len(part)}I", *part))
            at += r.length
        assert at == len(own) + 1
    padding = 0
    for pieces in sequences.values():
        pieces.sort()
        sizes = [length for _, length in pieces]
        assert [offset for offset, _ in pieces] == [sum(sizes[:k]) for k in range(len(sizes))]
        assert sum(sizes) <= 2048
        padding += 0 if sum(sizes).bit_count() == 1 else 2048 - sum(sizes)
    assert padding < 0.02 * sum(len(own) for own in ids.values())


def test_diverging_sources(spark, tables):
    folder, docs, *_ = tables
    counts, seen, sources = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for _, text, lang, source, _ in docs:
        words = LETTERS.findall(small(text))
        counts[lang or "", source or ""].update(words)
        seen[lang or ""].update(set(words))
        sources[lang or ""].add(source or "")
    expected = set()
    for lang, own in sources.items():
        kept = [w for w, n in seen[lang].items() if n >= 30]
        total = Counter()
        for source in own:
            total.update(counts[lang, source])

        def prices(count, kept=kept):
            size = sum(count[w] for w in kept)
            return {w: 1 + 10**9 * (count[w] + 5) // (size + 5 * len(kept)) for w in kept}

        q, p = prices(total), {source: prices(counts[lang, source]) for source in own}
        for source in own:
            pairs = [(-sum(abs(p[source][w] - p[o][w]) for w in kept), o.encode()) for o in own - {source}]
            terms = [(q[w] - p[source][w], w.encode()) for w in kept if counts[lang, source][w] and p[source][w] > q[w]]
            for part, ranked in (("pair", sorted(pairs)), ("term", sorted(terms)[:50])):
                expected |= {(lang, source, part, item.decode(), -value, k + 1) for k, (value, item) in enumerate(ranked)}
    assert any(part == "term" for _, _, part, *_ in expected)
    found = queries.diverging_sources(spark, folder).collect()
    assert len(found) == len(expected)
    assert set(map(tuple, found)) == expected


def test_proved_documents(spark, tables):
    folder, docs, *_ = tables

    def leaf(doc_id, text, lang, source, n_chars):
        values = [None if v is None else str(v) for v in (doc_id, source, lang, n_chars, text)]
        return digest("".join("-" if v is None else f"{len(v.encode())}:{v}" for v in values))

    def tree(nodes):
        """The root, and for each node the siblings of every level with the node's place among them."""
        paths, at = [[] for _ in nodes], list(range(len(nodes)))
        while len(nodes) > 1:
            for k, path in enumerate(paths):
                run = nodes[at[k] // 8 * 8 :][:8]
                path.append((run[: at[k] % 8], run[at[k] % 8 + 1 :]))
                at[k] //= 8
            nodes = [digest("".join(nodes[k : k + 8])) for k in range(0, len(nodes), 8)]
        return nodes[0], paths

    langs = sorted({d[2] for d in docs}, key=lambda lang: (lang is not None, (lang or "").encode()))
    parts = [sorted(d for d in docs if d[2] == lang) for lang in langs]
    trees = [tree([leaf(*d) for d in part]) for part in parts]
    root, tops = tree([subroot for subroot, _ in trees])
    found = rows(queries.proved_documents(spark, folder))
    assert len(found) == len(docs)
    for part, (subroot, paths), top in zip(parts, trees, tops, strict=True):
        for d, path in zip(part, paths, strict=True):
            path = path + top
            node = leaf(d[0], small(d[1]) if d[1] is not None and zlib.crc32(str(d[0]).encode()) % 3 == 0 else d[1], *d[2:])
            for before, after in path:
                node = digest("".join([*before, node, *after]))
            proof = digest("".join(s for before, after in path for s in before + after))
            assert found[d[0]] == (d[0], leaf(*d), subroot, root, proof, node, node == root)


def test_licensed_documents(spark, tables):
    folder, docs, *_ = tables
    found = rows(queries.licensed_documents(spark, folder))
    for i, text, *_ in docs:
        words = ALPHANUMERIC.findall(small(text))
        at = sorted((k, label) for phrase, label in NOTICES.items() for k in range(len(words)) if words[k : k + len(phrase.split())] == phrase.split())
        labels = sorted({label for _, label in at})
        ends = (at[0][0], at[-1][0]) if at else (None, None)
        assert found[i][1:6] == (len(words), len(at), *ends, ",".join(labels))
        assert set(labels) <= set(found[i].labels.split(","))
        assert 0 <= found[i].score <= 1


def test_ruled_documents(spark, tables):
    folder, docs, *_ = tables
    found = rows(queries.ruled_documents(spark, folder))
    for i, text, *_ in docs:
        words = SPACED.findall(text or "")
        windows = Counter(tuple(words[k : k + 5]) for k in range(len(words) - 4))
        repeated = {k + j for k in range(len(words) - 4) if windows[tuple(words[k : k + 5])] > 1 for j in range(5)}
        lines = [line for line in (text or "").split("\n") if SPACED.search(line)]
        failed = len(words) < 10 or 100 * len(repeated) > 20 * len(words)
        symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
        r = found[i]
        assert (r.n_words, r.word_chars, r.n_symbols) == (len(words), sum(map(len, words)), symbols)
        assert (r.n_dup_lines, r.n_repeat_words, r.base_failed) == (len(lines) - len(set(lines)), len(repeated), failed)
        assert not (r.kept and failed)


def test_contaminated_documents(spark, tables):
    folder, docs, _, items = tables
    windows = defaultdict(set)
    for item, text in items:
        words = ALPHANUMERIC.findall(small(text))
        for k in range(max(1, len(words) - 9) if words else 0):
            windows[tuple(words[k : k + 10])].add(item)
    found = rows(queries.contaminated_documents(spark, folder))
    for i, text, *_ in docs:
        words, hit, own = ALPHANUMERIC.findall(small(text)), set(), set()
        for size in {len(w) for w in windows}:
            for k in range(len(words) - size + 1):
                if (window := tuple(words[k : k + size])) in windows:
                    hit |= set(range(k, k + size))
                    own |= windows[window] - {None}
        assert found[i][1:] == (len(words), len(hit), len(own), digest(",".join(sorted(own))), bool(hit))


def test_archived_pages(spark, tables):
    folder, _, pages, _ = tables
    first = {}
    for i, _, html in sorted(pages, key=lambda page: page[0]):
        first.setdefault(html or "", i)
    found = rows(queries.archived_pages(spark, folder), "page_id")
    assert len(found) == len(pages)
    for i, _, html in pages:
        payload = (html or "").encode()
        again = len(payload) >= 100 and first[html] != i
        assert found[i][1:] == (len(payload), digest(html or ""), "revisit" if again else "response", first[html] if again else None)


def test_judged_urls(spark, tables):
    folder, _, pages, _ = tables
    rules = {("org", "/"): "allow", ("example.org", "/es/"): "block", ("example.org", "/en/1"): "block", ("com", "/fr/"): "allow", ("com", "/de/"): "block"}
    found = rows(queries.judged_urls(spark, folder), "page_id")
    for i, url, _ in pages:
        rest = url.split("://", 1)[1] if url and "://" in url else ""
        host = re.split("[/?#]", rest)[0]
        path = re.split("[?#]", rest[len(host) :])[0]
        fits = [r for r in rules if f".{small(host)}".endswith(f".{r[0]}") and path.startswith(r[1])]
        best = max(fits, key=lambda r: len("".join(r)), default=None)
        assert found[i][1:4] == (small(host), path, best and "".join(best))
        assert found[i].verdict == rules[best] if best else found[i].verdict in ("allow", "block")


def test_document_likelihoods(spark, tables):
    folder, docs, *_ = tables
    held_out = lambda i: zlib.crc32(str(i).encode()) % 7 == 2
    tokens = {d[0]: [*SPACED.findall(small(d[1])), None] for d in docs}
    counts = Counter(t for i, own in tokens.items() if not held_out(i) for t in own)
    total = sum(counts.values())
    found = rows(queries.document_likelihoods(spark, folder))
    for i, own in tokens.items():
        base = sum(math.log10((counts[t] + 1) / (total + 1 * (len(counts) + 1))) for t in own)
        r = found[i]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (held_out(i), len(own), sum(t in counts for t in own), total)
        assert math.isclose(r.base_score, base, rel_tol=1e-9)
        assert np.isfinite(r.score)
        assert r.score < 0


def test_near_duplicate_documents(spark, tables):
    folder, docs, *_ = tables
    expected = expected_groups([(d[0], d[1]) for d in docs], 3, 85)
    found = queries.near_duplicate_documents(spark, folder).collect()
    assert {tuple(r) for r in found} == {(i, n, root, i == root) for i, (n, root) in expected.items()}
