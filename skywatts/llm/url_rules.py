"""Allow and block rules for URLs, found by their rarest token.

A rule has regular expressions for host and path, and words that any URL it fits must contain.  Each rule is filed under that one of its words which the fewest
URLs have.  The words of a URL fetch the rules filed under them, and only
those run their expressions.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_UPPER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
_URL = re.compile(r"://([^/?#]*)([^?#]*)", re.DOTALL)


class Rule(NamedTuple):
    """Fits a URL if both expressions are found, ``host`` in its host and ``path`` in its path.

    ``words`` are what such a URL needs, in lower case.  Of several rules that fit, the one with the largest weight decides.
    """

    name: str
    verdict: str
    host: str
    path: str
    words: tuple[str, ...]
    weight: int = 0


def site_rule(verdict: str, host: str, path: str = "/") -> Rule:
    """Fits a host and its subdomains where the path starts with ``path``; longer rules weigh more."""
    complete = re.findall(r"[a-z0-9]+(?=[^a-z0-9])", path.lower())
    words = (*re.findall("[a-z0-9]+", host), *complete)
    return Rule(host + path, verdict, rf"(?:\A|\.){re.escape(host)}\Z", rf"\A{re.escape(path)}", words, len(host + path))


def word_rules(verdict: str, word: str) -> list[Rule]:
    """Fit a host or a path that has ``word`` between other signs than letters and digits, in either case."""
    alone = rf"(?i:(?<![a-z0-9]){word}(?![a-z0-9]))"
    return [Rule(f"{word} host", verdict, alone, "", (word,)), Rule(f"{word} path", verdict, "", alone, (word,))]


#: What unwanted sites sell, as their URLs name it; for URLs that no site rule fits.
UNWANTED_WORDS = ["betting", "casino", "escort", "gambling", "lottery", "pills", "poker", "porn", "spam", "viagra", "warez", "xxx"]
UNWANTED = [rule for word in UNWANTED_WORDS for rule in word_rules("block", word)]


def _rarest(urls: DataFrame, url_column: str, rules: list[Rule]) -> dict[str, list[Rule]]:
    words = sorted({word for rule in rules for word in rule.words})
    found = urls.select(F.explode(F.array_distinct(F.split(F.lower(url_column), "[^a-z0-9]+"))).alias("word"))
    counts = {r.word: r["count"] for r in found.where(F.col("word").isin(words)).groupBy("word").count().collect()}
    index: dict[str, list[Rule]] = {}
    for rule in rules:
        index.setdefault(min(rule.words, key=lambda w: (counts.get(w, 0), w)), []).append(rule)
    return index


def judge_urls(urls: DataFrame, rules: list[Rule], url_column: str = "url", result: str = "judged", otherwise: str = "allow") -> DataFrame:
    """``urls`` with a struct column ``result``: ``host``, ``path``, ``rule`` and ``verdict``.

    The host stands between the first ``://`` and the next ``/``, ``?`` or ``#``, A-Z in lower
    case; the path follows up to ``?`` or ``#``.  Both are empty for null and for text without ``://``.
    The rule with the largest weight wins, the earlier one among equals; without any, ``rule`` is
    null and the verdict ``otherwise``.  Rows stay as they are; a column named like ``result`` is replaced.
    """
    index = _rarest(urls, url_column, rules)

    @F.arrow_udf("struct<host:string,path:string,rule:string,verdict:string>")
    def judge(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        order = {rule: (-rule.weight, k) for k, rule in enumerate(rules)}
        compiled = {word: [(order[r], r, re.compile(r.host), re.compile(r.path)) for r in own] for word, own in index.items()}
        for batch in batches:
            rows = []
            for url in batch.to_pylist():
                found = _URL.search(url or "")
                host, path = (found[1].translate(_UPPER), found[2]) if found else ("", "")
                words = set(re.findall("[a-z0-9]+", f"{host}\n{path}".translate(_UPPER)))
                fits = [(k, r) for word in words & compiled.keys() for k, r, h, p in compiled[word] if h.search(host) and p.search(path)]
                rule = min(fits)[1] if fits else None
                rows.append({"host": host, "path": path, "rule": rule and rule.name, "verdict": rule.verdict if rule else otherwise})
            yield pa.array(rows, pa.struct([(k, pa.string()) for k in ("host", "path", "rule", "verdict")]))

    return urls.withColumn(result, judge(url_column))
