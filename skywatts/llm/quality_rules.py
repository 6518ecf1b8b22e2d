"""Rules that reject low-quality documents, in Spark's own functions throughout.

Besides counts within each text, lines are compared across documents: a line
that stands in more than ``line_limit`` different texts of one host is boilerplate
and is removed, except from one text that keeps it.  A document is depleted if few words, or a small
share of them, are left.  Exact copies of a text count as one, so copying
a good document doesn't make its lines boilerplate.

Counts and removed lines follow from a text and its host.  They are stored once for each
such pair, and the documents meet them in a join; texts themselves are never stored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skywatts.session import TemporaryTables

#: Different texts of a host that may share a line; words of its own that a document needs, and their percentage.
LINE_LIMIT, OWN_WORDS, OWN_PERCENT = 20, 5, 10
_SPACE = r"\x20\x09-\x0D"
_WINDOW = 5


def _count(column: Column | str, pattern: str) -> Column:
    return F.regexp_count(column, F.lit(pattern)).cast("long")


def _line_hash(line: Column) -> Column:
    return F.xxhash64(F.lower(F.btrim(line)))


def _boilerplate(rows: DataFrame, line_limit: int) -> DataFrame:
    """``host``, ``print`` and ``removed``: the hashes of the lines that are removed from this text."""
    lines = rows.select("host", "print", F.explode("lines").alias("line"))
    texts = lines.groupBy("host", "line", "print").agg(F.lit(1).alias("one"))
    common = texts.groupBy("host", "line").agg(F.count("*").alias("texts"), F.min("print").alias("keeper"))
    common = common.where(F.col("texts") > line_limit).select("host", "line", "keeper")
    return lines.join(common, ["host", "line"]).where("print <> keeper").groupBy("host", "print").agg(F.collect_set("line").alias("removed"))


def _repeated_words(shingles: Column) -> Column:
    """Words covered by windows whose (hash, place) stands next to an equal hash in this sorted array."""
    hash_at = lambda k: F.get(shingles, k)["hash"]
    twice = F.filter(shingles, lambda s, k: (s["hash"] == F.when(k > 0, hash_at(k - 1))) | (s["hash"] == hash_at(k + 1)))
    places = F.array_sort(F.transform(twice, lambda s: s["place"]))
    start = F.struct(F.lit(0).alias("end"), F.lit(0).alias("words"))
    add = lambda had, at: F.struct(
        (at + _WINDOW).alias("end"), (had["words"] + F.least(F.lit(_WINDOW), at + _WINDOW - had["end"])).alias("words")
    )
    return F.aggregate(places, start, add, lambda had: had["words"].cast("long"))


def judge_documents(
    docs: DataFrame, text_column: str = "text", host_column: str = "source", result: str = "quality",
    line_limit: int = LINE_LIMIT, own_words: int = OWN_WORDS, own_percent: int = OWN_PERCENT,
) -> DataFrame:
    """``docs`` with a struct column ``result``: the counts, the verdict and the text without boilerplate.

    Words are runs between ASCII white space.  Fields: ``text_print``
    (``xxhash64`` of the text), ``n_words``, ``word_chars`` (characters in words),
    ``n_symbols`` (any of ``#*$%&|<>``), ``n_dup_lines`` (lines with a word that equal an earlier line),
    ``n_repeat_words`` (words in 5-word windows that stand twice or more in the text),
    ``base_failed`` (under 10 words, or over a fifth of them repeated), ``own_words`` (words left
    without boilerplate lines), ``kept`` (not failed, and enough own words by number and by
    percentage) and ``clean_text`` (the text without boilerplate lines).

    A null text has no words and fails.  Documents with a null host share one.  All rows and
    columns of ``docs`` stay, except that a column named like ``result`` is replaced.
    """
    docs = docs.drop(result)
    host, print_ = F.coalesce(docs[host_column].cast("string"), F.lit("")), F.xxhash64(docs[text_column])
    with TemporaryTables(docs.sparkSession, "quality-rules") as tables:
        rows = docs.select(host.alias("host"), print_.alias("print"), F.coalesce(docs[text_column], F.lit("")).alias("text"))
        has_word = lambda line: line.rlike(f"[^{_SPACE}]")
        rows = rows.select(
            "host", "print",
            (F.length("text") - _count("text", f"[{_SPACE}]")).cast("long").alias("word_chars"),
            _count("text", r"[#*$%&|<>]").alias("n_symbols"),
            F.filter(F.split("text", "\n"), has_word).alias("lines"),
            F.transform(F.filter(F.split("text", f"[{_SPACE}]+"), lambda w: w != ""), lambda w: F.xxhash64(w)).alias("words"),
        )
        window = lambda word, k: F.xxhash64(word, *(F.get("words", k + i) for i in range(1, _WINDOW)))
        rows = rows.select(
            "host", "print", "word_chars", "n_symbols",
            F.size("words").cast("long").alias("n_words"),
            (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
            F.array_distinct(F.transform("lines", _line_hash)).alias("lines"),
            F.slice(F.transform("words", window), 1, F.greatest(F.lit(0), F.size("words") - _WINDOW + 1)).alias("windows"),
        )
        again = F.size(F.array_distinct("windows")) < F.size("windows")
        pairs = F.transform("windows", lambda h, k: F.struct(h.alias("hash"), k.alias("place")))
        rows = rows.withColumn("windows", F.when(again, F.array_sort(pairs)))
        rows = rows.withColumn("n_repeat_words", F.coalesce(_repeated_words(F.col("windows")), F.lit(0).cast("long"))).drop("windows")
        rows = tables.store(rows)

        found = rows.drop("lines").dropDuplicates(["host", "print"]).join(_boilerplate(rows, line_limit), ["host", "print"], "left")
        found = tables.keep(found.select(F.col("host").alias("_host"), F.col("print").alias("_print"), F.struct(*found.columns[1:]).alias("_found")))

    # The text's lines are only looked at where some are removed.
    others = F.filter(F.split(docs[text_column], "\n"), lambda line: ~F.array_contains("_found.removed", _line_hash(line)))
    clean = F.when(F.col("_found.removed").isNull(), docs[text_column]).otherwise(F.array_join(others, "\n"))
    both = docs.join(found, (host == F.col("_host")) & (print_ == F.col("_print")))
    both = both.select(*(docs[f"`{c}`"] for c in docs.columns), "_found", clean.alias("_clean"))
    n_words = F.col("_found.n_words")
    left = F.when(F.col("_found.removed").isNull(), n_words).otherwise(_count("_clean", f"[^{_SPACE}]+"))
    failed = (n_words < 10) | (100 * F.col("_found.n_repeat_words") > 20 * n_words)
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    judged = F.struct(
        F.col("_found.print").alias("text_print"), *(F.col(f"_found.{c}").alias(c) for c in counts),
        failed.alias("base_failed"), left.alias("own_words"),
        (~failed & (left >= own_words) & (100 * left >= own_percent * n_words)).alias("kept"), F.col("_clean").alias("clean_text"),
    )
    return both.withColumn(result, judged).drop("_found", "_clean")


def quality_rules(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", host_column: str = "source", **limits: int) -> DataFrame:
    """One row per row of ``docs`` with its id and the fields of ``judge_documents``, which also has the ``limits``.

    Null ids and repeated rows keep their own rows; other columns are ignored.
    """
    docs = docs.select(*dict.fromkeys([id_column, text_column, host_column]))
    return judge_documents(docs, text_column, host_column, "_judged", **limits).select(id_column, "_judged.*")
