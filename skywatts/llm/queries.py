"""Each operator applied to the corpus tables of a data folder.

The folder holds ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality),
``benchmark`` (item_id, text) and ``pages`` (page_id, url, html) as Parquet.
"""

from __future__ import annotations

import os
import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skywatts.llm import byte_pairs, language_model, license_notices, near_duplicates, quality_classifier
from skywatts.llm import quality_rules as rules
from skywatts.llm import token_counts as counts
from skywatts.llm import url_rules, web_archives
from skywatts.llm.dataset_manifest import dataset_manifest, folded, joined_hash, row_hash
from skywatts.llm.decontamination import benchmark_passages
from skywatts.llm.packing import pack_documents
from skywatts.llm.source_divergence import source_divergence
from skywatts.session import TemporaryTables
from skywatts.sources.tables import read_table

#: A text counts as good from this score on.
GOOD = 0.7


def vocabulary_path(name: str) -> str:
    """A vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def fold(id_column: str, folds: int) -> Column:
    """A fixed part of the documents (0 to ``folds - 1``); a null id is in part 0."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string")) % folds, F.lit(0))


def _joined_hash(values: Column) -> Column:
    return F.sha2(F.array_join(values.cast("array<string>"), ","), 256)


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Number of tokens, and digests of the token ids and of the text decoded from them."""
    code = byte_pairs.round_trip(spark, vocabulary_path("byte_bpe_50k.json"))
    docs = read_table(spark, folder, "documents", ["doc_id", "text"]).select("doc_id", code("text").alias("coded"))
    return docs.select(
        "doc_id",
        F.size("coded.ids").cast("long").alias("n_tokens"),
        _joined_hash(F.col("coded.ids")).alias("ids_sha256"),
        F.sha2("coded.text", 256).alias("decoded_sha256"),
    )


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Words, tokens and log probability of each document under a unigram vocabulary."""
    count = counts.token_counter(spark, vocabulary_path("piece_bpe_32k.model"))
    return read_table(spark, folder, "documents", ["doc_id", "text"]).select("doc_id", count("text").alias("c")).select("doc_id", "c.*")


def licensed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """License notices in each document; the base ones are exact occurrences of three phrases."""
    base = [phrase for _, phrase in license_notices.NOTICES[:3]]
    docs = read_table(spark, folder, "documents", ["doc_id", "text"])
    docs = docs.select("doc_id", license_notices.license_notices()("text").alias("found")).select("doc_id", "found.*")
    exact = F.filter("notices", lambda n: (n["errors"] == 0) & n["phrase"].isin(base))
    labels = lambda notices: F.array_join(F.array_sort(F.array_distinct(F.transform(notices, lambda n: n["label"]))), ",")
    likeness = F.transform("notices", lambda n: 1 - n["errors"] / F.length(n["phrase"]))
    return docs.withColumn("base", exact).select(
        "doc_id",
        "n_words",
        F.size("base").cast("long").alias("n_base"),
        F.array_min(F.transform("base", lambda n: n["word"])).alias("first_word"),
        F.array_max(F.transform("base", lambda n: n["word"])).alias("last_word"),
        labels(F.col("base")).alias("base_labels"),
        labels(F.col("notices")).alias("labels"),
        F.coalesce(F.array_max(likeness), F.lit(0.0)).alias("score"),
    )


def ruled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of the quality rules for each document, and its text without boilerplate."""
    result = rules.quality_rules(read_table(spark, folder, "documents", ["doc_id", "text", "source"]))
    return result.drop("text_print")


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document that stand in benchmark passages, and the items these come from."""
    docs = read_table(spark, folder, "documents", ["doc_id", "text"])
    found = benchmark_passages(docs, read_table(spark, folder, "benchmark", ["item_id", "text"]), result="b")
    return found.select(
        "doc_id",
        "b.n_words",
        "b.n_hit",
        F.size("b.items").cast("long").alias("n_items"),
        _joined_hash(F.col("b.items")).alias("items_sha256"),
        (F.col("b.n_hit") > 0).alias("contaminated"),
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Writes all pages to web archives and reads their records back."""
    pages = read_table(spark, folder, "pages", ["page_id", "url", "html"])
    with TemporaryTables(spark, "web-archives") as tables:
        path = tables.path("packages")
        web_archives.write_archives(pages, path)
        number = pages.schema["page_id"].dataType
        return tables.keep(
            web_archives.read_archives(spark, path).select(
                F.col("id").cast(number).alias("page_id"),
                "payload_bytes",
                "payload_digest",
                F.col("type").alias("record_type"),
                F.col("refers_to").cast(number).alias("refers_to"),
            )
        )


def scored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of each document, learned from three quarters of the labels."""
    docs = read_table(spark, folder, "documents", ["doc_id", "text"])
    labels = read_table(spark, folder, "labels", ["doc_id", "quality"]).where(fold("doc_id", 4) != 2)
    score = quality_classifier.quality_score(quality_classifier.fit_classifier(docs, labels))
    docs = docs.select("doc_id", (fold("doc_id", 4) == 2).alias("held_out"), score("text").alias("score"))
    return docs.withColumn("predicted", (F.col("score") >= GOOD).cast("int"))


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path, site rule and verdict of each page's URL."""
    sites = [
        url_rules.site_rule("allow", "org"),
        url_rules.site_rule("block", "example.org", "/es/"),
        url_rules.site_rule("block", "example.org", "/en/1"),
        url_rules.site_rule("allow", "com", "/fr/"),
        url_rules.site_rule("block", "com", "/de/"),
    ]
    pages = read_table(spark, folder, "pages", ["page_id", "url"])
    judged = url_rules.judge_urls(pages, sites + url_rules.UNWANTED, result="j").select("page_id", "j.*")
    return judged.withColumn("rule", F.when(F.col("rule").isin([rule.name for rule in sites]), F.col("rule")))


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Log probabilities of each document, learned from six sevenths of them."""
    docs = read_table(spark, folder, "documents", ["doc_id", "text"])
    found = language_model.document_likelihood(docs, docs.where(fold("doc_id", 7) != 2), ["doc_id"])
    return found.select("doc_id", (fold("doc_id", 7) == 2).alias("held_out"), *found.columns[1:])


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their 3-word shingles."""
    docs = read_table(spark, folder, "documents", ["doc_id", "text"])
    found = near_duplicates.near_duplicates(docs, shingle=3, similarity=0.85)
    return found.select("doc_id", "n_shingles", "component_id", "kept")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of a document stands in sequences of 2,048 tokens."""
    docs = read_table(spark, folder, "documents", ["doc_id", "text"])
    pieces = pack_documents(docs, vocabulary_path("byte_bpe_50k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def diverging_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language are apart, and the words that mark each."""
    return source_divergence(read_table(spark, folder, "documents", ["text", "lang", "source"]))


def proved_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Manifest of all documents by language, and whether it finds the texts that lost their capital letters."""
    docs = read_table(spark, folder, "documents", ["doc_id", "source", "lang", "n_chars", "text"])
    leaf = lambda text: row_hash(*(F.col(name) for name in docs.columns[:-1]), text)
    small = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    tampered = F.crc32(F.col("doc_id").cast("string")) % 3 == 0
    leaves = docs.select("doc_id", "lang", leaf(F.col("text")).alias("leaf"), F.when(tampered, leaf(small)).alias("changed"))
    with TemporaryTables(spark, "manifest") as tables:
        proved = dataset_manifest(leaves, "lang", "doc_id", tables)
        siblings = F.flatten(F.transform("proof", lambda level: F.concat(level["before"], level["after"])))
        proved = proved.select(
            "doc_id",
            "leaf",
            "subroot",
            "root",
            joined_hash(siblings).alias("proof_sha256"),
            folded(F.coalesce("changed", "leaf"), F.col("proof")).alias("folded_root"),
        )
        return tables.keep(proved.withColumn("verified", F.col("folded_root") == F.col("root")))
