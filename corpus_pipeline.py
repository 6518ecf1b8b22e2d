"""Prepares a text corpus for training: filters, deduplicates, decontaminates and tokenizes it.

Each stage takes the documents that the one before kept and is stored before the next begins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skywatts.llm import byte_pairs, near_duplicates, quality_classifier, quality_rules
from skywatts.llm.decontamination import benchmark_passages
from skywatts.llm.queries import GOOD, vocabulary_path
from skywatts.session import TemporaryTables
from skywatts.sources.tables import read_table


def _only(docs: DataFrame, chosen: DataFrame, how: str) -> DataFrame:
    """The documents whose id and text are among the chosen (``left_semi``) or not (``left_anti``)."""
    chosen = chosen.select(F.col("doc_id").alias("_id"), F.col("text_print").alias("_print"))
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64("text") == F.col("_print"))
    return docs.join(chosen, same, how)


def keep_good_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that the quality classifier, learned from all labels, rejects."""
    labels = read_table(spark, folder, "labels", ["doc_id", "quality"])
    classifier = quality_classifier.fit_classifier(docs, labels)
    return docs.where(quality_classifier.quality_score(classifier)("text") >= GOOD)


def apply_quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that fail the quality rules, and boilerplate lines from the others."""
    judged = quality_rules.judge_documents(docs, result="_quality").where("_quality.kept")
    return judged.withColumn("text", F.col("_quality.clean_text")).drop("_quality")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group of near duplicates; of repeated rows, one stays."""
    again = near_duplicates.near_duplicates(docs).where("not stays")
    return _only(docs, again, "left_anti").withColumn("_print", F.xxhash64("text")).dropDuplicates(["doc_id", "_print"]).drop("_print")


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that hold passages of the benchmark."""
    found = benchmark_passages(docs, read_table(spark, folder, "benchmark", ["item_id", "text"]), result="_benchmark")
    return found.where("_benchmark.n_hit = 0").drop("_benchmark")


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each document, and whether they decode to exactly its text."""
    code = byte_pairs.round_trip(spark, vocabulary_path("byte_bpe_50k.json"))
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), code("text").alias("coded"))
    return docs.select(
        "doc_id",
        F.size("coded.ids").cast("long").alias("n_tokens"),
        F.col("coded.ids").alias("token_ids"),
        (F.col("coded.text") == F.col("text")).alias("round_trip"),
    )


STAGES = [
    ("quality classifier", keep_good_text),
    ("quality rules", apply_quality_rules),
    ("near duplicates", drop_near_duplicates),
    ("benchmark passages", drop_benchmark_text),
    ("tokens", tokenize),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The tokenized corpus from the ``documents`` table of a data folder."""
    docs = read_table(spark, folder, "documents")
    with TemporaryTables(spark, "corpus") as tables:
        for _, stage in STAGES[:-1]:
            docs = tables.store(stage(spark, docs, folder))
        return tables.keep(STAGES[-1][1](spark, docs, folder))
