"""From raw documents to tokens: the stages of the training corpus, in order.

Each stage takes the documents that the one before it kept, written as Parquet in
between, so a stopped run can go on from the last finished stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from panelcast.llm import byte_pairs, decontaminate, languages, secret_scan, simhash
from panelcast.session import scratch_path, ship_package
from panelcast.sources.tables import load


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose language is recognised."""
    ship_package(spark)
    found = languages.identify(docs.select("*"), languages.train(docs))
    return found.where("accepted").select(*docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies, the one with the smallest id."""
    ship_package(spark)
    return simhash.keep_first(docs).select(*docs.columns)


def without_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no passage of a benchmark item."""
    ship_package(spark)
    found = decontaminate.mark_passages(docs, load(spark, folder, "benchmark"))
    return found.where("size(passages) = 0").select(*docs.columns)


def without_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with a mark in place of each secret; ``n_chars`` follows the new text."""
    found, _ = secret_scan.find_secrets(docs)
    clean = secret_scan.redact(found)
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        clean = clean.withColumn("n_chars", F.when(F.size("secrets") > 0, length).otherwise(F.col("n_chars")))
    return clean.select(*docs.columns)


def tokenized(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents with their ``tokens``, and whether these decode to the very text."""
    ship_package(spark)
    return byte_pairs.encode_exactly(docs)


STAGES = [
    ("language", known_language),
    ("near duplicates", one_of_each_group),
    ("benchmark", without_benchmark),
    ("secrets", without_secrets),
    ("tokens", tokenized),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = load(spark, folder, "documents")
    saved = scratch_path(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{saved}/{number}")
        docs = spark.read.parquet(f"{saved}/{number}")
    return docs
