"""Prepare a corpus of documents for training a language model, one stage after another.

Each stage takes the documents that the stage before it kept, applies one operator of
``marketfold.llm``, and acts on what that finds. ``run`` does all of them over a folder of tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketfold.llm import decontaminate, jaccard, packing, perplexity, secret_scan
from marketfold.llm.jobs import table
from marketfold.llm.tokens import tokenizer_file
from marketfold.session import broadcast_bounded, materialize


def without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The documents whose ``doc_id`` is not among ``ids``. A short list is broadcast, a long one joined."""
    return docs.join(broadcast_bounded(materialize(ids.select("doc_id").distinct(), "dropped-ids")), "doc_id", "left_anti").select(docs.columns)


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that read unlike those labelled as good."""
    trusted = table(spark, folder, "labels").where("quality = 1").select("doc_id")
    return perplexity.rate_quality(docs, perplexity.fit_quality(docs, trusted)).where("keep").select(docs.columns)


def keep_distinct(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of each group of similar documents, keep the one with the smallest id."""
    return without(docs, jaccard.group_similar(docs).where("component_id < doc_id"))


def drop_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that give away a benchmark question."""
    return without(docs, decontaminate.find_leaks(docs, table(spark, folder, "benchmark")))


def redact_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace passwords, keys and tokens in the texts."""
    clean = secret_scan.find_secrets(docs, out="secrets_found", redact=True)
    return clean.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of the documents, placed in training sequences."""
    return packing.pack_documents(docs, tokenizer_file("byte_bpe_50k.json"), end_id=1)


STAGES = [
    ("quality", keep_good),
    ("near duplicates", keep_distinct),
    ("decontamination", drop_leaks),
    ("secrets", redact_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of a folder; what each keeps is written before the next one reads it."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), f"corpus-{name.replace(' ', '-')}")
    return docs
