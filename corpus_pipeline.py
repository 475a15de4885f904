"""A training corpus from raw documents, in five stages.

Toxic documents go, one document of each group of near copies stays, documents
that repeat benchmark passages go, sources, languages and topics are balanced,
and the rest is dealt to shards. Each stage takes ``(spark, docs, folder)`` and
returns a DataFrame; ``run`` writes each result as Parquet and reads it again
for the next stage. Every stage but the last returns the columns it was given,
and an empty table stays empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketroad.llm import decontamination, mixing, sharding, simhash, toxicity
from marketroad.session import run_dir
from marketroad.sources.tables import table_path

SHARDS = 16


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the toxicity model, fitted to the labels of these documents, doesn't reject.

    A NULL or empty text stays, and so do repeated rows that aren't toxic.
    """
    labels = spark.read.parquet(table_path(root, "labels"))
    return toxicity.fit_toxicity(docs, labels).accepted(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near copies.

    Texts without words, NULL among them, are copies of each other.
    """
    return simhash.one_of_each(docs)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without any benchmark passage; a NULL text has none."""
    return decontamination.without_benchmark(docs, spark.read.parquet(table_path(root, "benchmark")))


def balance(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents drawn so that no source, language or topic dominates.

    A NULL source or language counts as a value of its own. Repeated rows are drawn together.
    """
    return mixing.mixed(docs)


def deal_to_shards(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents with their ``shard``, which depends on the id; repeated and NULL ids share one."""
    return sharding.assign_shards(docs, SHARDS)


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("benchmark", drop_benchmark_copies),
    ("mixing", balance),
    ("sharding", deal_to_shards),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents in ``root``."""
    docs = spark.read.parquet(table_path(root, "documents"))
    for name, stage in STAGES:
        path = run_dir(spark, f"corpus-{name.replace(' ', '-')}")
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
