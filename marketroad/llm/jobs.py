"""Corpus jobs: each reads its table from a folder and returns one row for each of its rows."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketroad.llm import (
    centroids,
    decontamination,
    html_text,
    line_quality,
    mixing,
    packing,
    sharding,
    simhash,
    suffix_dedup,
    token_counts,
    toxicity,
    warc,
)
from marketroad.session import run_dir
from marketroad.sources.tables import table_path

SHARDS = 16
TOKEN_LIMIT = 512


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def page_main_text(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every web page, without menus, adverts, notices and the like."""
    texts = html_text.main_texts(_table(spark, root, "pages"))
    return texts.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def document_token_counts(
    spark: SparkSession, root: str, tokenizer_file: str | None = None, limit: int = TOKEN_LIMIT
) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of ``limit`` tokens.

    ``tokenizer_file`` defaults to ``byte_bpe_50k.json`` in the folder that the
    environment variable TOKENIZER_DIR names.
    """
    file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    counts = token_counts.count_tokens(_table(spark, root, "documents"), file)
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)


def _held_out(id_col: str = "doc_id"):
    return F.crc32(F.col(id_col).cast("string")) % 4 == 2


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """A calibrated toxicity score for every document; a quarter of the labels is held out to judge it."""
    docs, labels = _table(spark, root, "documents"), _table(spark, root, "labels")
    model = toxicity.fit_toxicity(docs, labels.where(~_held_out()))
    return model.score(docs).select("doc_id", _held_out().alias("held_out"), "score", "predicted")


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What taking every repeated 200-byte passage out of each document removes and leaves."""
    return suffix_dedup.removal_digest(_table(spark, root, "documents"))


def page_archive_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Every page written to web archives and read back, with its payload's length and digest."""
    path = run_dir(spark, "archives")
    warc.write_archives(_table(spark, root, "pages"), path)
    page = F.substring_index(F.col("record_id"), ":", -1).cast("long")
    read = warc.read_archives(spark, path).select(
        page.alias("page_id"), "record_type", F.substring_index("refers_to", ":", -1).cast("long").alias("refers_to"),
        F.octet_length("payload").cast("long").alias("payload_bytes"), F.sha1("payload").alias("payload_digest"),
    )
    # Only the payloads' figures go through the join.
    path = run_dir(spark, "captures")
    read.write.parquet(path)
    read = spark.read.parquet(path)
    stored = read.where("record_type = 'response'").select("page_id", "payload_bytes", "payload_digest")
    revisits = read.where("record_type = 'revisit'").select("page_id", "record_type", "refers_to")
    resolved = revisits.join(stored.withColumnRenamed("page_id", "refers_to"), "refers_to", "left")
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    return read.where("record_type = 'response'").select(columns).unionByName(resolved.select(columns))


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the probability that a balanced mix draws it, and whether it is drawn."""
    return mixing.mixing_probabilities(_table(spark, root, "documents"))


def benchmark_overlap(spark: SparkSession, root: str) -> DataFrame:
    """How far every document repeats passages of the benchmark, and of which items."""
    found = decontamination.find_benchmark(_table(spark, root, "documents"), _table(spark, root, "benchmark"))
    n_hit = F.aggregate("hits", F.lit(0).cast("long"), lambda n, h: n + h["after"] - h["first"])
    return found.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"),
    )


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Repetition measures of every document and whether the quality rules keep it."""
    judged = line_quality.judge_documents(_table(spark, root, "documents"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "n_shared_words"
    )


def document_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Every document's SimHash fingerprint and its group of near copies."""
    groups = simhash.near_duplicates(_table(spark, root, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def document_shards(spark: SparkSession, root: str, shards: int = SHARDS) -> DataFrame:
    """Every document's shard and place in it, and its shard if there were one more."""
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = _table(spark, root, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(F.encode(text, "UTF-8")).alias("text_crc32")
    )
    placed = sharding.assign_shards(rows, shards, grown="grown_shard")
    return sharding.slots_in_shards(placed, "doc_id").select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard"
    )


def packed_documents(spark: SparkSession, root: str, tokenizer_file: str | None = None) -> DataFrame:
    """Every piece of every document with its place in the training sequences.

    ``tokenizer_file`` is as for :func:`document_token_counts`.
    """
    file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return packing.pack_documents(_table(spark, root, "documents"), file).select(
        "doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset",
        "window", "step",
    )


def embedding_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Every usable embedding's cluster and distance, with how tight its cluster and the whole clustering are."""
    nearest, centres = centroids.cluster_vectors(_table(spark, root, "embeddings"))
    digests = [hashlib.sha256(",".join(map(str, centre)).encode()).hexdigest() for centre in centres.tolist()]
    names = spark.createDataFrame(list(enumerate(digests)), "cluster int, centroid_sha256 string")
    sums = nearest.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    whole = Window.partitionBy()  # one row for each cluster
    clusters = sums.join(names, "cluster").withColumn("inertia", F.sum("cluster_inertia").over(whole))
    return nearest.join(F.broadcast(clusters), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )
