"""The operators applied to whole tables, with production parameters.

Each function takes the session and the folder of the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.llm import (
    chat,
    decontamination,
    mixing,
    neighbours,
    repeats,
    search,
    simhash,
    token_files,
    toxicity,
    urls,
    warc,
)


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def page_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive every page and report each record as read back."""
    pages = _table(spark, tables_dir, "pages")
    chunks = warc.archived(
        pages.select(F.col("page_id").alias("record_id"), F.col("url").alias("target_uri"), F.col("html").alias("payload"))
    )
    return chunks.filter("is_last").select(
        F.col("record_id").cast("long").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.col("refers_to").cast("long").alias("refers_to"),
        "target_uri",
    )


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix of the sources by weight takes of every document."""
    return mixing.mix_sources(_table(spark, tables_dir, "documents"))


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate component of every document."""
    return simhash.near_duplicates(_table(spark, tables_dir, "documents"))


def document_token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every document's token ids to files and report them as read back."""
    return token_files.token_files(_table(spark, tables_dir, "documents"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from the labels that are not held out."""
    docs, labels = _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels")
    scored = toxicity.toxicity(docs, labels.filter(~toxicity.held_out()))
    return scored.select(
        "doc_id", toxicity.held_out().alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that contain items of the benchmark, word for word or reworded."""
    return decontamination.find_items(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest neighbours of every fiftieth vector among all vectors."""
    vectors = _table(spark, tables_dir, "embeddings")
    return neighbours.nearest(vectors, vectors.filter("vec_id % 50 = 0"), 5)


def page_url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdict on the URL of every page, by rules and by the links between hosts."""
    return urls.judge_urls(_table(spark, tables_dir, "pages"))


def conversation_chats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every conversation with its roles repaired, rendered for training."""
    return chat.format_chats(_table(spark, tables_dir, "conversations"))


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without strings of 400 bytes that occur more than once."""
    cleaned = repeats.without_repeats(_table(spark, tables_dir, "documents"), 400)
    return cleaned.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def benchmark_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty documents that rank highest for every benchmark item."""
    return search.search(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"), 20)
