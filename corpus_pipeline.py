"""From raw documents to token files: the stages that prepare a training corpus.

Each stage takes the session, the documents that its predecessor kept and the
folder of the tables, and returns documents; the last one returns what it wrote.
A stage's result must be stored before the next stage is called, which deletes
the intermediate tables of the one before.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from keyflow.llm import decontamination, mixing, simhash, token_files, toxicity
from keyflow.operators.store import drop_tables, scratch_tables, stored

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

_intermediate: list[tuple[SparkSession, str]] = []


def _tidy(stage: Stage) -> Stage:
    """The stage, after deleting what the one before it needed."""

    @wraps(stage)
    def run(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        drop_tables(_intermediate)
        with scratch_tables(_intermediate):
            return stage(spark, docs, sf_dir)

    return run


@_tidy
def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model does not reject."""
    return toxicity.without_toxic(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


@_tidy
def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates, the one with the smallest id."""
    return simhash.without_near_duplicates(docs)


@_tidy
def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return decontamination.without_items(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


@_tidy
def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mixing.mixed_documents(docs)


@_tidy
def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token files of the corpus, one row per document as read back."""
    return token_files.token_files(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_sources),
    ("token_files", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table; each one's result is stored before the next reads it."""
    docs, before = spark.read.parquet(f"{sf_dir}/documents.parquet"), []
    for name, stage in STAGES[:-1]:
        result: list[tuple[SparkSession, str]] = []
        staged = stage(spark, docs, sf_dir)
        with scratch_tables(result):
            docs = stored(staged, f"pipeline-{name}")
        drop_tables(before)
        before = result
    return STAGES[-1][1](spark, docs, sf_dir)
