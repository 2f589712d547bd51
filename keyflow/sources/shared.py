"""Readers for the shared warehouse tables the keyed jobs also run over."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one shared table (``documents``, ``events``, ``orders``, ``customer``)."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
