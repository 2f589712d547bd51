"""Build small topic tables for tests and write them as a table folder."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import DataFrame, SparkSession

from keyflow.sources.topics import TOPIC_SCHEMAS

UTC = dt.timezone.utc
BASE = dt.datetime(2026, 3, 10, tzinfo=UTC)


def at(seconds: float) -> dt.datetime:
    return BASE + dt.timedelta(seconds=seconds)


def topic_frame(spark: SparkSession, topic: str, rows: list[tuple]) -> DataFrame:
    """rows: (topic_partition, record_offset, record_ts, key, value)."""
    return spark.createDataFrame(rows, TOPIC_SCHEMAS[topic])


def write_tables(spark: SparkSession, tables: dict[str, list[tuple]], folder: str | None = None) -> str:
    """Write each topic's rows to ``<folder>/<topic>.parquet``; returns the folder."""
    folder = folder or tempfile.mkdtemp(prefix="keyflow-tables-")
    for topic, rows in tables.items():
        topic_frame(spark, topic, rows).coalesce(1).write.mode("overwrite").parquet(
            os.path.join(folder, f"{topic}.parquet")
        )
    return folder
