"""Shared plumbing for the continuous jobs.

A job's state lives in stored tables that each micro-batch extends, and all that
a batch writes becomes visible at once, when the job's commit log names it.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from keyflow.operators.store import CommitLog

# Input bytes per bucket when a job sizes its tables from its input.
BYTES_PER_BUCKET = 128 * 1024 * 1024


def input_bytes(spark: SparkSession, *paths: str) -> int:
    """Total size of the files under ``paths`` on the cluster file system."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    total = 0
    for p in paths:
        hpath = jvm.org.apache.hadoop.fs.Path(p)
        total += hpath.getFileSystem(conf).getContentSummary(hpath).getLength()
    return total


def make_dirs(spark: SparkSession, path: str) -> None:
    """Create ``path`` (and parents) on the cluster file system if missing."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(hpath)


def buckets_for(spark: SparkSession, *paths: str) -> int:
    """Buckets of a job's stored tables: one per 128 MB of the input at ``paths``, at least 4."""
    return max(4, math.ceil(input_bytes(spark, *paths) / BYTES_PER_BUCKET))


def start_batches(
    df: DataFrame,
    write: Callable[[DataFrame, int], None],
    out_dir: str,
    checkpoint: str,
    once: bool = True,
    name: str | None = None,
) -> StreamingQuery:
    """Run a stream through ``write``, each batch committed in the log of ``out_dir`` when all is written."""
    return _trigger(
        df.writeStream.outputMode("append")
        .foreachBatch(CommitLog(out_dir).once(write))
        .option("checkpointLocation", checkpoint),
        once,
        name,
    )


def start_append_files(df: DataFrame, out_path: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Run an appending stream into Parquet files with Spark's exactly-once file sink."""
    return _trigger(
        df.writeStream.outputMode("append")
        .format("parquet")
        .option("path", out_path)
        .option("checkpointLocation", checkpoint),
        once,
        None,
    )


def _trigger(writer, once: bool, name: str | None) -> StreamingQuery:
    if name:
        writer = writer.queryName(name)
    if once:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def run_to_end(*queries: StreamingQuery) -> None:
    """Wait until every query has processed all available input."""
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()
