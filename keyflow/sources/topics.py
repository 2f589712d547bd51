"""Topic dumps: declared schemas, batch and streaming readers, copy removal.

Each topic table is the raw export of one keyed input topic, as an
at-least-once export delivers it: ``topic_partition`` and ``record_offset``
identify a record, ``record_ts`` is producer time, and the key and value are
raw text. Exact re-delivered copies share partition and offset and must count
once.
"""

from __future__ import annotations

import os
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

POSITION = ["topic_partition", "record_offset"]

_COMMON = [
    T.StructField("topic_partition", T.IntegerType(), True),
    T.StructField("record_offset", T.LongType(), True),
    T.StructField("record_ts", T.TimestampType(), True),
]


def _topic(key: str, value: str) -> T.StructType:
    return T.StructType(
        _COMMON
        + [T.StructField(key, T.StringType(), True), T.StructField(value, T.StringType(), True)]
    )


# Declared schema of every topic dump: position, producer time, key, value.
TOPIC_SCHEMAS: dict[str, T.StructType] = {
    "text_lines": _topic("record_key", "line"),
    "colour_votes": _topic("record_key", "line"),
    "bank_transactions": _topic("customer_key", "payload"),
    "profile_changes": _topic("user_key", "profile"),
    "purchase_events": _topic("user_key", "purchase"),
    "season_votes": _topic("record_key", "line"),
}


def topic_path(tables_dir: str, topic: str) -> str:
    return f"{tables_dir.rstrip('/')}/{topic}.parquet"


def read_topic(spark: SparkSession, tables_dir: str, topic: str) -> DataFrame:
    """Read a topic dump as a batch DataFrame with its declared schema."""
    return spark.read.schema(TOPIC_SCHEMAS[topic]).parquet(topic_path(tables_dir, topic))


def read_topic_stream(
    spark: SparkSession,
    source: str | DataFrame,
    topic: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read a topic as a stream from its earliest record.

    ``source`` is a folder of Parquet files that grows as the topic grows, a
    single Parquet file (streamed through its folder with a name filter), or
    a streaming DataFrame of any format that has the topic's columns.
    """
    if isinstance(source, DataFrame):
        return source.select(*[F.col(f.name).cast(f.dataType) for f in TOPIC_SCHEMAS[topic]])
    reader = spark.readStream.schema(TOPIC_SCHEMAS[topic])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if source.endswith(".parquet") and not _is_dir(spark, source):
        folder, name = os.path.split(source.rstrip("/"))
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(source)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on the cluster file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def distinct_records(df: DataFrame) -> DataFrame:
    """Keep one row per record: re-delivered copies share partition and offset.

    Copies are equal in every column, so a plain ``distinct`` over columns
    that include the position is the same as de-duplicating on the position,
    and it runs as a hash aggregation (no sort) with map-side partial
    de-duplication.
    """
    missing = [c for c in POSITION if c not in df.columns]
    if missing:
        raise ValueError(f"copy removal needs the record position; missing {missing}")
    return df.distinct()


def instant(value: str | datetime) -> Column:
    """A TIMESTAMP literal for an ISO-8601 instant, independent of session zone."""
    if isinstance(value, str):
        value = datetime.fromisoformat(value.replace("Z", "+00:00"))
    if value.tzinfo is None:
        value = value.replace(tzinfo=timezone.utc)
    epoch = datetime(1970, 1, 1, tzinfo=timezone.utc)
    delta = value - epoch
    micros = (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds
    return F.timestamp_micros(F.lit(micros))


def produced_before(df: DataFrame, cutoff: str | datetime) -> DataFrame:
    """Records whose producer time is strictly before ``cutoff``."""
    return df.filter(F.col("record_ts") < instant(cutoff))


def produced_from(df: DataFrame, cutoff: str | datetime) -> DataFrame:
    """Records whose producer time is at or after ``cutoff``."""
    return df.filter(F.col("record_ts") >= instant(cutoff))


def utc_day(ts: Column) -> Column:
    """UTC calendar day of a TIMESTAMP, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))
