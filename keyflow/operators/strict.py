"""Strict mode: stopping at bad records instead of quarantining them.

A strict run takes each topic partition in record order and stops at its first
bad record. ``reason`` says what is wrong with a record and is null for good ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyflow.operators.store import stored


class BadRecordError(ValueError):
    """A strict job met a record that it cannot process."""


def stop_at_bad_record(rejects: DataFrame) -> None:
    """Raise :class:`BadRecordError` naming the first of the rejected records, if there are any."""
    first = rejects.agg(F.min(F.struct("topic_partition", "record_offset", "reason")).alias("r")).first()["r"]
    if first:
        raise BadRecordError(
            f"partition {first['topic_partition']}, offset {first['record_offset']}: {first['reason']}"
        )


def stop_points(records: DataFrame) -> DataFrame:
    """Where a strict run over ``records`` (each once, with ``reason``) stops in each partition.

    Returns one row per partition: its first bad record's offset and reason
    (null if it has none), and the numbers of records before and after it.
    The stops, one row per topic partition, are shared with every worker.
    """
    records = stored(records.select("topic_partition", "record_offset", "reason"), "strict_records")
    bad = F.when(F.col("reason").isNotNull(), F.struct("record_offset", "reason"))
    stops = records.groupBy("topic_partition").agg(F.min(bad).alias("stop"))
    stop_offset = F.col("stop.record_offset")
    return (
        records.drop("reason")
        .join(F.broadcast(stops), "topic_partition")
        .groupBy("topic_partition", "stop")
        .agg(
            F.count_if(stop_offset.isNull() | (F.col("record_offset") < stop_offset)).alias("records_before"),
            F.count_if(F.col("record_offset") > stop_offset).alias("records_after"),
        )
        .select(
            "topic_partition",
            stop_offset.alias("stop_offset"),
            F.col("stop.reason").alias("reason"),
            "records_before",
            "records_after",
        )
    )
