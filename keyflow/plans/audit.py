"""Audits of the topic dumps: re-delivered copies, and where strict runs stop."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.functions.votes import vote_reject_reason
from keyflow.operators.strict import stop_points
from keyflow.plans.balances import STRICT_REASONS, decoded_records
from keyflow.sources.topics import POSITION, distinct_records, read_topic

#: The topics whose deliveries are audited.
AUDITED = ("text_lines", "colour_votes", "bank_transactions", "profile_changes", "purchase_events")


def redelivery_of(dump: DataFrame, table_name: str) -> DataFrame:
    """Per partition: rows, distinct records, extra copies, offset range.

    Two partially aggregated group-bys: copies collapse per (partition,
    offset), then partitions are summarised.
    """
    per_record = dump.groupBy("topic_partition", "record_offset").agg(F.count(F.lit(1)).alias("n"))
    per_part = per_record.groupBy("topic_partition").agg(
        F.sum("n").cast("long").alias("rows"),
        F.count(F.lit(1)).alias("records"),
        F.min("record_offset").alias("min_offset"),
        F.max("record_offset").alias("max_offset"),
    )
    return per_part.select(
        F.lit(table_name).alias("table_name"),
        "topic_partition",
        "rows",
        "records",
        (F.col("rows") - F.col("records")).alias("extra_copies"),
        "min_offset",
        "max_offset",
    )


def redelivery_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Re-delivery audit over the main topic dumps."""
    parts = [redelivery_of(read_topic(spark, tables_dir, t), t) for t in AUDITED]
    return reduce(DataFrame.unionByName, parts)


def strict_mode_stops(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where strict runs of the word count, colour tally and balance jobs stop in each partition, and why."""
    lines, votes = (
        distinct_records(read_topic(spark, tables_dir, topic).select(*POSITION, "line"))
        for topic in ("text_lines", "colour_votes")
    )
    reason = F.col("reason")
    checked = {
        "text_lines": lines.withColumn("reason", F.when(F.col("line").isNull(), F.lit("null_line"))),
        "colour_votes": votes.withColumn("reason", vote_reject_reason(F.col("line"))),
        "bank_transactions": decoded_records(read_topic(spark, tables_dir, "bank_transactions")).withColumn(
            "reason", F.when(reason.isin(STRICT_REASONS), reason)
        ),
    }
    parts = [stop_points(records).select(F.lit(name).alias("table_name"), "*") for name, records in checked.items()]
    return reduce(DataFrame.unionByName, parts)
