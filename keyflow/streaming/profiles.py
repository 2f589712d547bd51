"""The continuously maintained profile table.

Each batch upserts the last record of the users it changes, deletes included.
A user's current record is the one with the largest (offset, partition), so an
older record arriving late, or a re-delivered copy, cannot change it, and the
stream needs no other state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from keyflow.operators.changelog import RECORD_ORDER
from keyflow.operators.store import CommitLog, UpsertTable
from keyflow.plans.profiles import SNAPSHOT_COLUMNS, compacted
from keyflow.session import work_dir
from keyflow.sources.topics import read_topic_stream, topic_path
from keyflow.streaming.common import buckets_for, run_to_end, start_batches

CHANGES = "topic_partition int, record_offset long, record_ts timestamp, user_key string, profile string"


def changelog_table(out_dir: str, buckets: int = 8) -> UpsertTable:
    """Each user's last record, as the job under ``out_dir`` keeps it."""
    return UpsertTable(f"{out_dir}/changelog", CHANGES, ["user_key"], RECORD_ORDER, buckets=buckets)


def start_profile_table(
    spark: SparkSession,
    source: str | DataFrame,
    out_dir: str,
    max_files_per_trigger: int | None = None,
    once: bool = True,
    buckets: int = 8,
) -> list[StreamingQuery]:
    """Keep the profile table current with the changelog at ``source``."""
    changes = read_topic_stream(spark, source, "profile_changes", max_files_per_trigger)
    table = changelog_table(out_dir, buckets)

    def write(batch: DataFrame, batch_id: int) -> None:
        table.write(compacted(batch), batch_id)

    return [start_batches(changes, write, out_dir, f"{out_dir}/_checkpoints/changelog", once)]


def profile_table(spark: SparkSession, out_dir: str) -> DataFrame:
    rows = changelog_table(out_dir).read(spark, CommitLog(out_dir).last(spark))
    return rows.filter(F.col("profile").isNotNull()).select(*SNAPSHOT_COLUMNS)


def profile_snapshot_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Maintain the profile table from the changelog stream; return the live users."""
    out = work_dir(spark, "profile_snapshot_stream")
    source = topic_path(tables_dir, "profile_changes")
    run_to_end(*start_profile_table(spark, source, out, buckets=buckets_for(spark, source)))
    return profile_table(spark, out)
