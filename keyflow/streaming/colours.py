"""The continuous colour tally with retractions.

Valid choices go to an intermediate table keyed by user, which is read back as
a stream. Each batch is reduced to its users' latest choices, so a user who
votes very often costs no more than any other, and these are compared with the
stored choices: a user who moves takes 1 from the old colour and gives 1 to
the new. A choice older than the stored one, or a re-delivered copy, changes
nothing, so the result does not depend on batch boundaries. Each batch upserts
the colours that are new or whose count changed, zeros included, and adds them
to the tally's update history.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from keyflow.operators.changelog import RECORD_ORDER
from keyflow.operators.store import AppendTable, CommitLog, UpsertTable, scratch_tables, stored
from keyflow.plans.colours import add_counts, choices_of, current_colours, moves
from keyflow.session import work_dir
from keyflow.sources.replay import DayFeed, all_days, play, stop
from keyflow.sources.topics import read_topic, read_topic_stream, topic_path, utc_day
from keyflow.streaming.common import buckets_for, make_dirs, run_to_end, start_append_files, start_batches

CHOICE_SCHEMA = "topic_partition int, record_offset long, record_ts timestamp, user string, colour string"


@dataclass
class ColourTables:
    """What the job keeps under its output folder."""

    out_dir: str
    buckets: int = 8

    def __post_init__(self) -> None:
        users = "user string, colour string, topic_partition int, record_offset long"
        self.users = UpsertTable(f"{self.out_dir}/users", users, ["user"], RECORD_ORDER, buckets=self.buckets)
        self.tally = UpsertTable(f"{self.out_dir}/tally", "colour string, count long", ["colour"], buckets=1)
        self.updates = AppendTable(f"{self.out_dir}/updates", "day date, colour string, count long")


def add_choices(spark: SparkSession, tables: ColourTables, choices: DataFrame, batch_id: int) -> DataFrame:
    """Move the users of new choices in the stored tally; returns the colours that are new or changed."""
    latest = stored(current_colours(choices), "colour_choices", spark)
    deltas = moves(latest, tables.users.read(spark, batch_id - 1, touching=latest))
    before = tables.tally.read(spark, batch_id - 1)
    changed = stored(add_counts(before, deltas, choices).join(before, ["colour", "count"], "left_anti"), "colour_tally", spark)
    tables.users.write(latest, batch_id)
    tables.tally.write(changed, batch_id)
    return changed


def start_colour_tally(
    spark: SparkSession,
    source: str | DataFrame,
    out_dir: str,
    max_files_per_trigger: int | None = None,
    once: bool = True,
    buckets: int = 8,
) -> list[StreamingQuery]:
    """Start the hand-off and tally queries over the vote topic at ``source``.

    The first query writes valid (user, colour) choices to an intermediate
    keyed table with Spark's exactly-once file sink; the second reads that
    table as a stream (only committed files) and keeps the tally. With
    ``once`` the hand-off runs to the end before the tally starts.
    """
    tables = ColourTables(out_dir, buckets)

    def write(batch: DataFrame, batch_id: int) -> None:
        with scratch_tables():
            choices = stored(batch, "colour_choices", spark)
            changed = add_choices(spark, tables, choices, batch_id)
            day = choices.agg(F.max(utc_day(F.col("record_ts"))).alias("day"))
            tables.updates.write(changed.join(F.broadcast(day)).select("day", "colour", "count"), batch_id)

    src = read_topic_stream(spark, source, "colour_votes", max_files_per_trigger)
    handoff_path = f"{out_dir}/choices"
    handoff = start_append_files(
        choices_of(src, once=False), handoff_path, f"{out_dir}/_checkpoints/choices", once
    )
    if once:
        run_to_end(handoff)
    else:
        make_dirs(spark, handoff_path)
    handed = spark.readStream.schema(CHOICE_SCHEMA).parquet(handoff_path)
    return [handoff, start_batches(handed, write, out_dir, f"{out_dir}/_checkpoints/tally", once)]


def tally_table(spark: SparkSession, out_dir: str) -> DataFrame:
    return ColourTables(out_dir).tally.read(spark, CommitLog(out_dir).last(spark))


def colour_tally_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the continuous tally over all available votes; return the tally."""
    out = work_dir(spark, "colour_tally_stream")
    source = topic_path(tables_dir, "colour_votes")
    run_to_end(*start_colour_tally(spark, source, out, buckets=buckets_for(spark, source)))
    return tally_table(spark, out)


def colour_tally_stream_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the tally over a season's votes, one batch per day; return each day's new and changed counts."""
    out = work_dir(spark, "colour_tally_stream_updates")
    feed = DayFeed(read_topic(spark, tables_dir, "season_votes"), f"{out}/feed")
    n = buckets_for(spark, topic_path(tables_dir, "season_votes"))
    queries = start_colour_tally(spark, feed.stream(), out, once=False, buckets=n)
    play([feed], queries, all_days(feed))
    stop(queries)
    return ColourTables(out).updates.read(spark, CommitLog(out).last(spark))
