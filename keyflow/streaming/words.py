"""The continuous word count.

Each batch drops the records that an earlier one had, adds its words to the
stored counts and sets null lines aside. With the update history kept, it also
writes each occurrence's new running count, going on from the stored ones.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from keyflow.operators.running import Running, order_chunks, running_aggregates
from keyflow.operators.seen import SeenRecords
from keyflow.operators.store import AppendTable, CommitLog, UpsertTable, scratch_tables, stored
from keyflow.plans.words import count_words, null_line_rejects, token_rows
from keyflow.session import work_dir
from keyflow.sources.replay import DayFeed, all_days, play, stop
from keyflow.sources.topics import POSITION, read_topic, read_topic_stream, topic_path
from keyflow.streaming.common import buckets_for, run_to_end, start_batches

ORDER = ["record_ts", "topic_partition", "record_offset"]


@dataclass
class WordTables:
    """What the job keeps under its output folder."""

    out_dir: str
    buckets: int = 8

    def __post_init__(self) -> None:
        self.counts = UpsertTable(f"{self.out_dir}/counts", "word string, count long", ["word"], buckets=self.buckets)
        self.seen = SeenRecords(f"{self.out_dir}/seen", buckets=self.buckets)
        self.rejects = AppendTable(
            f"{self.out_dir}/rejects",
            "topic_partition int, record_offset long, record_ts timestamp, record_key string, reason string",
        )
        self.updates = AppendTable(
            f"{self.out_dir}/updates", "topic_partition int, record_offset long, token_pos int, word string, count long"
        )


def add_words(spark: SparkSession, counts: UpsertTable, lines: DataFrame, batch_id: int) -> None:
    """Add the words of new records to the stored counts."""
    new = stored(count_words(lines), "word_counts", spark)
    before = counts.read(spark, batch_id - 1, touching=new).join(new.select("word"), "word", "left_semi")
    counts.write(before.unionByName(new).groupBy("word").agg(F.sum("count").alias("count")), batch_id)


def running_counts(spark: SparkSession, counts: UpsertTable, lines: DataFrame, batch_id: int) -> DataFrame:
    """Each occurrence in new records with its word's count up to it, earlier batches included."""
    tokens = token_rows(order_chunks(lines.filter(F.col("line").isNotNull()).select(*ORDER, "line"), ORDER))
    before = counts.read(spark, batch_id - 1, touching=tokens)
    one = Running("count", "sum", F.lit(1).cast("long"))
    counted = running_aggregates(tokens, ["word"], [*ORDER, "token_pos"], [one], start=before)
    return counted.select(*POSITION, F.col("token_pos").cast("int"), "word", F.col("count").cast("long"))


def start_word_count(
    spark: SparkSession,
    source: str | DataFrame,
    out_dir: str,
    max_files_per_trigger: int | None = None,
    once: bool = True,
    buckets: int = 8,
    history: bool = False,
) -> list[StreamingQuery]:
    """Start the word count over the text-line topic at ``source``; ``history`` keeps every update."""
    tables = WordTables(out_dir, buckets)

    def write(batch: DataFrame, batch_id: int) -> None:
        with scratch_tables():
            lines = stored(tables.seen.fresh(spark, batch, batch_id), "text_lines", spark)
            if history:
                tables.updates.write(running_counts(spark, tables.counts, lines, batch_id), batch_id)
            add_words(spark, tables.counts, lines, batch_id)
            tables.rejects.write(null_line_rejects(lines), batch_id)

    lines = read_topic_stream(spark, source, "text_lines", max_files_per_trigger)
    return [start_batches(lines, write, out_dir, f"{out_dir}/_checkpoints/counts", once)]


def word_counts_table(spark: SparkSession, out_dir: str, through: int | None = None) -> DataFrame:
    """The counts after the last finished batch, or as they were after batch ``through``."""
    last = CommitLog(out_dir).last(spark)
    return WordTables(out_dir).counts.read(spark, last if through is None else min(through, last))


def word_count_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the continuous word count over all available lines; return the counts."""
    out = work_dir(spark, "word_count_stream")
    source = topic_path(tables_dir, "text_lines")
    run_to_end(*start_word_count(spark, source, out, buckets=buckets_for(spark, source)))
    return word_counts_table(spark, out)


def _line_feed(spark: SparkSession, tables_dir: str, out_dir: str) -> DayFeed:
    return DayFeed(read_topic(spark, tables_dir, "text_lines"), f"{out_dir}/feed")


def word_count_updates_stream(spark: SparkSession, tables_dir: str, days_at_once: int = 7) -> DataFrame:
    """Run the word count over lines that arrive day by day; return every update of a count."""
    out = work_dir(spark, "word_count_updates_stream")
    feed, n = _line_feed(spark, tables_dir, out), buckets_for(spark, topic_path(tables_dir, "text_lines"))
    queries = start_word_count(spark, feed.stream(), out, once=False, buckets=n, history=True)
    play([feed], queries, all_days(feed), days_at_once)
    stop(queries)
    return WordTables(out).updates.read(spark, CommitLog(out).last(spark))


def word_count_stream_restart(
    spark: SparkSession, tables_dir: str, stop_before: str = "2026-03-16", days_at_once: int = 7
) -> DataFrame:
    """Stop the word count when all days before ``stop_before`` are counted, resume it; return both counts."""
    out = work_dir(spark, "word_count_stream_restart")
    feed, n = _line_feed(spark, tables_dir, out), buckets_for(spark, topic_path(tables_dir, "text_lines"))
    border, at_stop = dt.date.fromisoformat(stop_before), -1
    for days in ([d for d in feed.days if d < border], [d for d in feed.days if d >= border]):
        at_stop = CommitLog(out).last(spark)
        queries = start_word_count(spark, feed.stream(), out, once=False, buckets=n)
        play([feed], queries, days, days_at_once)
        stop(queries)
    before = word_counts_table(spark, out, at_stop).withColumnRenamed("count", "count_at_stop")
    counts = word_counts_table(spark, out).join(before, "word", "left")
    return counts.select("word", F.coalesce("count_at_stop", F.lit(0)).cast("long").alias("count_at_stop"), "count")
