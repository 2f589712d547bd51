"""Continuous jobs: results do not depend on batch boundaries or restarts.

Each topic is split into several Parquet files (so re-delivered copies can
land in different micro-batches). The job first sees only some files, is
run to the end and stopped, then resumes on the same checkpoint after the
remaining files arrive. Its final table must equal the batch job's.
"""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from keyflow.operators.store import CommitLog
from keyflow.plans import balances, colours, profiles, words
from keyflow.sources.topics import read_topic
from keyflow.streaming import balances as s_balances
from keyflow.streaming import colours as s_colours
from keyflow.streaming import profiles as s_profiles
from keyflow.streaming import words as s_words
from keyflow.streaming.common import run_to_end
from tests.conftest import data_dir, spark_rows

PARTS = 4


def split_topic(spark, tables: str, topic: str, folder: str) -> list[str]:
    """Write the topic as PARTS files; returns their paths, in arrival order."""
    df = read_topic(spark, tables, topic).withColumn("_part", F.abs(F.xxhash64(F.col("record_offset"), F.col("record_ts"), F.rand(7))) % PARTS)
    staged = os.path.join(folder, "_staged")
    df.write.partitionBy("_part").parquet(staged)
    return [os.path.join(staged, f"_part={i}") for i in range(PARTS)]


def feed(spark, parts: list[str], target: str, topic: str) -> None:
    """Move the given staged parts into the live topic folder as new files."""
    for p in parts:
        spark.read.parquet(p).write.mode("append").parquet(target)


def run_in_two_steps(spark, topic, start, tables):
    work = tempfile.mkdtemp(prefix="keyflow-stream-")
    parts = split_topic(spark, tables, topic, work)
    live = os.path.join(work, topic)
    out = os.path.join(work, "out")
    feed(spark, parts[:2], live, topic)
    run_to_end(*start(spark, live, out, max_files_per_trigger=1))
    feed(spark, parts[2:], live, topic)
    run_to_end(*start(spark, live, out, max_files_per_trigger=1))
    return out


def test_word_count_stream_resumes(spark):
    tables = data_dir("odd")
    out = run_in_two_steps(spark, "text_lines", s_words.start_word_count, tables)
    assert spark_rows(s_words.word_counts_table(spark, out)) == spark_rows(words.word_counts(words.lines(spark, tables)))
    rejects = s_words.WordTables(out).rejects.read(spark, CommitLog(out).last(spark))
    assert spark_rows(rejects) == spark_rows(words.word_count_rejects(spark, tables))


def test_stream_reads_any_source(spark):
    """A streaming DataFrame of another format, here JSON lines, takes the place of the Parquet folder."""
    tables = data_dir("odd")
    work = tempfile.mkdtemp(prefix="keyflow-json-")
    lines = read_topic(spark, tables, "text_lines")
    lines.write.json(os.path.join(work, "lines"))
    source = spark.readStream.schema(lines.schema).json(os.path.join(work, "lines"))
    run_to_end(*s_words.start_word_count(spark, source, os.path.join(work, "out")))
    counts = s_words.word_counts_table(spark, os.path.join(work, "out"))
    assert spark_rows(counts) == spark_rows(words.word_counts(words.lines(spark, tables)))


def test_balance_stream_resumes(spark):
    tables = data_dir("odd")
    out = run_in_two_steps(spark, "bank_transactions", s_balances.start_account_balances, tables)
    assert spark_rows(s_balances.balances_table(spark, out)) == spark_rows(
        balances.balances_of(balances.transactions(spark, tables))
    )


def test_colour_stream_resumes(spark):
    tables = data_dir("odd")
    out = run_in_two_steps(spark, "colour_votes", s_colours.start_colour_tally, tables)
    assert spark_rows(s_colours.tally_table(spark, out)) == spark_rows(
        colours.tally(colours.choices_of(colours.votes(spark, tables)))
    )


def test_profile_stream_resumes(spark):
    tables = data_dir("odd")
    out = run_in_two_steps(spark, "profile_changes", s_profiles.start_profile_table, tables)
    assert spark_rows(s_profiles.profile_table(spark, out)) == spark_rows(
        profiles.current_profiles(profiles.changes(spark, tables))
    )


def test_balance_stream_replays_uncommitted_batch_once(spark):
    """A batch whose output was written but not committed is re-run with the same id.

    The job is run in several batches; then the last batch's commit marker is
    removed from the checkpoint, as if the job died after the sink wrote. On
    restart the batch runs again and overwrites its own output, so no
    transaction is applied twice.
    """
    tables = data_dir("odd")
    work = tempfile.mkdtemp(prefix="keyflow-replay-")
    parts = split_topic(spark, tables, "bank_transactions", work)
    live = os.path.join(work, "bank_transactions")
    out = os.path.join(work, "out")
    feed(spark, parts, live, "bank_transactions")
    run_to_end(*s_balances.start_account_balances(spark, live, out, max_files_per_trigger=1))
    commits = os.path.join(out, "_checkpoints", "balances", "commits")
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    for name in (str(last), f".{last}.crc"):
        if os.path.exists(os.path.join(commits, name)):
            os.remove(os.path.join(commits, name))
    run_to_end(*s_balances.start_account_balances(spark, live, out, max_files_per_trigger=1))
    assert os.path.exists(os.path.join(commits, str(last)))
    assert spark_rows(s_balances.balances_table(spark, out)) == spark_rows(
        balances.balances_of(balances.transactions(spark, tables))
    )
