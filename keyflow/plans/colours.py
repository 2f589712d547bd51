"""Favourite-colour tally: users per colour by each user's latest valid choice.

Console lines become (user, colour) choices (see
:mod:`keyflow.functions.votes`); choices form an upserted user-to-colour
table; the tally counts users per colour with retractions, so a colour every
user has left stays with count 0. Records are ordered by offset, then
partition; re-delivered copies count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.functions.codec import encode_long
from keyflow.functions.votes import ALLOWED_COLOURS, is_valid_vote, vote_colour, vote_reject_reason, vote_user
from keyflow.operators.changelog import RECORD_ORDER, latest_per_key
from keyflow.operators.running import Running, order_chunks, running_aggregates
from keyflow.operators.store import TableStore
from keyflow.operators.strict import stop_at_bad_record
from keyflow.operators.tally import signed_changes, tally_current
from keyflow.session import work_dir
from keyflow.sources.topics import POSITION, distinct_records, produced_before, produced_from, read_topic

CUTOFF = "2026-03-16T00:00:00Z"


def votes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_topic(spark, tables_dir, "colour_votes")


def choices_of(vote_lines: DataFrame, once: bool = True) -> DataFrame:
    """Valid choices: (topic_partition, record_offset, record_ts, user, colour).

    With ``once=False`` re-delivered copies are kept: each user's latest
    choice and the colours ever chosen are the same with or without copies,
    so the tally and the user table skip the copy-removal shuffle.
    """
    recs = vote_lines.select(*POSITION, "record_ts", "line")
    valid = (distinct_records(recs) if once else recs).filter(is_valid_vote(F.col("line")))
    return valid.select(
        *POSITION,
        "record_ts",
        vote_user(F.col("line")).alias("user"),
        vote_colour(F.col("line")).alias("colour"),
    )


def current_colours(choices: DataFrame) -> DataFrame:
    """The upserted user-to-colour table: each user's last valid choice."""
    latest = latest_per_key(choices, "user", ["colour"], RECORD_ORDER)
    return latest.select("user", "colour", "topic_partition", "record_offset")


def tally(choices: DataFrame) -> DataFrame:
    """(colour, count) with zeros for colours every user left."""
    return tally_current(choices, "user", "colour", RECORD_ORDER, groups=ALLOWED_COLOURS)


def vote_rejects(vote_lines: DataFrame) -> DataFrame:
    recs = distinct_records(vote_lines.select(*POSITION, "record_ts", "line"))
    return recs.withColumn("reason", vote_reject_reason(F.col("line"))).filter(
        F.col("reason").isNotNull()
    )


def run_colour_tally(spark: SparkSession, tables_dir: str, out_dir: str, strict: bool = False) -> dict[str, str]:
    """The preference job: choices to an intermediate keyed table, read back, tallied.

    Writes the valid choices (the intermediate topic), the rejects, and the
    tally keyed by colour; returns their paths. With ``strict`` the job stops
    at a bad record.
    """
    store = TableStore(out_dir)
    src = votes(spark, tables_dir)
    if strict:
        stop_at_bad_record(vote_rejects(src))
    paths = {
        "choices": store.write(choices_of(src), "colour_choices", 1),
        "rejects": store.write(vote_rejects(src), "colour_vote_rejects", 1),
    }
    handed_off = store.read(spark, "colour_choices", 1)
    paths["tally"] = store.write(tally(handed_off), "colour_tally", 1)
    return paths


def colour_tally(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of users per favourite colour, each user counted by their latest choice."""
    paths = run_colour_tally(spark, tables_dir, work_dir(spark, "colour_tally"))
    return spark.read.parquet(paths["tally"])


def colour_choices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stream of valid (user, colour) choices, one row per valid record."""
    return choices_of(votes(spark, tables_dir))


def user_colour_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest valid colour per user, with the record that set it."""
    return current_colours(choices_of(votes(spark, tables_dir), once=False))


def colour_vote_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Console lines the preference job cannot parse, each with a reason."""
    return vote_rejects(votes(spark, tables_dir))


def colour_tally_as_of(spark: SparkSession, tables_dir: str, cutoff: str = CUTOFF) -> DataFrame:
    """The tally as it stood at ``cutoff``: only records produced before it count."""
    return tally(choices_of(produced_before(votes(spark, tables_dir), cutoff), once=False))


def colour_tally_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The tally encoded for a compacted topic: colour key, 8-byte count value."""
    t = tally(choices_of(votes(spark, tables_dir), once=False))
    records = t.select(F.col("colour").alias("key"), encode_long(F.col("count")).alias("value"))
    return TableStore(work_dir(spark, "colour_tally_records")).replace(records, "colour_tally_records")


def tally_updates(choices: DataFrame) -> DataFrame:
    """Each change a choice causes: (old colour, -1) and (new colour, +1), with counts.

    Two skew-split running scans: the user's previous colour (a hot user is
    spread over all tasks), then each colour's running count (three colours
    would otherwise mean three tasks). Re-delivered copies, if ``choices``
    still has them, are removed in the range shuffle.
    """
    chunked = order_chunks(choices.select(*RECORD_ORDER, "user", "colour"), RECORD_ORDER, dedupe=POSITION)
    with_prev = running_aggregates(
        chunked, ["user"], RECORD_ORDER, [Running("previous", "last", F.col("colour"), inclusive=False)]
    )
    signed = signed_changes(with_prev, "user", "colour", "previous")
    counted = running_aggregates(
        signed, ["colour"], RECORD_ORDER, [Running("count", "sum", F.col("delta").cast("long"))]
    )
    return counted.select(
        "topic_partition",
        "record_offset",
        "colour",
        F.col("delta").cast("int"),
        F.col("count").cast("long"),
    )


def colour_tally_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Update history of the tally: every count change, in record order."""
    return tally_updates(choices_of(votes(spark, tables_dir), once=False))


def colour_tally_incremental(
    spark: SparkSession, tables_dir: str, cutoff: str = CUTOFF
) -> DataFrame:
    """The tally kept current by two runs; run 2 merges only new records.

    Run 1 stores each user's current choice and the tally. Run 2 finds each
    user's latest new choice, keeps it only when it is later than the stored
    one, retracts the stored colour and adds the new one.
    """
    store = TableStore(work_dir(spark, "colour_tally_incremental"))
    src = votes(spark, tables_dir)
    first = choices_of(produced_before(src, cutoff), once=False)
    store.write(current_colours(first), "user_colours", 1)
    store.write(tally(first), "colour_tally", 1)
    return merge_choices(spark, store, choices_of(produced_from(src, cutoff), once=False), 1)


def merge_choices(spark: SparkSession, store: TableStore, new_choices: DataFrame, version: int) -> DataFrame:
    """Merge new choices into stored per-user colours and tally; returns the new tally."""
    users = store.read(spark, "user_colours", version)
    counts = store.read(spark, "colour_tally", version)
    latest = current_colours(new_choices)
    merged_tally = add_counts(counts, moves(latest, users), new_choices)
    merged_users = current_colours(users.unionByName(latest))
    store.write(merged_users, "user_colours", version + 1)
    store.write(merged_tally, "colour_tally", version + 1)
    return store.read(spark, "colour_tally", version + 1)


def moves(latest: DataFrame, users: DataFrame) -> DataFrame:
    """(colour, count) changes of the tally when ``latest`` choices meet the stored ones.

    A user whose choice is later than the stored one, and another colour,
    takes 1 from the old colour and gives 1 to the new.
    """
    n, s = latest.alias("n"), users.alias("s")
    joined = n.join(s, F.col("n.user") == F.col("s.user"), "left")
    newer = F.col("s.user").isNull() | (
        F.struct("n.record_offset", "n.topic_partition") > F.struct("s.record_offset", "s.topic_partition")
    )
    moved = joined.filter(newer & (F.col("s.colour").isNull() | (F.col("s.colour") != F.col("n.colour"))))
    return moved.select(
        F.explode(
            F.filter(
                F.array(
                    F.struct(F.col("s.colour").alias("colour"), F.lit(-1).cast("long").alias("count")),
                    F.struct(F.col("n.colour").alias("colour"), F.lit(1).cast("long").alias("count")),
                ),
                lambda r: r.getField("colour").isNotNull(),
            )
        ).alias("d")
    ).select("d.colour", "d.count")


def add_counts(counts: DataFrame, deltas: DataFrame, new_choices: DataFrame) -> DataFrame:
    """The tally after ``deltas``; colours of ``new_choices`` that nobody holds count 0."""
    seen = new_choices.select("colour").distinct().withColumn("count", F.lit(0).cast("long"))
    rows = counts.unionByName(deltas).unionByName(seen)
    return rows.groupBy("colour").agg(F.sum("count").cast("long").alias("count"))


def colour_tally_update_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The tally topic as it receives updates: colour key, new count as 8 bytes.

    One record per count change (a retraction and an addition for a user who
    moves); the last record per colour decodes to its final tally.
    """
    updates = tally_updates(choices_of(votes(spark, tables_dir), once=False))
    return updates.select(
        *POSITION, F.col("colour").alias("key"), encode_long(F.col("count")).alias("value")
    )
