"""User profiles from a changelog: current table, compaction, history.

Each profile record replaces the user's previous value; a null profile is a
delete and ``""`` is a value. A user's last record is the one with the
largest offset, then partition. Keys compare exactly (case-sensitive).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.operators.changelog import RECORD_ORDER, compact, snapshot, tombstones
from keyflow.operators.running import Running, order_chunks, running_aggregates
from keyflow.operators.segments import SegmentedLog
from keyflow.operators.store import TableStore
from keyflow.session import work_dir
from keyflow.sources.topics import POSITION, distinct_records, instant, produced_before, produced_from, read_topic

CUTOFF = "2026-03-16T00:00:00Z"
CLEANED_AT = "2026-03-31T00:00:00Z"
SNAPSHOT_COLUMNS = ["user_key", "profile", "topic_partition", "record_offset", "record_ts"]
CHANGELOG_COLUMNS = ["topic_partition", "record_offset", "record_ts", "user_key", "profile"]


def changes(spark: SparkSession, tables_dir: str, once: bool = True) -> DataFrame:
    """Profile records with null keys dropped; copies once unless ``once=False``.

    A user's last record is the same with or without re-delivered copies, so
    jobs that only need last records skip the copy-removal shuffle.
    """
    raw = read_topic(spark, tables_dir, "profile_changes").filter(F.col("user_key").isNotNull())
    return distinct_records(raw) if once else raw


def current_profiles(profile_changes: DataFrame) -> DataFrame:
    """Users whose last record holds a profile, with that record."""
    return snapshot(profile_changes, "user_key", "profile").select(*SNAPSHOT_COLUMNS)


def compacted(profile_changes: DataFrame) -> DataFrame:
    """Each user's last record unchanged, deletes included."""
    return compact(profile_changes, "user_key", "profile").select(*CHANGELOG_COLUMNS)


def run_profile_snapshot(spark: SparkSession, tables_dir: str, out_dir: str) -> str:
    """Write the current profile table keyed by user; returns its path."""
    return TableStore(out_dir).write(current_profiles(changes(spark, tables_dir, once=False)), "profiles", 1)


def profile_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current profile per user: latest value per key, deletes removing the user."""
    return spark.read.parquet(run_profile_snapshot(spark, tables_dir, work_dir(spark, "profile_snapshot")))


def _stored_changelog(spark: SparkSession, tables_dir: str, job: str) -> TableStore:
    """A store whose first changelog version holds the records as they came."""
    store = TableStore(work_dir(spark, job))
    store.replace(changes(spark, tables_dir, once=False), "profile_changelog")
    return store


def run_profile_compaction(profile_changes: DataFrame, store: TableStore) -> DataFrame:
    """Compact the changelog into a new version of the stored table, which replaces the old one."""
    return store.replace(compacted(profile_changes), "profile_changelog")


def profile_compaction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compact the changelog: each user's last record, deletes included."""
    store = _stored_changelog(spark, tables_dir, "profile_compaction")
    compact_log = run_profile_compaction(store.read(spark, "profile_changelog"), store)
    store.drop_older(spark, "profile_changelog", store.current(spark, "profile_changelog"))
    return compact_log


def profile_compaction_incremental(
    spark: SparkSession, tables_dir: str, cutoff: str = "2026-03-30T18:00:00Z", segments: int = 64
) -> DataFrame:
    """The compacted changelog kept clean by two runs; the second rewrites only the segments that it changes.

    ``segments`` should grow with the changelog: the fewer users share one, the
    less a small run rewrites.
    """
    schema = "topic_partition int, record_offset long, record_ts timestamp, user_key string, profile string"
    log = SegmentedLog(work_dir(spark, "profile_compaction_incremental"), schema, "user_key", segments)
    records = changes(spark, tables_dir, once=False)
    log.merge(produced_before(records, cutoff))
    last = log.merge(produced_from(records, cutoff))
    return log.read(spark).select(*CHANGELOG_COLUMNS, "segment", (F.col("version") == last).alias("rewritten"))


def profile_changelog_purge(
    spark: SparkSession, tables_dir: str, cleaned_at: str = CLEANED_AT, retention_hours: int = 24
) -> DataFrame:
    """Compact the changelog and drop deletes older than the retention period.

    A delete stays for ``retention_hours`` before ``cleaned_at``, so that
    readers still learn of it. No earlier profile of a deleted user comes back.
    """
    store = _stored_changelog(spark, tables_dir, "profile_changelog_purge")
    last = compacted(store.read(spark, "profile_changelog"))
    kept_from = instant(cleaned_at) - F.make_dt_interval(hours=F.lit(retention_hours))
    cleaned = last.filter(F.col("profile").isNotNull() | (F.col("record_ts") >= kept_from))
    purged = store.replace(cleaned, "profile_changelog")
    store.drop_older(spark, "profile_changelog", store.current(spark, "profile_changelog"))
    return purged


def versions_with_periods(profile_changes: DataFrame) -> DataFrame:
    """Each profile version with the period in which it was valid.

    ``profile_changes`` holds each record once. A version ends when the user's
    next record was produced; the next record is found as the last one before
    it in reversed order, by the running scan that spreads a user with very
    many changes over all tasks.
    """
    backwards = {"_ts": F.unix_micros("record_ts"), "_offset": F.col("record_offset"), "_part": F.col("topic_partition")}
    order = list(backwards)
    chunked = order_chunks(profile_changes.withColumns({name: -value for name, value in backwards.items()}), order)
    next_record = Running("valid_to", "last", F.col("record_ts"), inclusive=False)
    rows = running_aggregates(chunked, ["user_key"], order, [next_record])
    lasting = F.col("valid_to").isNull() | (F.col("valid_to") > F.col("record_ts"))
    return rows.filter(F.col("profile").isNotNull() & lasting).select(
        "user_key", F.col("record_ts").alias("valid_from"), "valid_to", "profile", "topic_partition", "record_offset"
    )


def profile_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every profile version with its period of validity, for looking up any past moment."""
    history = versions_with_periods(changes(spark, tables_dir))
    return TableStore(work_dir(spark, "profile_history")).replace(history, "profile_history")


def field_changes(profile_changes: DataFrame) -> DataFrame:
    """What each profile record changed: fields with their old and new value, null where absent.

    A profile is a list of ``name=value`` pieces between commas. Pieces without
    ``=`` are ignored, and the last piece of a name counts. Each record is compared
    with its user's previous one, found by the running scan, so that a user with
    very many changes is spread over all tasks.
    """
    chunked = order_chunks(profile_changes, RECORD_ORDER, dedupe=POSITION)
    # Within a struct, so that a delete is seen as a record too.
    before = Running("before", "last", F.struct("profile"), inclusive=False)
    pairs = running_aggregates(chunked, ["user_key"], RECORD_ORDER, [before])
    changed = pairs.filter(~F.col("before.profile").eqNullSafe(F.col("profile")))
    record = [*POSITION, "record_ts", "user_key"]

    def pieces(profile: str, name: str) -> DataFrame:
        cut = changed.select(*record, F.posexplode(F.split(profile, ",")).alias("at", "piece"))
        equals = F.instr("piece", "=")
        value = F.col("piece").substr(equals + 1, F.length("piece"))
        others = [F.lit(None).cast("struct<at:int,value:string>").alias(c) for c in ("old", "new") if c != name]
        named = cut.filter(equals > 0).withColumn("field", F.substring_index("piece", "=", 1))
        return named.select(*record, "field", F.struct("at", value.alias("value")).alias(name), *others)

    both = pieces("before.profile", "old").unionByName(pieces("profile", "new"))
    fields = both.groupBy(*record, "field").agg(
        F.max("old").getField("value").alias("old_value"), F.max("new").getField("value").alias("new_value")
    )
    return fields.filter(~F.col("old_value").eqNullSafe(F.col("new_value")))


def profile_field_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audit trail of profiles: each field that a record added, altered or removed."""
    return field_changes(changes(spark, tables_dir, once=False))


def profile_snapshot_as_of(spark: SparkSession, tables_dir: str, cutoff: str = CUTOFF) -> DataFrame:
    """The profile table as it stood at ``cutoff`` (by producer time)."""
    return current_profiles(produced_before(changes(spark, tables_dir, once=False), cutoff))


def profile_snapshot_incremental(spark: SparkSession, tables_dir: str, cutoff: str = CUTOFF) -> DataFrame:
    """The profile table kept current by two runs, with upserts and deletes.

    The stored table is the compacted changelog, so it remembers deletes: an
    older record arriving in run 2 cannot revive a deleted user.
    """
    store = TableStore(work_dir(spark, "profile_snapshot_incremental"))
    all_changes = changes(spark, tables_dir, once=False)
    store.write(compacted(produced_before(all_changes, cutoff)), "profile_changelog", 1)
    merged = merge_changes(spark, store, produced_from(all_changes, cutoff), 1)
    return merged.filter(F.col("profile").isNotNull()).select(*SNAPSHOT_COLUMNS)


def merge_changes(spark: SparkSession, store: TableStore, new_changes: DataFrame, version: int) -> DataFrame:
    """Merge new records into the stored compacted changelog; returns the new version."""
    stored = store.read(spark, "profile_changelog", version)
    merged = compacted(stored.unionByName(new_changes.select(*CHANGELOG_COLUMNS)))
    store.write(merged, "profile_changelog", version + 1)
    return store.read(spark, "profile_changelog", version + 1)


def deleted_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users whose last record is a delete, with that record."""
    return tombstones(changes(spark, tables_dir, once=False), "user_key", "profile").select(
        "user_key", "topic_partition", "record_offset", "record_ts"
    )


def profile_version_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user: number of changes and deletes, and the time span they cover."""
    return changes(spark, tables_dir).groupBy("user_key").agg(
        F.count(F.lit(1)).alias("changes"),
        F.count(F.when(F.col("profile").isNull(), F.lit(1))).alias("deletes"),
        F.min("record_ts").alias("first_ts"),
        F.max("record_ts").alias("last_ts"),
    )


def profile_compaction_purged(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compacted changelog with tombstones purged: each live user's last record.

    The smallest log that still rebuilds the current table, for readers that
    no longer need to learn about deletes.
    """
    purged = compact(changes(spark, tables_dir, once=False), "user_key", "profile", purge_deletes=True)
    return purged.select(*CHANGELOG_COLUMNS)
