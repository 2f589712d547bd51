"""Continuous purchase enrichment against the profile changelog.

The live form merges purchases and profile changes into one stream and keeps
every profile version. Each batch joins its purchases to the versions of its
buyers, so a purchase gets the profile that was current when it was produced,
however many batches later it arrives.

The snapshot form keeps the profile table by a stream of its own and joins each
batch of purchases to the table as it stands then.

Both drop purchases that an earlier batch had, and write the left output and its
matched subset, the inner output, which become visible together.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from keyflow.functions.enriched import enriched_text
from keyflow.operators.joins import lookup_join, point_in_time
from keyflow.operators.seen import SeenRecords
from keyflow.operators.store import AppendTable, CommitLog, UpsertTable, pinned, scratch_tables, stored
from keyflow.session import work_dir
from keyflow.sources.replay import DayFeed, all_days, play, stop
from keyflow.sources.topics import POSITION, read_topic, read_topic_stream, topic_path
from keyflow.streaming.common import buckets_for, run_to_end, start_batches
from keyflow.streaming.profiles import changelog_table, start_profile_table

PRODUCED_ORDER = ["record_ts", "record_offset", "topic_partition"]
ENRICHED = "topic_partition int, record_offset long, user_key string, enriched string"


@dataclass
class EnrichmentTables:
    """What the jobs keep under their output folder."""

    out_dir: str
    buckets: int = 8

    def __post_init__(self) -> None:
        self.left = AppendTable(f"{self.out_dir}/left", f"{ENRICHED}, matched boolean")
        self.inner = AppendTable(f"{self.out_dir}/inner", ENRICHED)
        self.seen = SeenRecords(f"{self.out_dir}/seen", buckets=self.buckets)
        # Every version is a row of its own; those of a user share a bucket.
        self.versions = UpsertTable(
            f"{self.out_dir}/versions",
            "user_key string, record_ts timestamp, record_offset long, topic_partition int, profile string",
            ["user_key", *PRODUCED_ORDER],
            bucket_by=["user_key"],
            buckets=self.buckets,
        )

    def write(self, spark: SparkSession, joined: DataFrame, batch_id: int) -> None:
        """Write the left output of a batch, then the inner one from what was written."""
        matched = F.col("profile").isNotNull()
        text = enriched_text(F.col("purchase"), F.col("profile"), matched).alias("enriched")
        self.left.write(joined.select(*POSITION, "user_key", text, matched.alias("matched")), batch_id)
        self.inner.write(self.left.batch(spark, batch_id).filter("matched").drop("matched"), batch_id)


def _purchases(spark: SparkSession, source: str | DataFrame, max_files_per_trigger: int | None) -> DataFrame:
    buys = read_topic_stream(spark, source, "purchase_events", max_files_per_trigger)
    return buys.filter(F.col("user_key").isNotNull() & F.col("purchase").isNotNull())


def start_enrichment(
    spark: SparkSession,
    purchases_source: str | DataFrame,
    profiles_source: str | DataFrame,
    out_dir: str,
    max_files_per_trigger: int | None = None,
    once: bool = True,
    buckets: int = 8,
) -> list[StreamingQuery]:
    """Enrich the purchase stream against the profile changelog followed live."""
    tables = EnrichmentTables(out_dir, buckets)

    def write(batch: DataFrame, batch_id: int) -> None:
        with scratch_tables():
            records = stored(batch, "enrichment_batch", spark)
            record = ["user_key", *PRODUCED_ORDER]
            bought = records.filter("is_purchase").select(*record, F.col("text").alias("purchase"))
            buys = stored(tables.seen.fresh(spark, bought, batch_id), "purchases", spark)
            changes = records.filter("not is_purchase").select(*record, F.col("text").alias("profile")).dropDuplicates(record)
            tables.versions.write(changes, batch_id)
            buyers = buys.select("user_key").distinct()
            known = tables.versions.read(spark, batch_id, touching=buyers).join(buyers, "user_key", "left_semi")
            tables.write(spark, point_in_time(buys, known, "user_key", PRODUCED_ORDER, "profile"), batch_id)

    buys = _purchases(spark, purchases_source, max_files_per_trigger)
    changes = read_topic_stream(spark, profiles_source, "profile_changes", max_files_per_trigger)
    merged = buys.select(
        "user_key", *PRODUCED_ORDER, F.lit(True).alias("is_purchase"), F.col("purchase").alias("text")
    ).unionByName(
        changes.filter(F.col("user_key").isNotNull()).select(
            "user_key", *PRODUCED_ORDER, F.lit(False).alias("is_purchase"), F.col("profile").alias("text")
        )
    )
    return [start_batches(merged, write, out_dir, f"{out_dir}/_checkpoints/enrich", once)]


def enriched_output(spark: SparkSession, out_dir: str, which: str = "left") -> DataFrame:
    """The ``left`` or ``inner`` output of all finished batches."""
    return getattr(EnrichmentTables(out_dir), which).read(spark, CommitLog(out_dir).last(spark))


def enrich_purchases_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run continuous enrichment over all available input; return the left output."""
    out = work_dir(spark, "enrich_purchases_stream")
    buys, changes = topic_path(tables_dir, "purchase_events"), topic_path(tables_dir, "profile_changes")
    run_to_end(*start_enrichment(spark, buys, changes, out, buckets=buckets_for(spark, buys, changes)))
    return enriched_output(spark, out, "left")


def enrich_purchases_stream_final(spark: SparkSession, tables_dir: str, days_at_once: int = 7) -> DataFrame:
    """Run continuous enrichment over purchases and profiles that arrive day by day; return the left output."""
    out = work_dir(spark, "enrich_purchases_stream_final")
    # Of equal days, the profile changes come first.
    changes, buys = (DayFeed(read_topic(spark, tables_dir, t), f"{out}/{t}") for t in ("profile_changes", "purchase_events"))
    n = buckets_for(spark, *(topic_path(tables_dir, t) for t in ("profile_changes", "purchase_events")))
    queries = start_enrichment(spark, buys.stream(), changes.stream(), out, once=False, buckets=n)
    play([changes, buys], queries, all_days(changes, buys), days_at_once)
    stop(queries)
    return enriched_output(spark, out, "left")


def start_snapshot_enrichment(
    spark: SparkSession,
    purchases_source: str | DataFrame,
    profiles_source: str | DataFrame,
    out_dir: str,
    max_files_per_trigger: int | None = None,
    once: bool = True,
    buckets: int = 8,
) -> list[StreamingQuery]:
    """Enrich the purchase stream against a profile table that its own stream keeps current.

    Each batch of purchases is joined to the table after the last profile batch
    finished by then; a retried batch sees the same one. With ``once`` the
    profile stream runs to the end before the purchases start.
    """
    profiles_dir = f"{out_dir}/profiles"
    profiles = start_profile_table(spark, profiles_source, profiles_dir, max_files_per_trigger, once, buckets)
    if once:
        run_to_end(*profiles)
    tables, changelog, log = EnrichmentTables(out_dir, buckets), changelog_table(profiles_dir, buckets), CommitLog(profiles_dir)

    def write(batch: DataFrame, batch_id: int) -> None:
        through = pinned(spark, f"{out_dir}/pins", batch_id, lambda: log.last(spark))
        with scratch_tables():
            buys = stored(tables.seen.fresh(spark, batch, batch_id), "purchases", spark)
            table = changelog.read(spark, through, touching=buys.select("user_key"))
            live = table.filter(F.col("profile").isNotNull()).select("user_key", "profile")
            tables.write(spark, lookup_join(buys, live, "user_key", "left"), batch_id)

    buys = _purchases(spark, purchases_source, max_files_per_trigger).select(*POSITION, "user_key", "purchase")
    return [*profiles, start_batches(buys, write, out_dir, f"{out_dir}/_checkpoints/snapshot_enrich", once)]


def enrich_purchases_snapshot_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the per-batch lookup enrichment over all purchases; return the left output."""
    out = work_dir(spark, "enrich_purchases_snapshot_stream")
    buys, changes = topic_path(tables_dir, "purchase_events"), topic_path(tables_dir, "profile_changes")
    run_to_end(*start_snapshot_enrichment(spark, buys, changes, out, buckets=buckets_for(spark, buys, changes)))
    return enriched_output(spark, out, "left")
