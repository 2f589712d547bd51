"""Upkeep of stored data: replays, corrections, erasure and a move to more partitions.

These jobs change tables that other jobs wrote. Each can be run again after a
failure, or a second time, without changing the result.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.functions.enriched import profile_start, without_profile
from keyflow.functions.partitioner import key_partition
from keyflow.operators.changelog import RECORD_ORDER, tombstones
from keyflow.operators.joins import lookup_join
from keyflow.operators.running import Running, order_chunks, running_aggregates
from keyflow.operators.store import TableStore, UpsertTable, scratch_tables, stored
from keyflow.plans.balances import balances_of, decoded_records, fold, present, transactions
from keyflow.plans.enrichment import OUT, with_profile_as_of
from keyflow.session import work_dir
from keyflow.sources.topics import POSITION, read_topic

BALANCE = ["count", "balance", "time"]
#: Columns of a table of published balances.
PUBLISHED = "customer_key string, count long, balance long, time string"


def store_with_quarantine(tx: DataFrame, store: TableStore) -> None:
    """Store the balances of valid transactions, and the rejected ones with the reason.

    Rejected records keep the amount where it could be read.
    """
    with scratch_tables():
        decoded = decoded_records(tx).select(
            *POSITION,
            "record_ts",
            "customer_key",
            F.when(F.col("reason").isNotNull(), F.col("payload")).alias("payload"),
            "amount",
            "time_ms",
            "reason",
        )
        decoded = stored(decoded, "decoded_transactions")
        valid = fold(decoded.filter(F.col("reason").isNull()))
        store.write(decoded.filter(F.col("reason").isNotNull()).drop("time_ms"), "quarantine", 1)
        store.write(valid.withColumn("replayed", F.lit(0).cast("long")), "balances", 1)


def replay_bad_times(spark: SparkSession, store: TableStore) -> int:
    """Merge transactions quarantined for their time into the stored balances; returns the current version.

    They take their producer time, in whole milliseconds, for the unreadable one.
    Balances and quarantine of one version belong together, and the highest that
    both have is current. So a replay that fails between the two tables is simply
    repeated, and one that finds nothing to repair leaves them as they are.
    """
    version = min(store.current(spark, "quarantine"), store.current(spark, "balances"))
    quarantine = store.read(spark, "quarantine", version)
    repaired = quarantine.filter(F.col("reason") == "bad_time")
    if repaired.isEmpty():
        return version
    late = fold(repaired.withColumn("time_ms", F.unix_millis("record_ts"))).withColumn("replayed", F.col("count"))
    both = store.read(spark, "balances", version).unionByName(late).groupBy("customer_key")
    sums = [F.sum(c).cast("long").alias(c) for c in ("count", "balance", "replayed")]
    store.write(both.agg(*sums, F.max("time_ms").alias("time_ms")), "balances", version + 1)
    store.write(quarantine.filter(F.col("reason") != "bad_time"), "quarantine", version + 1)
    return version + 1


def transaction_rejects_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Balances after transactions with an unreadable time were repaired and replayed."""
    store = TableStore(work_dir(spark, "transaction_rejects_replay"))
    store_with_quarantine(transactions(spark, tables_dir), store)
    balances = store.read(spark, "balances", replay_bad_times(spark, store))
    return present(balances.withColumn("_key", F.struct("customer_key", "replayed")), "_key").select(
        "_key.customer_key", *BALANCE, "_key.replayed"
    )


def balance_differences(published: DataFrame, true: DataFrame) -> DataFrame:
    """Customers whose published balance is missing or wrong, with both balances.

    A customer who was published without any transaction has null true values.
    """
    names = {c: f"published_{c}" for c in BALANCE}
    both = published.withColumnsRenamed(names).join(true, "customer_key", "full")
    same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(p)) for c, p in names.items()])
    return both.filter(~same).select("customer_key", *names.values(), *BALANCE)


def correct_balances(published: UpsertTable, through: int, tx: DataFrame) -> DataFrame:
    """Correct a published balance table by the transaction log; returns the corrections.

    ``published`` was last written by batch ``through``; the corrections become the
    next one, and touch no other customer. A row with null values withdraws a
    customer without transactions. Fails if the table then still differs from the log.
    """
    spark = tx.sparkSession
    with scratch_tables():
        true = stored(balances_of(tx), "true_balances")
        wrong = balance_differences(published.read(spark, through), true)
        corrections = TableStore(f"{published.path}-corrections").replace(wrong, f"after-{through}")
        published.write(corrections.select("customer_key", *BALANCE), through + 1)
        corrected = published.read(spark, through + 1).filter(F.col("count").isNotNull())
        if not balance_differences(corrected, true).isEmpty():
            raise RuntimeError(f"{published.path} differs from the transaction log after its correction")
    return corrections


def erase_deleted_users(spark: SparkSession, store: TableStore) -> None:
    """Take the profiles of deleted users out of every stored table that shows them.

    The store holds ``profile_changelog``, ``enriched_left`` (with ``profile_start``
    and ``erased``) and ``enriched_inner``. A user whose last record is a delete keeps
    only that record. It tells later runs whom to erase, so a run that failed
    halfway is made good by the next. Earlier versions of the tables are deleted if
    ``store`` wrote them; those of other runs must be deleted by whoever keeps them.
    """
    with scratch_tables():
        log = store.read(spark, "profile_changelog")
        last = tombstones(log, "user_key", "profile").select("user_key", F.struct(*POSITION).alias("_delete"))
        last, deleted = stored(last, "deleted_users"), F.col("_delete").isNotNull()

        def marked(name: str) -> DataFrame:
            return lookup_join(store.read(spark, name), last, "user_key", "left")

        left = marked("enriched_left")
        text = F.when(deleted, without_profile(F.col("enriched"), F.col("profile_start"))).otherwise(F.col("enriched"))
        erased = F.col("erased") | (text != F.col("enriched"))
        kept = log.columns
        tables = {
            "enriched_left": left.select(*POSITION, "user_key", text.alias("enriched"), "profile_start", erased.alias("erased")),
            "enriched_inner": marked("enriched_inner").filter(~deleted).select(*OUT),
            "profile_changelog": marked("profile_changelog")
            .filter(~deleted | (F.struct(*POSITION) == F.col("_delete")))
            .select(*kept),
        }
        for name, table in tables.items():
            store.replace(table, name)
            store.drop_older(spark, name, store.current(spark, name))


def profile_erasure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchases enriched at their own time, after the profiles of deleted users were erased everywhere."""
    store = TableStore(work_dir(spark, "profile_erasure"))
    with scratch_tables():
        store.replace(read_topic(spark, tables_dir, "profile_changes"), "profile_changelog")
        first = with_profile_as_of(spark, tables_dir).select(
            *OUT, "matched", profile_start(F.col("purchase")).alias("profile_start"), F.lit(False).alias("erased")
        )
        first = stored(first, "enriched")
        store.replace(first.drop("matched"), "enriched_left")
        store.replace(first.filter("matched").select(*OUT), "enriched_inner")
    erase_deleted_users(spark, store)
    return store.read(spark, "enriched_left").select(*OUT, "erased")


def in_new_partitions(records: DataFrame, key: str, partitions: int) -> DataFrame:
    """Each record once, with its place in a topic of ``partitions`` partitions.

    Keys go where producers will send their later records, and null keys anywhere.
    Records keep their order. A new partition may be as large as a hot key makes
    it, so its offsets are counted by the running scan that cuts it into chunks.
    """
    anywhere = F.pmod(F.xxhash64(*POSITION), F.lit(partitions)).cast("int")
    target = F.coalesce(key_partition(F.col(key), partitions), anywhere)
    chunked = order_chunks(records.withColumn("new_partition", target), RECORD_ORDER, dedupe=POSITION)
    before = Running("new_offset", "sum", F.lit(1).cast("long"), inclusive=False)
    placed = running_aggregates(chunked, ["new_partition"], RECORD_ORDER, [before])
    return placed.select(*records.columns, "new_partition", F.col("new_offset").cast("long"))


def topic_repartition(spark: SparkSession, tables_dir: str, partitions: int = 24) -> DataFrame:
    """The transaction topic republished with more partitions, one folder for each, in order of offset."""
    out = f"{work_dir(spark, 'topic_repartition')}/bank_transactions"
    with scratch_tables():
        log = in_new_partitions(transactions(spark, tables_dir), "customer_key", partitions)
        # Ranges of offsets, so that every file continues the one before it.
        place = ["new_partition", "new_offset"]
        log.repartitionByRange(*place).sortWithinPartitions(*place).write.partitionBy("new_partition").parquet(out)
    return spark.read.schema(log.schema).parquet(out).select(*log.columns)
