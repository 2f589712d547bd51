"""The continuous, exactly-once account balance job.

Each batch drops the records that an earlier one had, decodes the payloads once,
merges count, sum and latest time into the stored balances and sets rejected
records aside. Balances and rejects of a batch become visible together.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from keyflow.operators.seen import SeenRecords
from keyflow.operators.store import AppendTable, CommitLog, UpsertTable, scratch_tables, stored
from keyflow.plans.balances import balance_json, decode, fold, present
from keyflow.session import work_dir
from keyflow.sources.topics import POSITION, read_topic_stream, topic_path
from keyflow.streaming.common import buckets_for, run_to_end, start_batches

BALANCES = "customer_key string, count long, balance long, time_ms long"


@dataclass
class BalanceTables:
    """What the job keeps under its output folder; ``balances`` may be another table of the same rows."""

    out_dir: str
    buckets: int = 8
    balances: UpsertTable | None = field(default=None)

    def __post_init__(self) -> None:
        self.balances = self.balances or UpsertTable(
            f"{self.out_dir}/balances", BALANCES, ["customer_key"], buckets=self.buckets
        )
        self.seen = SeenRecords(f"{self.out_dir}/seen", buckets=self.buckets)
        self.rejects = AppendTable(
            f"{self.out_dir}/rejects",
            "topic_partition int, record_offset long, customer_key string, payload string, reason string",
        )


def add_transactions(spark: SparkSession, balances: UpsertTable, decoded: DataFrame, batch_id: int) -> None:
    """Merge the valid ones of new, decoded records into the stored balances."""
    new = stored(fold(decoded.filter(F.col("reason").isNull())), "account_balances", spark)
    before = balances.read(spark, batch_id - 1, touching=new).join(new.select("customer_key"), "customer_key", "left_semi")
    merged = before.unionByName(new).groupBy("customer_key").agg(
        F.sum("count").alias("count"), F.sum("balance").alias("balance"), F.max("time_ms").alias("time_ms")
    )
    balances.write(merged, batch_id)


def decoded_once(spark: SparkSession, records: DataFrame) -> DataFrame:
    """Decoded records, stored, so that filters on the decoded fields do not parse the payload again."""
    kept = F.when(F.col("reason").isNotNull(), F.col("payload")).alias("payload")
    columns = [c for c in records.columns if c != "payload"]
    return stored(decode(records).select(*columns, kept, "amount", "time_ms", "reason"), "decoded_transactions", spark)


def start_account_balances(
    spark: SparkSession,
    source: str | DataFrame,
    out_dir: str,
    max_files_per_trigger: int | None = None,
    once: bool = True,
    buckets: int = 8,
    balances: UpsertTable | None = None,
) -> list[StreamingQuery]:
    """Start the balance job over the transaction topic at ``source``."""
    tables = BalanceTables(out_dir, buckets, balances)

    def write(batch: DataFrame, batch_id: int) -> None:
        with scratch_tables():
            decoded = decoded_once(spark, tables.seen.fresh(spark, batch, batch_id))
            add_transactions(spark, tables.balances, decoded, batch_id)
            rejected = decoded.filter(F.col("reason").isNotNull())
            tables.rejects.write(rejected.select(*POSITION, "customer_key", "payload", "reason"), batch_id)

    src = read_topic_stream(spark, source, "bank_transactions", max_files_per_trigger)
    return [start_batches(src, write, out_dir, f"{out_dir}/_checkpoints/balances", once)]


def balances_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """The balances after the last finished batch."""
    return present(BalanceTables(out_dir).balances.read(spark, CommitLog(out_dir).last(spark)))


def encoded_balances(balances: DataFrame) -> DataFrame:
    """Stored balances as keyed JSON records: ``key`` and ``value``."""
    value = balance_json(F.col("count"), F.col("balance"), F.col("time"))
    return present(balances).select(F.col("customer_key").alias("key"), value.alias("value"))


def account_balances_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the balance job over all available transactions; return the balances."""
    out = work_dir(spark, "account_balances_stream")
    source = topic_path(tables_dir, "bank_transactions")
    run_to_end(*start_account_balances(spark, source, out, buckets=buckets_for(spark, source)))
    return balances_table(spark, out)
