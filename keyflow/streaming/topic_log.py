"""Word counts, colour tally and balances from one mixed log of raw records.

The log holds records of several topics as a broker keeps them: topic, partition,
offset, timestamp, and key and value as bytes. Each batch decodes them, hands
every topic's records to the job that they belong to, and writes the three
results as encoded records, each to its own keyed output. Records that cannot be
applied are set aside with their topic and a reason. All outputs of a batch
become visible together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from keyflow.functions.codec import encode_long
from keyflow.functions.votes import vote_reject_reason
from keyflow.operators.seen import SeenRecords
from keyflow.operators.store import AppendTable, CommitLog, UpsertTable, scratch_tables, stored
from keyflow.plans.colours import choices_of
from keyflow.sources.topics import POSITION
from keyflow.streaming.balances import BALANCES, add_transactions, decoded_once, encoded_balances
from keyflow.streaming.colours import ColourTables, add_choices
from keyflow.streaming.common import start_batches
from keyflow.streaming.words import add_words

LOG_SCHEMA = "topic string, partition int, offset long, timestamp timestamp, key binary, value binary"
REJECTS = "topic string, topic_partition int, record_offset long, record_ts timestamp, key binary, value binary, reason string"
OUTPUTS = ("word_count", "colour_tally", "account_balances")


class TopicLogTables:
    """What the job keeps under its output folder."""

    def __init__(self, out_dir: str, buckets: int = 8) -> None:
        self.seen = SeenRecords(f"{out_dir}/seen", {"topic": "string", "topic_partition": "int"}, buckets=buckets)
        self.words = UpsertTable(f"{out_dir}/word_count", "word string, count long", ["word"], buckets=buckets)
        self.colours = ColourTables(f"{out_dir}/colour_tally", buckets)
        self.balances = UpsertTable(f"{out_dir}/account_balances", BALANCES, ["customer_key"], buckets=buckets)
        self.rejects = AppendTable(f"{out_dir}/rejects", REJECTS)

    def records(self, spark: SparkSession, through: int) -> dict[str, DataFrame]:
        """Each output's current records, ``key`` and encoded ``value``, after a batch."""

        def counts(table: UpsertTable, key: str) -> DataFrame:
            return table.read(spark, through).select(F.col(key).alias("key"), encode_long(F.col("count")).alias("value"))

        balances = encoded_balances(self.balances.read(spark, through))
        return {
            "word_count": counts(self.words, "word"),
            "colour_tally": counts(self.colours.tally, "colour"),
            "account_balances": balances.withColumn("value", F.encode("value", "UTF-8")),
        }


def _readable() -> Column:
    """Why the bytes of a record cannot be read, or null."""
    torn = [~F.is_valid_utf8(F.coalesce(F.col(c), F.lit(b"")).cast("string")) for c in ("key", "value")]
    known = F.col("topic").isin("text_lines", "colour_votes", "bank_transactions")
    return F.when(F.col("topic").isNull() | ~known, F.lit("unknown_topic")).when(torn[0] | torn[1], F.lit("bad_text"))


def start_topic_log(
    spark: SparkSession, log: DataFrame, out_dir: str, once: bool = True, buckets: int = 8
) -> list[StreamingQuery]:
    """Keep the three results current with a stream of raw records.

    ``log`` is a streaming DataFrame from any source with the columns of
    ``LOG_SCHEMA``, the names that the Kafka source gives them; others are ignored.
    """
    tables = TopicLogTables(out_dir, buckets)

    def write(batch: DataFrame, batch_id: int) -> None:
        with scratch_tables():
            fresh = tables.seen.fresh(spark, batch, batch_id)
            records = stored(fresh.withColumn("reason", _readable()), "topic_log", spark)
            readable = records.filter(F.col("reason").isNull())

            def topic(name: str, key: str, value: str) -> DataFrame:
                texts = [F.col("key").cast("string").alias(key), F.col("value").cast("string").alias(value)]
                return readable.filter(F.col("topic") == name).select(*POSITION, "record_ts", *texts)

            lines = topic("text_lines", "record_key", "line")
            add_words(spark, tables.words, lines, batch_id)
            votes = topic("colour_votes", "record_key", "line")
            add_choices(spark, tables.colours, choices_of(votes, once=False), batch_id)
            transactions = decoded_once(spark, topic("bank_transactions", "customer_key", "payload"))
            add_transactions(spark, tables.balances, transactions, batch_id)

            faults = [
                lines.filter(F.col("line").isNull()).select(F.lit("text_lines").alias("topic"), *POSITION, F.lit("null_line").alias("fault")),
                votes.select(F.lit("colour_votes").alias("topic"), *POSITION, vote_reject_reason(F.col("line")).alias("fault")),
                transactions.select(F.lit("bank_transactions").alias("topic"), *POSITION, F.col("reason").alias("fault")),
            ]
            found = faults[0].unionByName(faults[1]).unionByName(faults[2]).filter(F.col("fault").isNotNull())
            reasoned = records.join(found, ["topic", *POSITION], "left").withColumn("reason", F.coalesce("reason", "fault"))
            rejected = reasoned.filter(F.col("reason").isNotNull())
            tables.rejects.write(rejected.select("topic", *POSITION, "record_ts", "key", "value", "reason"), batch_id)

    named = log.select(
        "topic",
        F.col("partition").cast("int").alias("topic_partition"),
        F.col("offset").cast("long").alias("record_offset"),
        F.col("timestamp").alias("record_ts"),
        "key",
        "value",
    )
    return [start_batches(named, write, out_dir, f"{out_dir}/_checkpoints/log", once)]


def topic_log_records(spark: SparkSession, out_dir: str) -> DataFrame:
    """The current records of all three outputs: ``output``, ``key`` and ``value``."""
    records = TopicLogTables(out_dir).records(spark, CommitLog(out_dir).last(spark))
    first, *others = [records[name].select(F.lit(name).alias("output"), "key", "value") for name in OUTPUTS]
    for other in others:
        first = first.unionByName(other)
    return first


def topic_log_rejects(spark: SparkSession, out_dir: str) -> DataFrame:
    """The records that could not be applied, as they came, with a reason."""
    return TopicLogTables(out_dir).rejects.read(spark, CommitLog(out_dir).last(spark))
