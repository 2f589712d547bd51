"""Account balances: a keyed running fold over JSON transaction records.

Per customer key (exactly, case-sensitively) the balance job keeps the
number of valid transactions, the sum of their amounts and the latest
transaction time, never earlier than the epoch. Each record applies exactly
once: re-delivered copies count once, while identical payloads at different
offsets are distinct transactions and both count. A late transaction still
counts but never moves the time back.

The fold is associative and commutative, so the batch plan is one
partially aggregated group-by (a hot customer costs nothing extra); update
histories and overdraft reports use the skew-split running scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyflow.functions.instants import format_instant_millis, millis_to_timestamp
from keyflow.functions.payload import (
    coerce_amount,
    has_field,
    parse_payload,
    payload_name,
    payload_time_millis,
)
from keyflow.operators.changelog import RECORD_ORDER
from keyflow.operators.running import Running, order_chunks, running_aggregates
from keyflow.operators.store import TableStore
from keyflow.operators.strict import stop_at_bad_record
from keyflow.session import work_dir
from keyflow.sources.topics import POSITION, distinct_records, produced_before, produced_from, read_topic

CUTOFF = "2026-03-16T00:00:00Z"


def transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_topic(spark, tables_dir, "bank_transactions")


def decode(records: DataFrame) -> DataFrame:
    """Parse payloads once: adds name, amount, time_ms and reason (null = valid).

    Reasons, first that applies: null_key, null_payload, bad_json (not a JSON
    object), missing_amount, bad_time.
    """
    parsed = records.withColumn("_v", parse_payload(F.col("payload")))
    v = F.col("_v")
    out = parsed.select(
        *records.columns,
        payload_name(v).alias("name"),
        F.when(has_field(v, "amount"), coerce_amount(v)).alias("amount"),
        payload_time_millis(v).alias("time_ms"),
        v.isNotNull().alias("_object"),
    )
    reason = (
        F.when(F.col("customer_key").isNull(), F.lit("null_key"))
        .when(F.col("payload").isNull(), F.lit("null_payload"))
        .when(~F.col("_object"), F.lit("bad_json"))
        .when(F.col("amount").isNull(), F.lit("missing_amount"))
        .when(F.col("time_ms").isNull(), F.lit("bad_time"))
    )
    return out.withColumn("reason", reason)


def decoded_records(tx: DataFrame) -> DataFrame:
    """One decoded row per distinct record.

    Decoding comes before copy removal on purpose: the payload is parsed
    once per row in a single projection, the shuffle carries typed fields
    instead of JSON text, and filters on the decoded fields stay above the
    shuffle rather than being pushed into (and re-parsing inside) the scan.
    Copies are removed by position, so decoded fields are not grouping keys
    and a filter on them cannot be pushed below the de-duplication.
    """
    return decode(tx).dropDuplicates(POSITION)


def valid_transactions(tx: DataFrame) -> DataFrame:
    """Distinct records that the balance job applies, decoded."""
    return decoded_records(tx).filter(F.col("reason").isNull())


def epoch_floor(ms: Column) -> Column:
    return F.greatest(ms, F.lit(0).cast("long"))


def fold(valid: DataFrame, key: str = "customer_key") -> DataFrame:
    """(key, count, balance, time_ms) of the running fold's final state."""
    return valid.groupBy(key).agg(
        F.count(F.lit(1)).alias("count"),
        F.sum("amount").cast("long").alias("balance"),
        epoch_floor(F.max("time_ms")).alias("time_ms"),
    )


def present(balances: DataFrame, key: str = "customer_key") -> DataFrame:
    return balances.select(key, "count", "balance", format_instant_millis(F.col("time_ms")).alias("time"))


def balances_of(tx: DataFrame) -> DataFrame:
    return present(fold(valid_transactions(tx)))


# Faults that stop a strict run; records without key or payload are skipped.
STRICT_REASONS = ["bad_json", "missing_amount", "bad_time"]


def run_account_balances(
    spark: SparkSession, tables_dir: str, out_dir: str, strict: bool = False
) -> dict[str, str]:
    """The balance job: writes balances keyed by customer, and the rejects.

    Payloads are parsed once: the decoded records (typed fields, with the
    raw payload kept only for rejected records) are stored, and both outputs
    are cut from that table. With ``strict`` the job stops at a bad record.
    """
    store = TableStore(out_dir)
    decoded = decoded_records(transactions(spark, tables_dir)).select(
        *POSITION,
        "customer_key",
        "amount",
        "time_ms",
        "reason",
        F.when(F.col("reason").isNotNull(), F.col("payload")).alias("payload"),
    )
    store.write(decoded, "decoded_transactions", 1)
    kept = store.read(spark, "decoded_transactions", 1)
    if strict:
        stop_at_bad_record(kept.filter(F.col("reason").isin(STRICT_REASONS)))
    valid = kept.filter(F.col("reason").isNull())
    rejected = kept.filter(F.col("reason").isNotNull()).select(*POSITION, "customer_key", "payload", "reason")
    return {
        "balances": store.write(present(fold(valid)), "account_balances", 1),
        "rejects": store.write(rejected, "transaction_rejects", 1),
    }


def account_balances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-customer count, balance and latest time, each record applied once."""
    paths = run_account_balances(spark, tables_dir, work_dir(spark, "account_balances"))
    return spark.read.parquet(paths["balances"])


def balance_json(count: Column, balance: Column, time_text: Column) -> Column:
    """The balance record value: {"count":C,"balance":B,"time":"T"}."""
    return F.to_json(F.struct(count.alias("count"), balance.alias("balance"), time_text.alias("time")))


def account_balance_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current balances encoded as keyed JSON records for a compacted topic."""
    b = balances_of(transactions(spark, tables_dir))
    records = b.select(
        F.col("customer_key").alias("key"), balance_json(F.col("count"), F.col("balance"), F.col("time")).alias("value")
    )
    return TableStore(work_dir(spark, "account_balance_records")).replace(records, "account_balance_records")


def daily_statements(valid: DataFrame) -> DataFrame:
    """Per customer and UTC day of the transaction time: opening balance, money in and out, closing balance.

    ``valid`` holds decoded transactions. They are summed per day first, so the
    running balance of a customer goes over one row per day, however many
    transactions there are.
    """
    amount = F.col("amount")
    day = F.date_from_unix_date(F.floor(F.col("time_ms") / F.lit(86_400_000)).cast("int"))
    daily = valid.groupBy("customer_key", day.alias("day")).agg(
        F.count(F.lit(1)).alias("transactions"),
        F.sum(F.greatest(amount, F.lit(0))).cast("long").alias("credits"),
        F.sum(F.least(amount, F.lit(0))).cast("long").alias("debits"),
    )
    so_far = Window.partitionBy("customer_key").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    closing = F.sum(F.col("credits") + F.col("debits")).over(so_far)
    return daily.withColumn("closing_balance", closing).select(
        "customer_key",
        "day",
        "transactions",
        (F.col("closing_balance") - F.col("credits") - F.col("debits")).alias("opening_balance"),
        "credits",
        "debits",
        "closing_balance",
    )


def account_daily_statements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily statements of every account; late transactions are booked on their own day."""
    return daily_statements(valid_transactions(transactions(spark, tables_dir)))


def running_balances(tx: DataFrame) -> DataFrame:
    """Each valid record with its key's count, balance and time just after it.

    Copies are removed inside the range shuffle that cuts the record order
    into chunks, and invalid records are dropped when the stored chunks are
    read, so the decoded records cross the network once.
    """
    decoded = decode(tx).select(*POSITION, "customer_key", "amount", "time_ms", "reason")
    chunked = order_chunks(decoded, RECORD_ORDER, dedupe=POSITION).filter(F.col("reason").isNull())
    return running_aggregates(
        chunked,
        ["customer_key"],
        RECORD_ORDER,
        [
            Running("run_count", "sum", F.lit(1).cast("long")),
            Running("run_balance", "sum", F.col("amount")),
            Running("run_time", "max", F.col("time_ms")),
            Running("prior_time", "max", F.col("time_ms"), inclusive=False),
        ],
    )


def account_balance_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Update history: after each valid transaction, its customer's new state."""
    r = running_balances(transactions(spark, tables_dir))
    return r.select(
        *POSITION,
        "customer_key",
        F.col("run_count").cast("long").alias("count"),
        F.col("run_balance").cast("long").alias("balance"),
        format_instant_millis(epoch_floor(F.col("run_time"))).alias("time"),
    )


def account_balance_update_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The balance topic as it receives updates: one JSON record per transaction."""
    r = running_balances(transactions(spark, tables_dir))
    time_text = format_instant_millis(epoch_floor(F.col("run_time")))
    return r.select(
        *POSITION,
        F.col("customer_key").alias("key"),
        balance_json(F.col("run_count").cast("long"), F.col("run_balance").cast("long"), time_text).alias("value"),
    )


def account_balances_as_of(spark: SparkSession, tables_dir: str, cutoff: str = CUTOFF) -> DataFrame:
    """Balances as they stood at ``cutoff`` (by producer time)."""
    return balances_of(produced_before(transactions(spark, tables_dir), cutoff))


def account_balances_incremental(spark: SparkSession, tables_dir: str, cutoff: str = CUTOFF) -> DataFrame:
    """Balances kept current by two runs; run 2 merges only new transactions."""
    store = TableStore(work_dir(spark, "account_balances_incremental"))
    tx = transactions(spark, tables_dir)
    store.write(fold(valid_transactions(produced_before(tx, cutoff))), "balances", 1)
    merged = merge_balances(spark, store, fold(valid_transactions(produced_from(tx, cutoff))), 1)
    return present(merged)


def merge_balances(spark: SparkSession, store: TableStore, delta: DataFrame, version: int) -> DataFrame:
    """Upsert: counts and balances add, time is the later; new keys inserted."""
    stored = store.read(spark, "balances", version)
    merged = stored.unionByName(delta).groupBy("customer_key").agg(
        F.sum("count").cast("long").alias("count"),
        F.sum("balance").cast("long").alias("balance"),
        F.max("time_ms").alias("time_ms"),
    )
    store.write(merged, "balances", version + 1)
    return store.read(spark, "balances", version + 1)


def top_balances(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` customers with the highest balances; ties by key."""
    b = fold(valid_transactions(transactions(spark, tables_dir)))
    top = b.orderBy(F.desc("balance"), F.asc("customer_key")).limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("balance"), F.asc("customer_key")))
    return top.select(rank.cast("int").alias("rank"), "customer_key", "balance", F.col("count").cast("long"))


def transaction_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw transaction records decoded into typed columns (null keys included)."""
    d = decoded_records(transactions(spark, tables_dir))
    ok = F.col("_object") & F.col("amount").isNotNull() & F.col("time_ms").isNotNull()
    return d.filter(ok).select(
        *POSITION,
        "record_ts",
        "customer_key",
        "name",
        F.col("amount").cast("long"),
        millis_to_timestamp(F.col("time_ms")).alias("time"),
    )


def rejects_of(tx: DataFrame) -> DataFrame:
    d = decoded_records(tx)
    return d.filter(F.col("reason").isNotNull()).select(*POSITION, "customer_key", "payload", "reason")


def transaction_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records the balance job cannot apply, with the first reason that applies."""
    return rejects_of(transactions(spark, tables_dir))


def late_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions dated before an earlier-arriving one of the same customer."""
    r = running_balances(transactions(spark, tables_dir))
    prior = epoch_floor(F.coalesce(F.col("prior_time"), F.lit(0).cast("long")))
    return r.filter(F.col("time_ms") < prior).select(
        *POSITION,
        "customer_key",
        millis_to_timestamp(F.col("time_ms")).alias("time"),
        millis_to_timestamp(prior).alias("prior_time"),
    )


def transaction_name_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions whose payload name differs from the record key."""
    d = decoded_records(transactions(spark, tables_dir))
    considered = d.filter(F.col("customer_key").isNotNull() & F.col("_object"))
    return considered.filter(
        F.col("name").isNull() | (F.col("name") != F.col("customer_key"))
    ).select(*POSITION, "customer_key", "name")


def duplicate_transaction_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Identical payloads repeated under one customer at different offsets."""
    recs = distinct_records(
        transactions(spark, tables_dir).filter(F.col("customer_key").isNotNull() & F.col("payload").isNotNull())
    )
    groups = recs.groupBy("customer_key", "payload").agg(F.count(F.lit(1)).alias("records"))
    return groups.filter(F.col("records") >= 2)


def account_overdrafts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions taking a running balance from zero or above to below zero."""
    r = running_balances(transactions(spark, tables_dir))
    after = F.col("run_balance").cast("long")
    before = after - F.col("amount")
    return r.filter((before >= 0) & (after < 0)).select(
        *POSITION, "customer_key", before.alias("balance_before"), after.alias("balance_after")
    )


def account_min_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each customer's lowest running balance and the first record reaching it."""
    r = running_balances(transactions(spark, tables_dir))
    lowest = F.min(F.struct(F.col("run_balance").cast("long").alias("b"), *[F.col(c) for c in RECORD_ORDER]))
    return r.groupBy("customer_key").agg(lowest.alias("m")).select(
        "customer_key",
        F.col("m.b").alias("min_balance"),
        F.col("m.topic_partition").alias("topic_partition"),
        F.col("m.record_offset").alias("record_offset"),
    )


def balance_quantiles_approx(
    spark: SparkSession, tables_dir: str, quantiles: tuple[float, ...] = (0.5, 0.9, 0.99)
) -> DataFrame:
    """Approximate quantiles of final customer balances (rank error 1e-4 * n)."""
    b = fold(valid_transactions(transactions(spark, tables_dir)))
    qs = F.percentile_approx("balance", list(quantiles), 10000)
    arr = b.agg(qs.alias("v"))
    return arr.select(
        F.explode(F.arrays_zip(F.array(*[F.lit(q) for q in quantiles]).alias("q"), F.col("v"))).alias("z")
    ).select(F.col("z.q").cast("double").alias("q"), F.col("z.v").cast("double").alias("balance"))
