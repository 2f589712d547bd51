"""Word counts over text lines: the continuous word count and its reports.

Records are rows of ``text_lines``; re-delivered copies count once and the
source key is ignored. A null line cannot be counted and goes to the rejects
table; empty and punctuation-only lines are valid (see
:mod:`keyflow.functions.text` for the token rules).

Plan shape at scale: copies are removed by one shuffle on the record
position, tokens are counted with map-side partial aggregation (so frequent
words cost nothing extra), and the final counts shuffle on the word.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyflow.functions.codec import decode_long, encode_long
from keyflow.functions.text import explode_tokens
from keyflow.operators.running import Running, order_chunks, running_aggregates
from keyflow.operators.store import TableStore
from keyflow.operators.strict import stop_at_bad_record
from keyflow.session import work_dir
from keyflow.sources.topics import (
    POSITION,
    distinct_records,
    produced_before,
    produced_from,
    read_topic,
    utc_day,
)

CUTOFF = "2026-03-16T00:00:00Z"


def lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_topic(spark, tables_dir, "text_lines")


def count_words(records: DataFrame, line: str = "line") -> DataFrame:
    """(word, count) over records that are already one row per record."""
    words = explode_tokens(records.filter(F.col(line).isNotNull()), line, [])
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def word_counts(text_lines: DataFrame) -> DataFrame:
    """Final word count table of a text-line topic dump."""
    return count_words(distinct_records(text_lines.select(*POSITION, "line")))


def null_line_rejects(text_lines: DataFrame) -> DataFrame:
    """Records whose line is null, quarantined with reason ``null_line``."""
    recs = distinct_records(text_lines.filter(F.col("line").isNull()))
    return recs.select(
        "topic_partition", "record_offset", "record_ts", "record_key", F.lit("null_line").alias("reason")
    )


def run_word_count(spark: SparkSession, tables_dir: str, out_dir: str, strict: bool = False) -> dict[str, str]:
    """The word count job: writes the counts table keyed by word and the rejects.

    Each run writes a complete new version of the counts table, so every
    word's new count replaces its old one. With ``strict`` the job stops at a
    bad record.
    """
    src = lines(spark, tables_dir)
    if strict:
        stop_at_bad_record(null_line_rejects(src))
    store = TableStore(out_dir)
    return {
        "counts": store.write(word_counts(src), "word_counts", 1),
        "rejects": store.write(null_line_rejects(src), "word_count_rejects", 1),
    }


def word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count every word across all text lines, case-insensitively."""
    written = run_word_count(spark, tables_dir, work_dir(spark, "word_count"))
    return spark.read.parquet(written["counts"])


def word_count_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text-line records the word count cannot process, with a reason."""
    return null_line_rejects(lines(spark, tables_dir))


def word_count_by_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts per producer source key (null keys form one group)."""
    recs = distinct_records(lines(spark, tables_dir).select(*POSITION, "record_key", "line"))
    words = explode_tokens(recs.filter(F.col("line").isNotNull()), "line", ["record_key"])
    return words.groupBy("record_key", "word").agg(F.count(F.lit(1)).alias("count"))


def token_rows(records: DataFrame) -> DataFrame:
    """One row per token occurrence, with its 0-based position in the line."""
    keep = [c for c in records.columns if c != "line"]
    return explode_tokens(records.filter(F.col("line").isNotNull()), "line", keep, "token_pos")


def line_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every text line split into its lower-cased words, one row per occurrence."""
    recs = distinct_records(lines(spark, tables_dir).select(*POSITION, "line"))
    return token_rows(recs).select(*POSITION, F.col("token_pos").cast("int"), "word")


def word_count_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Update history: after each word occurrence, that word's running count.

    Occurrences are ordered by producer time, partition, offset and position.
    The running count is a skew-split scan, so a very frequent word is spread
    over every task instead of landing in one.
    """
    order = ["record_ts", "topic_partition", "record_offset"]
    recs = lines(spark, tables_dir).select(*order, "line").filter(F.col("line").isNotNull())
    chunked = order_chunks(recs, order, dedupe=POSITION + ["record_ts"])
    tokens = token_rows(chunked)
    counted = running_aggregates(
        tokens, ["word"], order + ["token_pos"], [Running("count", "sum", F.lit(1).cast("long"))]
    )
    return counted.select(
        *POSITION, F.col("token_pos").cast("int"), "word", F.col("count").cast("long")
    )


def top_words(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` most frequent words; ties broken by word in code point order."""
    ranked = word_counts(lines(spark, tables_dir)).orderBy(F.desc("count"), F.asc("word")).limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("count"), F.asc("word")))
    return ranked.select(rank.cast("int").alias("rank"), "word", "count")


def rising_words(daily: DataFrame, k: int) -> DataFrame:
    """The ``k`` words of each day whose count rose most over the day before; ties by code point order.

    ``daily`` has ``day``, ``word`` and ``count``. The first window sees a row per day
    of a word, and the second only the best ``k`` of each task, which Spark picks
    before the shuffle.
    """
    earlier = Window.partitionBy("word").orderBy("day")
    day_before = F.lag("day").over(earlier) == F.date_sub("day", 1)
    previous = F.when(day_before, F.lag("count").over(earlier)).otherwise(F.lit(0)).cast("long")
    risen = daily.withColumn("previous_count", previous).filter(F.col("count") > F.col("previous_count"))
    best = Window.partitionBy("day").orderBy(F.desc(F.col("count") - F.col("previous_count")), F.asc("word"))
    ranked = risen.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
    return ranked.select("day", "rank", "word", "count", "previous_count")


def word_trends_daily(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """Trending words: per UTC day, the ``k`` words whose count rose most over the day before."""
    recs = distinct_records(lines(spark, tables_dir).select(*POSITION, "record_ts", "line"))
    dated = recs.filter(F.col("line").isNotNull()).select(utc_day(F.col("record_ts")).alias("day"), "line")
    words = explode_tokens(dated, "line", ["day"])
    return rising_words(words.groupBy("day", "word").agg(F.count(F.lit(1)).alias("count")), k)


def distinct_words_approx(spark: SparkSession, tables_dir: str, rsd: float = 0.005) -> DataFrame:
    """HyperLogLog estimate of the number of distinct words.

    Re-delivered copies add no new word, so this needs no copy removal: one
    scan and a merge of fixed-size sketches.
    """
    present = lines(spark, tables_dir).select("line").filter(F.col("line").isNotNull())
    words = explode_tokens(present, "line", [])
    return words.agg(F.approx_count_distinct("word", rsd).cast("double").alias("distinct_words"))


def frequent_words_approx(
    spark: SparkSession, tables_dir: str, support: float = 0.001
) -> DataFrame:
    """Heavy hitters: words making up at least ``support`` of all occurrences.

    Counts come from the partially aggregated word count, so the estimate is
    exact; the total is a scalar subquery over the same counts.
    """
    counts = word_counts(lines(spark, tables_dir))
    total = counts.agg(F.sum("count")).scalar()
    return counts.filter(F.col("count") >= F.lit(support) * total).select(
        "word", F.col("count").cast("double").alias("approx_count")
    )


def word_count_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts encoded for a compacted topic: word key, 8-byte count value."""
    records = encode_count_records(word_counts(lines(spark, tables_dir)), "word")
    return TableStore(work_dir(spark, "word_count_records")).replace(records, "word_count_records")


def encode_count_records(counts: DataFrame, key: str) -> DataFrame:
    """(key string, value binary): each count as 8 bytes big-endian."""
    return counts.select(F.col(key).alias("key"), encode_long(F.col("count")).alias("value"))


def word_count_incremental(
    spark: SparkSession, tables_dir: str, cutoff: str = CUTOFF
) -> DataFrame:
    """Word counts kept current by two runs; run 2 merges only new records.

    Run 1 stores the counts of records produced before ``cutoff``. Run 2 reads
    only the later records (the filter reaches the Parquet scan) and merges
    their counts into the stored table by word. Copies share producer time,
    so they fall in one run and still count once.
    """
    return successive_word_counts(spark, tables_dir, [cutoff])


def successive_word_counts(spark: SparkSession, tables_dir: str, cutoffs: list[str]) -> DataFrame:
    """Word counts built by one run per producer-time slice, each merged into the store.

    The slices are: before ``cutoffs[0]``, then between successive cutoffs,
    then from the last cutoff on. Each run reads only its slice.
    """
    store = TableStore(work_dir(spark, "word_count_incremental"))
    src = lines(spark, tables_dir)
    store.write(word_counts(produced_before(src, cutoffs[0])), "word_counts", 1)
    bounds = list(cutoffs[1:]) + [None]
    result = None
    for version, (start, end) in enumerate(zip(cutoffs, bounds), start=1):
        slice_ = produced_from(src, start)
        if end is not None:
            slice_ = produced_before(slice_, end)
        result = merge_word_counts(spark, store, word_counts(slice_), version)
    return result


def merge_word_counts(spark: SparkSession, store: TableStore, delta: DataFrame, version: int) -> DataFrame:
    """Upsert ``delta`` counts into stored version ``version``; returns the new version."""
    stored = store.read(spark, "word_counts", version)
    merged = stored.unionByName(delta).groupBy("word").agg(F.sum("count").cast("long").alias("count"))
    store.write(merged, "word_counts", version + 1)
    return store.read(spark, "word_counts", version + 1)


def decode_count_records(records: DataFrame) -> DataFrame:
    """Typed counts from keyed records read back from a count topic.

    ``records`` has ``key`` (text) and ``value`` (binary); values of exactly
    8 bytes decode as signed big-endian longs. Other records go to
    :func:`count_record_rejects`.
    """
    ok = F.col("value").isNotNull() & (F.octet_length(F.col("value")) == 8)
    return records.filter(ok).select(F.col("key").alias("word"), decode_long(F.col("value")).alias("count"))


def count_record_rejects(records: DataFrame) -> DataFrame:
    """Records whose value is null or not 8 bytes long, with a reason."""
    reason = F.when(F.col("value").isNull(), F.lit("null_value")).when(
        F.octet_length(F.col("value")) != 8, F.lit("bad_length")
    )
    return records.withColumn("reason", reason).filter(F.col("reason").isNotNull())


def run_count_decode(records: DataFrame, out_dir: str) -> dict[str, DataFrame]:
    """Write the typed counts of ``records`` and, beside them, the records that hold none."""
    store = TableStore(out_dir)
    return {
        "counts": store.replace(decode_count_records(records), "decoded_counts"),
        "rejects": store.replace(count_record_rejects(records), "count_record_rejects"),
    }


def word_count_update_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The count topic as it receives updates: one keyed 8-byte record per word occurrence.

    Each row is a word occurrence's position, the word as key and its new
    running count as 8 bytes big-endian; the last record per key decodes to
    the word's final count.
    """
    updates = word_count_updates(spark, tables_dir)
    return updates.select(
        *POSITION, "token_pos", F.col("word").alias("key"), encode_long(F.col("count")).alias("value")
    )
