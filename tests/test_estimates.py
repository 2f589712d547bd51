"""Estimating jobs stay within their stated error against exact answers."""

from __future__ import annotations

from pyspark.sql import functions as F

from keyflow.plans import balances, words
from tests.conftest import data_dir


def test_distinct_words_within_two_percent(spark):
    for folder in ("sf0.01", "odd"):
        tables = data_dir(folder)
        exact = words.word_counts(words.lines(spark, tables)).count()
        est = words.distinct_words_approx(spark, tables).first().distinct_words
        assert abs(est - exact) <= 0.02 * exact


def test_frequent_words_bounds(spark):
    tables = data_dir("sf0.01")
    counts = {r.word: r["count"] for r in words.word_counts(words.lines(spark, tables)).collect()}
    n = sum(counts.values())
    got = {r.word: r.approx_count for r in words.frequent_words_approx(spark, tables).collect()}
    assert {w for w, c in counts.items() if c >= 0.001 * n} <= set(got)
    assert all(counts[w] >= 0.0009 * n and abs(got[w] - counts[w]) <= 0.0001 * n for w in got)


def test_balance_quantiles_rank_error(spark):
    tables = data_dir("sf0.01")
    values = sorted(r.balance for r in balances.fold(balances.valid_transactions(balances.transactions(spark, tables))).collect())
    n = len(values)
    for r in balances.balance_quantiles_approx(spark, tables).collect():
        ranks = [i + 1 for i, v in enumerate(values) if v == r.balance]
        assert ranks and min(abs(k - r.q * n) for k in ranks) <= 0.01 * n


def test_count_records_round_trip(spark):
    tables = data_dir("odd")
    counts = words.word_counts(words.lines(spark, tables))
    decoded = words.decode_count_records(words.word_count_records(spark, tables))
    assert sorted(decoded.collect()) == sorted(counts.collect())
    bad = spark.createDataFrame([("x", None), ("y", bytearray(b"\x00\x00\x00\x07"))], "key string, value binary")
    assert decoded.unionByName(words.decode_count_records(bad)).count() == counts.count()
    assert {r.reason for r in words.count_record_rejects(bad).collect()} == {"null_value", "bad_length"}


def test_update_records_end_at_final_counts(spark):
    from keyflow.functions.codec import decode_long
    from keyflow.plans import colours

    tables = data_dir("odd")
    for records, final, key in [
        (words.word_count_update_records(spark, tables), words.word_counts(words.lines(spark, tables)), "word"),
        (colours.colour_tally_update_records(spark, tables), colours.colour_tally_as_of(spark, tables, "2100-01-01T00:00:00Z"), "colour"),
    ]:
        if key == "word":
            # Word counts only rise, so the final count is the largest update.
            last = records.groupBy("key").agg(F.max(decode_long(F.col("value"))).alias("n"))
        else:
            pick = F.max(F.struct("record_offset", "topic_partition", "value")).alias("l")
            last = records.groupBy("key").agg(pick).select("key", decode_long(F.col("l.value")).alias("n"))
        got = {r.key: r.n for r in last.collect()}
        want = {r[key]: r["count"] for r in final.collect()}
        want = {k: v for k, v in want.items() if v or k in got}
        assert got == want


def test_three_successive_runs_equal_one(spark):
    tables = data_dir("odd")
    runs = words.successive_word_counts(spark, tables, ["2026-03-08T00:00:00Z", "2026-03-20T12:00:00Z"])
    assert sorted(runs.collect()) == sorted(words.word_counts(words.lines(spark, tables)).collect())
