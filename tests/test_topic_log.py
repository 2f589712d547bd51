"""The mixed log of raw records and the segmented changelog, on small rows made up for these tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from keyflow.functions.codec import decode_long
from keyflow.operators.segments import SegmentedLog
from keyflow.streaming.common import run_to_end
from keyflow.streaming.topic_log import LOG_SCHEMA, start_topic_log, topic_log_records, topic_log_rejects

TIME = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def raw(topic, partition: int, offset: int, key: str | None, value) -> tuple:
    value = value.encode() if isinstance(value, str) else value
    return (topic, partition, offset, TIME, key and key.encode(), value)


def paid(amount: int, time: str = "2026-02-03T10:00:00Z") -> str:
    return f'{{"name":"WREN","amount":{amount},"time":"{time}"}}'


BATCHES = [
    [
        raw("text_lines", 0, 1, "desk", "Moss fern moss"),
        raw("colour_votes", 0, 1, None, "ada,red"),
        raw("bank_transactions", 0, 1, "WREN", paid(50)),
        raw("bank_transactions", 0, 2, "WREN", "{"),
        raw("ledger", 0, 1, None, "x"),
    ],
    [
        raw("text_lines", 0, 1, "desk", "Moss fern moss"),
        raw("text_lines", 0, 2, None, None),
        raw("colour_votes", 0, 2, None, "ada,blue"),
        raw("colour_votes", 0, 3, None, "bo,"),
        raw("text_lines", 1, 1, None, b"\xff\xfe"),
    ],
    [
        raw("text_lines", 1, 2, None, "fern"),
        raw("bank_transactions", 0, 1, "WREN", paid(50)),
        raw("bank_transactions", 0, 3, "WREN", paid(-8, "2026-02-01T10:00:00Z")),
    ],
]


def test_mixed_log_over_batches_and_a_restart(spark, tmp_path):
    folder, out = str(tmp_path / "log"), str(tmp_path / "out")
    for arriving in (BATCHES[:2], BATCHES[2:]):
        for rows in arriving:
            spark.createDataFrame(rows, LOG_SCHEMA).coalesce(1).write.mode("append").parquet(folder)
        log = spark.readStream.schema(LOG_SCHEMA).option("maxFilesPerTrigger", 1).parquet(folder)
        run_to_end(*start_topic_log(spark, log, out))
    records = topic_log_records(spark, out)
    counts = records.filter("output <> 'account_balances'").select("output", "key", decode_long(F.col("value")))
    assert {tuple(r) for r in counts.collect()} == {
        ("word_count", "moss", 2),
        ("word_count", "fern", 2),
        ("colour_tally", "red", 0),
        ("colour_tally", "blue", 1),
    }
    (balance,) = records.filter("output = 'account_balances'").collect()
    assert (balance.key, bytes(balance.value)) == ("WREN", b'{"count":2,"balance":42,"time":"2026-02-03T10:00:00Z"}')
    rejects = topic_log_rejects(spark, out).collect()
    assert {(r.topic, r.topic_partition, r.record_offset, r.reason) for r in rejects} == {
        ("bank_transactions", 0, 2, "bad_json"),
        ("ledger", 0, 1, "unknown_topic"),
        ("text_lines", 0, 2, "null_line"),
        ("colour_votes", 0, 3, "missing_field"),
        ("text_lines", 1, 1, "bad_text"),
    }
    assert len(rejects) == 5


def test_merge_rewrites_only_changed_segments(spark, tmp_path):
    schema = "topic_partition int, record_offset long, user_key string, profile string"
    log = SegmentedLog(str(tmp_path), schema, "user_key", segments=10)
    assert log.merge(spark.createDataFrame([(0, i, f"u{i}", "a") for i in range(40)], schema)) == 1
    before = {r.user_key: r for r in log.read(spark).collect()}
    # The second record is older than the stored one, the third a delete, the last a new user.
    later = [(0, 100, "u3", "b"), (0, 2, "u5", "old"), (0, 101, "u7", None), (0, 102, "new", "c"), (0, 103, None, "d")]
    assert log.merge(spark.createDataFrame(later, schema)) == 2
    after = {r.user_key: r for r in log.read(spark).collect()}
    assert (after["u3"].profile, after["u5"].profile, after["u7"].profile, after["new"].profile) == ("b", "a", None, "c")
    assert len(after) == 41 and len(before) == 40
    changed = {after[k].segment for k in ("u3", "u7", "new")}
    assert {r.segment for r in after.values() if r.version == 2} == changed
    assert log.merge(spark.createDataFrame(later[:2], schema)) == 3
    assert {r.version for r in log.read(spark).collect()} == {1, 2}
