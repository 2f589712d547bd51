"""Written outputs, stored tables and the jobs' rules on small rows made up for these tests."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from keyflow.functions.codec import encode_long
from keyflow.operators.joins import salted_join
from keyflow.operators.seen import SeenRecords
from keyflow.operators.store import AppendTable, CommitLog, TableStore, UpsertTable, pinned, scratch_tables, stored
from keyflow.operators.strict import BadRecordError, stop_points
from keyflow.plans import balances, profiles, words
from tests.conftest import spark_rows

RECORD = "topic_partition int, record_offset long, record_ts timestamp"


def at(day: int, hour: int = 0) -> dt.datetime:
    return dt.datetime(2026, 3, day, hour, tzinfo=dt.timezone.utc)


def test_upsert_table_reads_the_same_after_compaction(spark, tmp_path):
    table = UpsertTable(str(tmp_path / "stock"), "item string, n int", ["item"], compact_every=2)
    plain = UpsertTable(str(tmp_path / "plain"), "item string, n int", ["item"], compact_every=1000)
    for batch_id in range(7):
        rows = [(f"item-{i}", batch_id * 10 + i) for i in range(batch_id, batch_id + 3)]
        for t in (table, plain):
            t.write(spark.createDataFrame(rows, "item string, n int"), batch_id)
    assert spark_rows(table.read(spark, 6)) == spark_rows(plain.read(spark, 6))
    assert spark_rows(table.read(spark, 4)) == spark_rows(plain.read(spark, 4))
    folder = tmp_path / "stock" / "buckets=8"
    assert sorted(os.listdir(folder / "merged")) == ["through=1", "through=3", "through=5"]
    kept = {name for name in os.listdir(folder / "changes") if name.startswith("batch_id=")}
    assert kept == {"batch_id=4", "batch_id=5", "batch_id=6"}


def test_upsert_table_keeps_the_later_record_of_an_earlier_batch(spark, tmp_path):
    schema = "item string, position int, state string"
    table = UpsertTable(str(tmp_path), schema, ["item"], ["position"])
    for batch_id, row in enumerate([("lamp", 9, "new"), ("lamp", 4, "late")]):
        table.write(spark.createDataFrame([row], schema), batch_id)
    assert [tuple(r) for r in table.read(spark, 1).collect()] == [("lamp", 9, "new")]


def test_a_batch_reads_only_the_buckets_of_its_keys(spark, tmp_path):
    table = UpsertTable(str(tmp_path), "item long, n long", ["item"], buckets=50)
    table.write(spark.range(5000).selectExpr("id AS item", "id AS n"), 0)
    asked = spark.range(3).selectExpr("id AS item")
    # Opened again with another number of buckets, the table keeps its own.
    touched = UpsertTable(str(tmp_path), "item long, n long", ["item"], buckets=7).read(spark, 0, touching=asked)
    assert {r.item for r in touched.join(asked, "item").collect()} == {0, 1, 2}
    assert touched.count() < 5000 * 4 / 50 * 1.5
    plan = touched._jdf.queryExecution().toString()
    assert "PartitionFilters: [bucket" in plan


def test_unfinished_batches_are_invisible(spark, tmp_path):
    log, table = CommitLog(str(tmp_path)), AppendTable(str(tmp_path / "rows"), "n long")
    attempts = []

    def write(batch, batch_id):
        table.write(batch, batch_id)
        attempts.append(batch_id)
        if attempts == [0, 1]:
            raise OSError("made up for this test")

    run = log.once(write)
    run(spark.range(2).toDF("n"), 0)
    with pytest.raises(OSError):
        run(spark.range(9).toDF("n"), 1)
    assert log.last(spark) == 0 and table.read(spark, log.last(spark)).count() == 2
    run(spark.range(3).toDF("n"), 1)
    # A finished batch that comes again is left as it is.
    run(spark.range(7).toDF("n"), 1)
    assert log.last(spark) == 1 and table.read(spark, log.last(spark)).count() == 5 and attempts == [0, 1, 1]


def test_pinned_number_stays(spark, tmp_path):
    assert [pinned(spark, str(tmp_path), 3, lambda n=n: n) for n in (-1, 8)] == [-1, -1]
    assert pinned(spark, str(tmp_path), 33, lambda: 8) == 8


def test_seen_records_come_once(spark, tmp_path):
    seen = SeenRecords(str(tmp_path))
    batches = [
        [(0, 1, "a"), (0, 1, "a"), (1, 1, "b"), (0, 32_767, "c")],
        [(0, 1, "a"), (0, 2, "d"), (0, 32_768, "e"), (0, 9_000_000_000, "f")],
        [],
        [(0, 9_000_000_000, "f"), (0, 32_767, "c"), (1, 32_768, "g"), (0, 8, "h"), (0, 0, "i")],
    ]
    schema, found = "topic_partition int, record_offset long, line string", []
    for batch_id, rows in enumerate(batches):
        with scratch_tables():
            found.append("".join(sorted(r.line for r in seen.fresh(spark, spark.createDataFrame(rows, schema), batch_id).collect())))
    assert found == ["abc", "def", "", "ghi"]


def test_scratch_tables_are_deleted_at_the_end(spark):
    with scratch_tables():
        path = stored(spark.range(3), "scratch_test").inputFiles()[0].removeprefix("file:")
        assert os.path.exists(path)
    assert not os.path.exists(path)


def test_second_compaction_replaces_the_first(spark, tmp_path):
    schema = f"{RECORD}, user_key string, profile string"
    store = TableStore(str(tmp_path))
    first = [(0, 1, at(1), "wren", "a"), (0, 2, at(2), "wren", "b"), (0, 3, at(2), "finch", "c")]
    profiles.run_profile_compaction(spark.createDataFrame(first, schema), store)
    later = store.read(spark, "profile_changelog").unionByName(
        spark.createDataFrame([(0, 8, at(3), "finch", None)], schema)
    )
    profiles.run_profile_compaction(later, store)
    assert store.current(spark, "profile_changelog") == 2
    current = store.read(spark, "profile_changelog").select("user_key", "record_offset", "profile")
    assert {tuple(r) for r in current.collect()} == {("wren", 2, "b"), ("finch", 8, None)}


def test_count_decode_quarantines_malformed_values(spark, tmp_path):
    good = spark.range(1).select(F.lit("kiln").alias("key"), encode_long(F.lit(-4).cast("long")).alias("value"))
    bad = spark.createDataFrame([("none", None), ("short", bytearray(b"1234"))], "key string, value binary")
    out = words.run_count_decode(good.unionByName(bad), str(tmp_path))
    assert [tuple(r) for r in out["counts"].collect()] == [("kiln", -4)]
    assert {(r["key"], r["reason"]) for r in out["rejects"].collect()} == {("none", "null_value"), ("short", "bad_length")}


def test_salted_join_equals_plain_join(spark):
    rows = [("hot", i) for i in range(600)] + [(f"k{i % 40}", i) for i in range(600, 800)] + [(None, 900)]
    events = spark.createDataFrame(rows, "k string, n int")
    table = spark.createDataFrame([("hot", "x"), ("k1", "y"), ("unused", "z"), (None, "w")], "k string, v string")
    for how in ("inner", "left"):
        assert spark_rows(salted_join(events, table, "k", how, tasks=6)) == spark_rows(events.join(table, "k", how))


def test_daily_statements(spark):
    def tx(offset: int, customer: str, amount, time: str):
        return (0, offset, at(20), customer, json.dumps({"name": customer, "amount": amount, "time": time}))

    rows = [
        tx(1, "ORLA", 50, "2026-03-02T10:00:00Z"),
        tx(2, "ORLA", -80, "2026-03-02T23:59:59.999Z"),
        tx(3, "ORLA", 5, "2026-03-04T00:00:00Z"),
        tx(4, "ORLA", 7, "1969-12-31T23:00:00Z"),
        tx(5, "PIP", "3.9", "2026-03-04T01:00:00Z"),
        tx(5, "PIP", "3.9", "2026-03-04T01:00:00Z"),
        tx(6, "PIP", 1, "yesterday"),
    ]
    frame = spark.createDataFrame(rows, f"{RECORD}, customer_key string, payload string")
    got = balances.daily_statements(balances.valid_transactions(frame))
    assert {tuple(r) for r in got.collect()} == {
        ("ORLA", dt.date(1969, 12, 31), 1, 0, 7, 0, 7),
        ("ORLA", dt.date(2026, 3, 2), 2, 7, 50, -80, -23),
        ("ORLA", dt.date(2026, 3, 4), 1, -23, 5, 0, -18),
        ("PIP", dt.date(2026, 3, 4), 1, 0, 3, 0, 3),
    }


def test_strict_stops(spark):
    rows = [(0, 1, None), (0, 5, "bad_json"), (0, 7, None), (0, 9, "bad_time"), (1, 2, None), (1, 3, None)]
    frame = spark.createDataFrame(rows, "topic_partition int, record_offset long, reason string")
    assert {tuple(r) for r in stop_points(frame).collect()} == {(0, 5, "bad_json", 1, 2), (1, None, None, 2, 0)}


def test_strict_word_count_names_the_bad_record(spark, tmp_path):
    rows = [(2, 4, at(1), None, "slate roof"), (2, 6, at(1), None, None)]
    frame = spark.createDataFrame(rows, f"{RECORD}, record_key string, line string")
    frame.write.parquet(str(tmp_path / "text_lines.parquet"))
    with pytest.raises(BadRecordError, match="partition 2, offset 6: null_line"):
        words.run_word_count(spark, str(tmp_path), str(tmp_path / "strict"), strict=True)
    words.run_word_count(spark, str(tmp_path), str(tmp_path / "lenient"))
