"""Jobs that change stored tables, and the reports beside them, on small rows made up for these tests."""

from __future__ import annotations

import random
import shutil

import pytest
from pyspark.sql import functions as F

from keyflow.functions.partitioner import key_hash, key_partition
from keyflow.operators.store import TableStore, UpsertTable
from keyflow.plans import balances, profiles, upkeep, words
from tests.conftest import data_dir, spark_rows
from tests.tables import at, topic_frame, write_tables


def murmur2(data: bytes) -> int:
    """The hash written out byte by byte."""
    h = 0x9747B28C ^ len(data)
    whole = len(data) // 4 * 4
    for i in range(0, whole, 4):
        k = int.from_bytes(data[i : i + 4], "little") * 0x5BD1E995 % 2**32
        k = (k ^ k >> 24) * 0x5BD1E995 % 2**32
        h = h * 0x5BD1E995 % 2**32 ^ k
    if data[whole:]:
        h = (h ^ int.from_bytes(data[whole:], "little")) * 0x5BD1E995 % 2**32
    h = (h ^ h >> 13) * 0x5BD1E995 % 2**32
    return h ^ h >> 15


def test_key_hash(spark):
    pick = random.Random(4)
    keys = ["", "foobar", "é", "日本語", "\0\0\0\0\0"] + ["".join(pick.choices("abcé-Z0😀", k=n % 19)) for n in range(200)]
    rows = spark.createDataFrame([(k,) for k in keys], "k string").select("k", key_hash(F.col("k")).alias("h")).collect()
    assert [r.h for r in rows] == [murmur2(k.encode()) for k in keys]
    assert rows[1].h - 2**32 == -790332482
    one = spark.createDataFrame([("foobar",), (None,)], "k string").select(key_partition(F.col("k"), 24)).collect()
    assert [r[0] for r in one] == [6, None]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_topic_repartition(spark, folder):
    rows = upkeep.topic_repartition(spark, data_dir(folder)).collect()
    tx = balances.transactions(spark, data_dir(folder))
    columns = tx.columns
    assert sorted(map(repr, (tuple(r[c] for c in columns) for r in rows))) == sorted(map(repr, map(tuple, tx.distinct().collect())))
    offsets, last = {}, {}
    for r in sorted(rows, key=lambda r: (r.new_partition, r.new_offset)):
        offsets.setdefault(r.new_partition, []).append(r.new_offset)
        if r.customer_key is not None:
            assert r.new_partition == (murmur2(r.customer_key.encode()) & 0x7FFFFFFF) % 24
            assert last.get(r.customer_key, (-1, -1)) < (r.record_offset, r.topic_partition)
            last[r.customer_key] = (r.record_offset, r.topic_partition)
    assert all(n == list(range(len(n))) for n in offsets.values())


def tx(offset: int, customer: str | None, payload: str | None, partition: int = 0):
    return (partition, offset, at(offset + 0.0015), customer, payload)


TRANSACTIONS = [
    tx(1, "LARCH", '{"amount": 10, "time": "2026-03-01T00:00:00Z"}'),
    tx(2, "LARCH", '{"amount": "5.9", "time": "noon"}'),
    tx(2, "LARCH", '{"amount": "5.9", "time": "noon"}'),  # re-delivered copy
    tx(3, "ALDER", '{"amount": -4}'),
    tx(4, "LARCH", '{"time": "noon"}'),
    tx(5, None, '{"amount": 1, "time": "noon"}'),
    tx(6, "ROWAN", '{"amount": 7, "time": "2026-03-01T00:00:00Z"}', 3),
]


def test_replay_repairs_once(spark, tmp_path):
    store = TableStore(str(tmp_path))
    upkeep.store_with_quarantine(topic_frame(spark, "bank_transactions", TRANSACTIONS), store)
    before = spark_rows(store.read(spark, "balances"))
    assert upkeep.replay_bad_times(spark, store) == 2

    def state():
        rows = store.read(spark, "balances").select("customer_key", "count", "balance", "replayed").collect()
        return {tuple(r) for r in rows}, {r.record_offset for r in store.read(spark, "quarantine").collect()}

    want = {("LARCH", 2, 15, 1), ("ALDER", 1, -4, 1), ("ROWAN", 1, 7, 0)}, {4, 5}
    assert state() == want
    assert upkeep.replay_bad_times(spark, store) == 2 and state() == want
    # As if the run had failed between the two tables: the next one starts from the first version again.
    shutil.rmtree(tmp_path / "quarantine" / "v000002")
    assert spark_rows(store.read(spark, "balances", 1)) == before
    assert upkeep.replay_bad_times(spark, store) == 2 and state() == want


def test_published_balances_are_corrected(spark, tmp_path):
    log = topic_frame(spark, "bank_transactions", TRANSACTIONS)
    table = UpsertTable(str(tmp_path / "published"), upkeep.PUBLISHED, ["customer_key"])
    right = balances.balances_of(log).filter("customer_key = 'ROWAN'")
    wrong = spark.createDataFrame([("LARCH", 2, 20, "2026-03-01T00:00:00Z"), ("GHOST", 1, 1, "x")], upkeep.PUBLISHED)
    table.write(right.unionByName(wrong), 0)
    rows = {tuple(r) for r in upkeep.correct_balances(table, 0, log).collect()}
    time = "2026-03-01T00:00:00Z"
    assert rows == {("LARCH", 2, 20, time, 1, 10, time), ("GHOST", 1, 1, "x", None, None, None)}
    assert spark_rows(table.read(spark, 1).filter("count IS NOT NULL")) == spark_rows(balances.balances_of(log))
    assert upkeep.correct_balances(table, 1, log.filter("false")).count() == 2


def test_erasure_leaves_no_profile_of_deleted_users(spark, tmp_path):
    store = TableStore(str(tmp_path))
    log = [
        (0, 1, at(1), "iris", "First=Iris"),
        (0, 2, at(2), "iris", None),
        (0, 3, at(3), "iris", "First=Iris,Last=Reed"),
        (0, 4, at(4), "iris", None),
        (0, 5, at(5), "basil", None),
        (0, 6, at(6), "basil", "First=Basil"),
        (0, 7, at(7), None, "nobody"),
    ]
    store.replace(topic_frame(spark, "profile_changes", log), "profile_changelog")
    # A purchase may itself read like a profile.
    trick = "Purchase=a,UserInfo=[b],UserInfo="
    left = [(0, 1, "iris", f"{trick}[First=Iris]", len(trick), False), (0, 2, "basil", "Purchase=c,UserInfo=[x]", 20, False)]
    schema = "topic_partition int, record_offset long, user_key string, enriched string"
    frame = spark.createDataFrame(left, f"{schema}, profile_start int, erased boolean")
    store.replace(frame, "enriched_left")
    store.replace(frame.drop("profile_start", "erased"), "enriched_inner")
    for _ in range(2):
        upkeep.erase_deleted_users(spark, store)
        texts = {(r.user_key, r.enriched, r.erased) for r in store.read(spark, "enriched_left").collect()}
        assert texts == {("iris", f"{trick}null", True), ("basil", "Purchase=c,UserInfo=[x]", False)}
        assert [r.user_key for r in store.read(spark, "enriched_inner").collect()] == ["basil"]
        assert {r.record_offset for r in store.read(spark, "profile_changelog").collect()} == {4, 5, 6, 7}
    assert [p.name for p in (tmp_path / "profile_changelog").iterdir()] == ["v000003"]


def test_field_changes(spark):
    rows = [
        (0, 1, at(1), "ada", "First=Ada,Last=Moss,odd,First=Adah"),
        (0, 1, at(1), "ada", "First=Ada,Last=Moss,odd,First=Adah"),  # re-delivered copy
        (0, 2, at(2), "ada", "Last=Moss,First=Adah,Note="),
        (0, 3, at(3), "ada", None),
        (0, 4, at(4), "ada", ",=x=y"),
        (0, 5, at(5), "Ada", ""),
    ]
    got = profiles.field_changes(topic_frame(spark, "profile_changes", rows))
    assert {(r.record_offset, r.field, r.old_value, r.new_value) for r in got.collect()} == {
        (1, "First", None, "Adah"),
        (1, "Last", None, "Moss"),
        (2, "Note", None, ""),
        (3, "First", "Adah", None),
        (3, "Last", "Moss", None),
        (3, "Note", "", None),
        (4, "", None, "x=y"),
    }


def test_word_trends(spark):
    day = 86_400
    rows = [(0, 1, at(0), None, "oak oak elm"), (0, 2, at(day), None, "oak oak oak elm fir"), (0, 3, at(3 * day), None, "oak")]
    folder = write_tables(spark, {"text_lines": rows})
    got = [(r.day.day, r["rank"], r.word, r["count"], r.previous_count) for r in words.word_trends_daily(spark, folder, k=2).collect()]
    assert sorted(got) == [
        (10, 1, "oak", 2, 0), (10, 2, "elm", 1, 0), (11, 1, "fir", 1, 0), (11, 2, "oak", 3, 2), (13, 1, "oak", 1, 0),
    ]
