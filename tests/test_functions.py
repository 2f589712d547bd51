"""Column functions on hand-made values, including odd ones."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from keyflow.functions.codec import decode_long, encode_long
from keyflow.functions.enriched import enriched_text
from keyflow.functions.instants import format_instant_millis, parse_instant_millis
from keyflow.functions.payload import coerce_amount, has_field, parse_payload, payload_name, payload_time_millis
from keyflow.functions.text import tokenize, with_tokens
from keyflow.functions.votes import is_valid_vote, vote_colour, vote_reject_reason, vote_user

TOKEN_CASES = [
    ("Hi there!", ["hi", "there"]),
    (" lead", ["", "lead"]),
    ("", [""]),
    ("!!!", []),
    ("don't a_b 4.5", ["don", "t", "a_b", "4", "5"]),
    ("Café olé", ["caf", "ol"]),
    ("Moss; MOSS-moss", ["moss", "moss", "moss"]),
    ("İstanbul", ["i", "stanbul"]),
    ("Kelvin\r\n", ["kelvin"]),
    ("tab\tsep,,comma", ["tab", "sep", "comma"]),
    ("ﬁne Ｆull", ["", "ne", "ull"]),
]


def test_tokenize_cases(spark):
    df = spark.createDataFrame([(s,) for s, _ in TOKEN_CASES] + [(None,)], "line string")
    got = {r.line: r.t for r in df.select("line", tokenize(F.col("line")).alias("t")).collect()}
    for line, want in TOKEN_CASES:
        assert got[line] == want, line
    assert got[None] is None
    staged = {r.line: r.t for r in with_tokens(df, "line", "t").collect()}
    assert staged == got


def test_long_codec(spark):
    df = spark.createDataFrame([(3,), (-1,), (0,), (2**63 - 1,)], "n long")
    rows = df.select("n", encode_long(F.col("n")).alias("b")).collect()
    hexes = {r.n: bytes(r.b).hex().upper() for r in rows}
    assert hexes[3] == "0000000000000003"
    assert hexes[-1] == "FFFFFFFFFFFFFFFF"
    assert hexes[0] == "0" * 16
    back = df.select("n", decode_long(encode_long(F.col("n"))).alias("m")).collect()
    assert all(r.n == r.m for r in back)
    bad = spark.createDataFrame([(bytearray(b"\x00\x01"),), (None,)], "v binary")
    assert [r.m for r in bad.select(decode_long(F.col("v")).alias("m")).collect()] == [None, None]


INSTANTS = [
    ("2020-01-01T10:00:00Z", "2020-01-01T10:00:00Z"),
    ("2020-01-01T10:00:01.123987Z", "2020-01-01T10:00:01.123Z"),
    ("2020-01-01T11:00:00.120Z", "2020-01-01T11:00:00.120Z"),
    ("2020-01-01T11:00:00.1Z", "2020-01-01T11:00:00.100Z"),
    ("2020-01-01T11:00:00.000000001Z", "2020-01-01T11:00:00Z"),
]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kolkata"])
def test_instants_ignore_session_zone(spark, zone):
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        texts = [t for t, _ in INSTANTS] + ["2020-01-01 10:00:00", "2020-01-01", "soon", "2020-02-30T00:00:00Z", "2020-01-01T10:00:00Z\n", None]
        df = spark.createDataFrame([(t,) for t in texts], "t string")
        rows = df.select("t", format_instant_millis(parse_instant_millis(F.col("t"))).alias("f")).collect()
        got = {r.t: r.f for r in rows}
        for text, want in INSTANTS:
            assert got[text] == want
        for bad in ["2020-01-01 10:00:00", "2020-01-01", "soon", "2020-02-30T00:00:00Z", "2020-01-01T10:00:00Z\n", None]:
            assert got[bad] is None
        pre = df.sparkSession.createDataFrame([("1969-12-31T23:59:59.9995Z",)], "t string")
        ms = pre.select(parse_instant_millis(F.col("t")).alias("m")).first().m
        assert ms == -1  # floored to the millisecond, toward the past
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


PAYLOADS = [
    ('{"name":"A","amount":100,"time":"2020-01-01T10:00:00Z"}', 100, True, "A"),
    ('{"amount":"57","time":"2020-01-01T10:00:00Z"}', 57, True, None),
    ('{"amount":"57.5","time":"2020-01-01T10:00:00Z"}', 57, True, None),
    ('{"amount":-12.9,"time":"2020-01-01T10:00:00Z"}', -12, True, None),
    ('{"amount":true,"time":"2020-01-01T10:00:00Z"}', 1, True, None),
    ('{"amount":false,"time":"2020-01-01T10:00:00Z"}', 0, True, None),
    ('{"amount":null,"time":"2020-01-01T10:00:00Z"}', 0, True, None),
    ('{"amount":12.9999999999,"time":"2020-01-01T10:00:00Z"}', 12, True, None),
    ('{"amount":"12.9999999999","time":"2020-01-01T10:00:00Z"}', 12, True, None),
    ('{"amount":"-12.9999999999","time":"2020-01-01T10:00:00Z"}', -12, True, None),
    ('{"amount":"1.5e3","time":"2020-01-01T10:00:00Z"}', 1500, True, None),
    ('{"amount":"99999999999999999999","time":"2020-01-01T10:00:00Z"}', 0, True, None),
    ('{"amount":"lots","time":"2020-01-01T10:00:00Z"}', 0, True, None),
    ('{"amount":2147483647,"time":"2020-01-01T10:00:00Z"}', 2147483647, True, None),
    ('{"name":7,"time":"2020-01-01T10:00:00Z"}', None, False, None),
]


def test_payload_coercion(spark):
    invalid = ["[1,2]", '{"amount": 1', '{"amount": 1} trailing', '{"amount": 1}}', '{"amount": 1}]', '{"amount": 1},{}', '{"amount": 1},"end of payload"', "", None]
    df = spark.createDataFrame([(p,) for p, *_ in PAYLOADS] + [(p,) for p in invalid], "p string")
    v = parse_payload(F.col("p"))
    rows = df.select(
        "p",
        v.isNotNull().alias("obj"),
        F.when(has_field(v, "amount"), coerce_amount(v)).alias("amount"),
        payload_name(v).alias("name"),
        payload_time_millis(v).alias("t"),
    ).collect()
    got = {r.p: r for r in rows}
    for p, amount, has_amount, name in PAYLOADS:
        r = got[p]
        assert r.obj
        assert r.amount == amount
        assert (r.amount is not None) == has_amount
        assert r.name == name
        assert r.t == 1577872800000
    for bad in invalid:
        assert not got[bad].obj


def test_votes(spark):
    valid = ["Orla,Green", "PIM,blue,later fields", ",blue"]
    other = ["Orla,teal", "Orla,green ", "Orla, green", " no comma", "", "kit,\n"]
    lacking = ["kit,", ",", ",,,"]
    df = spark.createDataFrame([(x,) for x in [*valid, *other, *lacking, None]], "line string")
    rows = {r.line: r for r in df.select(
        "line",
        is_valid_vote(F.col("line")).alias("ok"),
        vote_user(F.col("line")).alias("u"),
        vote_colour(F.col("line")).alias("c"),
        vote_reject_reason(F.col("line")).alias("why"),
    ).collect()}
    assert {x for x, r in rows.items() if r.ok} == set(valid)
    assert [(rows[x].u, rows[x].c) for x in valid] == [("orla", "green"), ("pim", "blue"), ("", "blue")]
    assert {x: r.why for x, r in rows.items() if r.why} == {None: "null_line", **dict.fromkeys(lacking, "missing_field")}


def test_enriched_text(spark):
    df = spark.createDataFrame([("Desk lamp", "Name=Ines", True), ("Rope", None, False), ("Pens", "", True)], "p string, u string, m boolean")
    got = [r.e for r in df.select(enriched_text(F.col("p"), F.col("u"), F.col("m")).alias("e")).collect()]
    assert got == ["Purchase=Desk lamp,UserInfo=[Name=Ines]", "Purchase=Rope,UserInfo=null", "Purchase=Pens,UserInfo=[]"]
