"""Whole jobs over small hand-built topics, with the expected results worked out by hand."""

from __future__ import annotations

from keyflow.plans import balances, colours, words
from tests.tables import at, write_tables


def test_word_count_history(spark):
    rows = [
        (0, 4, at(1), "kiosk", "Moss, fern; moss"),
        (0, 9, at(2), "kiosk", "4 ferns"),
        (0, 9, at(2), "kiosk", "4 ferns"),  # re-delivered copy
        (0, 12, at(3), None, None),
        (1, 2, at(4), "barn", "FERN"),
        (1, 3, at(4), "barn", "FERN"),  # the same text in a record of its own
    ]
    folder = write_tables(spark, {"text_lines": rows})
    counts = {r.word: r["count"] for r in words.word_count(spark, folder).collect()}
    assert counts == {"moss": 2, "fern": 3, "4": 1, "ferns": 1}
    history = {}
    for r in words.word_count_updates(spark, folder).collect():
        history.setdefault(r.word, []).append(r["count"])
    assert {w: sorted(c) for w, c in history.items()} == {"moss": [1, 2], "fern": [1, 2, 3], "4": [1], "ferns": [1]}
    by_source = {(r[0], r.word): r["count"] for r in words.word_count_by_source(spark, folder).collect()}
    assert by_source["barn", "fern"] == 2 and by_source["kiosk", "fern"] == 1
    assert words.top_words(spark, folder).collect()[0].word == "fern"
    rejects = words.word_count_rejects(spark, folder).collect()
    assert [(r.record_offset, r.reason) for r in rejects] == [(12, "null_line")]


def tally(spark, lines):
    """Final counts after console lines, one record per line in offset order."""
    rows = [(0, 10 * i, at(i), None, line) for i, line in enumerate(lines, 1)]
    folder = write_tables(spark, {"colour_votes": rows})
    return folder, {r.colour: r["count"] for r in colours.colour_tally(spark, folder).collect()}


def test_a_user_who_moves_leaves_the_old_colour(spark):
    folder, counts = tally(spark, ["orla,blue", "pim,blue", "orla,blue", "PIM,Red", "orla,red"])
    assert counts == {"red": 2, "blue": 0}
    changes = [(r.record_offset, r.colour, r.delta, r["count"]) for r in colours.colour_tally_updates(spark, folder).collect()]
    assert {(10, "blue", 1, 1), (20, "blue", 1, 2), (40, "blue", -1, 1), (40, "red", 1, 1), (50, "blue", -1, 0), (50, "red", 1, 2)} <= set(changes)


def test_lines_that_are_no_choice_change_nothing(spark):
    _, counts = tally(spark, ["kit,green", "kit,teal", "kit, red", "kit", "kit,", "", ",green", "lev,green,red"])
    assert {c: n for c, n in counts.items() if n} == {"green": 3}


# Bank transactions made for the test, covering late, negative, duplicate, coerced and invalid records.
TX = [
    (0, 1, at(1), "TERN-LTD", '{"name":"TERN-LTD","amount":100,"time":"2020-01-01T10:00:00Z"}'),
    (0, 2, at(2), "OSPREY", '{"name":"OSPREY","amount":1000,"time":"2020-01-01T10:00:01.123987Z"}'),
    (0, 3, at(3), "TERN-LTD", '{"name":"TERN-LTD","amount":50,"time":"2020-01-01T09:00:00Z"}'),
    (0, 4, at(4), "TERN-LTD", '{"name":"TERN-LTD","amount":-30,"time":"2020-01-01T11:00:00.120Z"}'),
    (0, 5, at(5), "TERN-LTD", '{"name":"TERN-LTD","amount":-30,"time":"2020-01-01T11:00:00.120Z"}'),
    (0, 5, at(5), "TERN-LTD", '{"name":"TERN-LTD","amount":-30,"time":"2020-01-01T11:00:00.120Z"}'),
    (0, 6, at(6), "WREN", '{"name":"WREN","amount":"7","time":"1969-12-31T23:59:59Z"}'),
    (0, 7, at(7), None, '{"name":"X","amount":5,"time":"2020-01-01T12:00:00Z"}'),
    (0, 8, at(8), "OSPREY", '{"name":"OSPREY","time":"2020-01-01T12:00:00Z"}'),
    (0, 9, at(9), "OSPREY", '{"name":"OSPREY","amount":2147483647,"time":"2020-01-01T12:00:00Z"}'),
    (0, 10, at(10), "OSPREY", '{"name":"OSPREY","amount":1,"time":"2020-01-01 12:00:00"}'),
    (0, 11, at(11), "OSPREY", '{"name":"OSPREY","amount":1'),
    (0, 12, at(12), "OSPREY", None),
    (0, 13, at(13), "WREN", '{"name":"WREN","amount":-9.99,"time":"1969-12-31T23:59:59Z"}'),
]


def test_account_balances(spark):
    folder = write_tables(spark, {"bank_transactions": TX})
    got = {r.customer_key: (r["count"], r.balance, r.time) for r in balances.account_balances(spark, folder).collect()}
    assert got == {
        "TERN-LTD": (4, 90, "2020-01-01T11:00:00.120Z"),
        "OSPREY": (2, 2147484647, "2020-01-01T12:00:00Z"),
        "WREN": (2, -2, "1970-01-01T00:00:00Z"),
    }
    records = {r.key: r.value for r in balances.account_balance_records(spark, folder).collect()}
    assert records["TERN-LTD"] == '{"count":4,"balance":90,"time":"2020-01-01T11:00:00.120Z"}'
    reasons = {r.record_offset: r.reason for r in balances.transaction_rejects(spark, folder).collect()}
    assert reasons == {7: "null_key", 8: "missing_amount", 10: "bad_time", 11: "bad_json", 12: "null_payload"}
    late = {r.record_offset for r in balances.late_transactions(spark, folder).collect()}
    assert late == {3, 6, 13}  # 6 and 13 are dated before the epoch floor
    over = [(r.record_offset, r.balance_before, r.balance_after) for r in balances.account_overdrafts(spark, folder).collect()]
    assert over == [(13, 7, -2)]
    lows = {r.customer_key: (r.min_balance, r.record_offset) for r in balances.account_min_balance(spark, folder).collect()}
    assert lows["TERN-LTD"] == (90, 5)
    dup = {(r.customer_key, r.records) for r in balances.duplicate_transaction_payloads(spark, folder).collect()}
    assert dup == {("TERN-LTD", 2)}
