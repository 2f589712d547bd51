"""Retraction properties of the colour tally on random vote streams."""

from __future__ import annotations

from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st

from keyflow.plans import colours
from tests.tables import at, topic_frame

USERS = ["hot", "Hot", "ann", "bo", ""]
LINES = st.one_of(
    st.tuples(st.sampled_from(USERS), st.sampled_from(["red", "green", "blue", "RED", "yellow", " red"])).map(
        lambda t: f"{t[0]},{t[1]}"
    ),
    st.sampled_from(["bob,", ",", "nocomma", "", None]),
)


@settings(max_examples=3, deadline=None)
@given(st.lists(LINES, min_size=1, max_size=120))
def test_updates_sum_to_tally(spark, lines):
    # Made-up console votes; offsets are shuffled against arrival order.
    rows = [(0, (i * 37) % 1000, at(i), None, line) for i, line in enumerate(lines)]
    votes = topic_frame(spark, "colour_votes", rows + rows[:3])
    tally = {r.colour: r["count"] for r in colours.tally(colours.choices_of(votes, once=False)).collect()}
    updates = colours.tally_updates(colours.choices_of(votes, once=False)).collect()
    deltas = Counter()
    last = {}
    for r in sorted(updates, key=lambda r: (r.record_offset, r.topic_partition, r.delta)):
        deltas[r.colour] += r.delta
        last[r.colour] = r["count"]
    assert {c: deltas[c] for c in tally} == tally
    assert {c: last[c] for c in tally} == tally
    # Expected from a plain replay in offset order.
    current = {}
    for _, offset, _, _, line in sorted(rows, key=lambda r: r[1]):
        if line is None or "," not in line:
            continue
        user, colour = line.split(",")[0].lower(), line.split(",")[1].lower()
        if colour in ("red", "green", "blue"):
            current[user] = colour
    want = Counter(current.values())
    assert {c: n for c, n in tally.items() if n} == dict(want)
