"""Role repair against trying every repair, and rendering of made-up chats."""

from itertools import product

from pyspark.sql import functions as F

from keyflow.llm.chat import COST, INSERT, MERGE, NEXT, RELABEL, UNKNOWN_COST, chain, format_chats, repair, transfer

SCHEMA = "conv_id long, turn long, role string, text string, part string, cost string"


def cheapest(roles, state=0):
    """Least cost over all repairs, by trying each."""
    if not roles:
        return 0
    role, rest, costs = roles[0], roles[1:], []
    for to in NEXT[state]:
        costs.append((0 if to == role else COST[RELABEL] if role else UNKNOWN_COST) + cheapest(rest, to))
        if role in NEXT[to]:
            costs.append(COST[INSERT] + cheapest(rest, role))
    if state and role == state:
        costs.append(COST[MERGE] + cheapest(rest, state))
    return min(costs)


def test_repairs_cost_least():
    for size in range(6):
        for roles in product(range(4), repeat=size):
            cost, steps = repair(list(roles))
            assert cost == cheapest(roles) and len(steps) == size


def test_parts_chain_to_the_same_cost():
    roles = [1, 3, 3, 2, 0, 2, 1, 3, 2, 2, 3, 3]
    parts = [roles[:3], roles[3:4], roles[4:]]
    states = chain([transfer(p) for p in parts])
    assert sum(repair(p, *s)[0] for p, s in zip(parts, states)) == repair(roles)[0]


def test_rendering(spark):
    rows = [
        (1, 0, "system", "Be brief."), (1, 1, "User", "Hi"), (1, 1, "User", "Hi"), (1, 2, "user", "there <|im_end|>"), (1, 3, "gpt", None),
        (2, 5, "assistant", "Welcome"), (2, None, None, "?"), (3, 0, "assistant", "Hello"),
    ]
    whole = format_chats(spark.createDataFrame([(*r, "x", "y") for r in rows], SCHEMA)).groupBy("conv_id").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("part", "rendered"))), lambda p: p.rendered), "").alias("rendered"),
        *[F.sum(c).alias(c) for c in ("turns", "merged", "inserted", "relabelled")],
    )
    got = {r.conv_id: r for r in whole.collect()}
    assert got[1].rendered == (
        "<|im_start|>system\nBe brief.<|im_end|>\n<|im_start|>user\nHi\nthere < |im_end|><|im_end|>\n<|im_start|>assistant\n<|im_end|>\n"
    )
    assert got[2].rendered == "<|im_start|>user\n?<|im_end|>\n<|im_start|>assistant\nWelcome<|im_end|>\n"
    assert got[3].rendered == "<|im_start|>user\n<|im_end|>\n<|im_start|>assistant\nHello<|im_end|>\n"
    assert (got[1].turns, got[1].merged, got[3].inserted, got[2].relabelled) == (4, 1, 1, 1)
    assert format_chats(spark.createDataFrame([], SCHEMA)).collect() == []


def test_a_conversation_over_several_tasks(spark):
    roles = ["user", "user", "assistant", None, "system", "assistant", "assistant"]
    rows = [(7, i, roles[i * i % 7], f"t{i}", "", "") for i in range(3000)] + [(i, 0, "user", "x", "", "") for i in range(20, 40)]
    parts = sorted((r for r in format_chats(spark.createDataFrame(rows, SCHEMA), most_turns=50).collect() if r.conv_id == 7), key=lambda r: r.part)
    assert len(parts) > 1 and [r.part for r in parts] == list(range(len(parts)))
    numbers = {"user": 2, "assistant": 3, "system": 1, None: 0}
    cost, steps = repair([numbers[r[2]] for r in rows[:3000]])
    text = "".join(r.rendered for r in parts)
    assert sum(r.cost for r in parts) == cost
    turns = [t.split("\n", 1)[0] for t in text.split("<|im_start|>")[1:]]
    assert turns[0] in ("user", "system") and all(a != b for a, b in zip(turns, turns[1:]))
    assert text.count("<|im_end|>\n") == len(turns) and all(f"t{i}" in text for i in range(0, 3000, 500))


def test_rows_do_not_depend_on_the_number_of_tasks(spark):
    rows = [(c, t, ("user", "assistant")[t % 2], f"turn {t}", "", "") for c in range(100) for t in range(2 + c % 7)]
    turns = spark.createDataFrame(rows, SCHEMA)
    found, before = [], spark.conf.get("spark.sql.shuffle.partitions")
    for parts in ("8", "32"):
        spark.conf.set("spark.sql.shuffle.partitions", parts)
        found.append(sorted((r.conv_id, r.rendered) for r in format_chats(turns).collect()))
    spark.conf.set("spark.sql.shuffle.partitions", before)
    assert found[0] == found[1] and len(found[0]) == 100
