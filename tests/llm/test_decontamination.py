"""Benchmark items found in documents, against where the test put them."""

import random

from keyflow.llm.decontamination import common_length, find_items, without_items

SCHEMA = "doc_id long, text string, item_id string, words string"


def plain_common_length(a, b):
    row = [0] * (len(b) + 1)
    for x in a:
        new = [0]
        for j, y in enumerate(b):
            new.append(row[j] + 1 if x == y else max(row[j + 1], new[-1]))
        row = new
    return row[-1]


def test_common_length_equals_the_table_method():
    pick = random.Random(2)
    for _ in range(200):
        a, b = ([pick.randrange(6) for _ in range(pick.randrange(30))] for _ in range(2))
        assert common_length(a, b) == plain_common_length(a, b)


def test_items_are_found_where_they_are(spark):
    """All texts are made up for the test from invented words."""
    pick = random.Random(7)
    words = ["".join(pick.choices("abdeiklmnorstu", k=pick.randint(2, 8))) for _ in range(3000)]
    common = words[:30]

    def prose(n):
        return [pick.choice(common) if pick.random() < 0.5 else pick.choice(words) for _ in range(n)]

    items = [prose(n) for n in (12, 20, 33, 60, 150, 25, 4)]
    benchmark = [(i, " ".join(w[:-5]) + ". " + " ".join(w[-5:]) if len(w) > 5 else " ".join(w)) for i, w in enumerate(items)]
    benchmark += [(90, None), (91, ""), (92, "... !"), (0, benchmark[0][1])]
    docs, leaks = [], set()
    for doc in range(120):
        text = prose(pick.choice([0, 5, 80, 400]))
        if doc % 4 == 0:
            item = doc // 4 % 7
            inside = [w.upper() + "," for w in items[item]]
            if doc % 8 == 4 and len(inside) > 15:
                for at in range(3, len(inside) - 6, 5):
                    inside[at] = "reworded"
            at = pick.randint(0, len(text))
            text[at:at] = inside
            leaks.add((doc, item))
        docs.append((doc, " ".join(text), "x", "y"))
    docs += [(500, None, "x", "y"), (501, " ".join(prose(60_000) + items[3]), "x", "y")]
    leaks.add((501, 3))
    table = spark.createDataFrame(docs, SCHEMA)
    found = find_items(table, spark.createDataFrame(benchmark, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in found} == leaks
    kept = without_items(table, spark.createDataFrame(benchmark, "item_id long, text string"))
    assert kept.columns == table.columns
    assert {r.doc_id for r in kept.collect()} == {d[0] for d in docs} - {d for d, _ in leaks}


def test_copies_of_short_items_are_found_in_a_large_benchmark(spark):
    """All texts are made up for the test; common words recur as in a language."""
    pick = random.Random(3)
    words = ["".join(pick.choices("abdeiklmnorstu", k=7)) for _ in range(4000)]
    often = [1 / (i + 3) for i in range(len(words))]

    def prose(n):
        return pick.choices(words, often, k=n)

    items = [prose(pick.randint(8, 14)) for _ in range(3000)]
    docs = [(i, " ".join(prose(pick.randint(20, 60)) + items[i] + prose(40))) for i in range(400)]
    benchmark = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(items)], "item_id long, text string")
    found = find_items(spark.createDataFrame(docs, "doc_id long, text string"), benchmark).filter("doc_id = item_id")
    assert {r.doc_id for r in found.collect()} == set(range(400))


def test_item_of_one_repeated_word_is_found(spark):
    """Made-up texts."""
    docs = [(i, f"filler number {i} " + "about something else " * 9) for i in range(50)] + [(50, "so it goes " + "tick " * 20 + "and on")]
    benchmark = spark.createDataFrame([(1, "tick " * 20)], "item_id long, text string")
    assert [r.doc_id for r in find_items(spark.createDataFrame(docs, "doc_id long, text string"), benchmark).collect()] == [50]


def test_reworded_item_needs_its_answer(spark):
    """Made-up question; a third of its words are replaced."""
    question = "which small river runs past the old copper mill before it meets the northern lake near town".split()
    reworded = [w if i % 3 else "other" for i, w in enumerate(question)]
    benchmark = spark.createDataFrame([(1, " ".join(question), "the quiet Arbel")], "item_id long, text string, answer string")
    docs = spark.createDataFrame(
        [(1, " ".join([*reworded, "the", "quiet", "arbel"])), (2, " ".join([*reworded, "nobody", "knows"]))]
        + [(i, f"filler number {i} about something else") for i in range(3, 60)],
        "doc_id long, text string",
    )
    assert [(r.doc_id, r.answered) for r in find_items(docs, benchmark).collect()] == [(1, True)]


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    some = spark.createDataFrame([(1, "one two three four five six seven eight nine")], "item_id long, text string")
    assert find_items(docs, some).collect() == [] and find_items(docs, some.limit(0)).collect() == []
