"""Documents without an id, and documents that share one, in every operator that keeps or drops documents."""

from collections import Counter

from pyspark.sql import functions as F

from keyflow.llm.decontamination import without_items
from keyflow.llm.mixing import mix_sources, mixed_documents
from keyflow.llm.simhash import without_near_duplicates
from keyflow.llm.toxicity import without_toxic

SCHEMA = "doc_id long, text string, source string"
#: Made-up texts.
CLEAN = ["the ferry leaves the island at noon with mail", "seven bakers knead rye dough before sunrise", "old maps show a canal beside the mill"]
ITEM = "which lantern did the keeper of the northern lighthouse light first"


def test_near_duplicates_keep_one_row_per_group(spark):
    rows = [(None, CLEAN[0], "a"), (None, CLEAN[1], "a"), (None, CLEAN[1], "a"), (4, CLEAN[2], "a"), (4, CLEAN[2], "a"), (None, CLEAN[2], "a"), (4, ITEM, "a")]
    got = without_near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert Counter(map(tuple, got)) == Counter([(None, CLEAN[0], "a"), (None, CLEAN[1], "a"), (4, CLEAN[2], "a"), (4, ITEM, "a")])


def test_only_rows_with_an_item_are_dropped(spark):
    clean = [(None, CLEAN[0], "a"), (7, CLEAN[1], "a"), (7, CLEAN[1], "a")]
    rows = [*clean, (None, f"so {ITEM} then", "a"), (7, f"{ITEM} again", "a")]
    benchmark = spark.createDataFrame([(1, ITEM)], "item_id long, text string")
    assert Counter(map(tuple, without_items(spark.createDataFrame(rows, SCHEMA), benchmark).collect())) == Counter(clean)


def test_only_toxic_rows_are_dropped(spark):
    """The insult is made up for the test."""
    known = [(i, f"{CLEAN[i % 3]} {'grumblef ' * 3 if i % 2 else ''}", "a") for i in range(200)]
    odd = [(None, CLEAN[0], "odd"), (None, "grumblef " * 5, "odd"), (0, CLEAN[1], "odd"), (0, "grumblef " * 5, "odd")]
    labels = spark.createDataFrame([(i, i % 2) for i in range(1, 200)], "doc_id long, toxic int")
    kept = without_toxic(spark.createDataFrame(known + odd, SCHEMA), labels)
    assert Counter(map(tuple, kept.filter("source = 'odd'").collect())) == Counter([odd[0], odd[2]])


def test_mix_spends_each_budget_exactly(spark):
    rows = [(None if i % 3 == 0 else i % 5, " ".join([f"w{i // 2}"] * (i // 2 % 7 + 1)), "ab"[i % 2]) for i in range(90)]
    docs = spark.createDataFrame(rows, SCHEMA)
    budgets = {r.source: round(r.target) for r in mix_sources(docs).select("source", "target").distinct().collect()}
    words = mixed_documents(docs).groupBy("source").agg(F.sum(F.size(F.split("text", " "))).alias("n"))
    assert {r.source: r.n for r in words.collect()} == budgets
