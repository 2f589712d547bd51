"""Mixing sources to target weights.

Each source gets a budget of words. Its documents are put in a random but
repeatable order by a hash of their id, and the mix takes them in that order,
starting over when the source is used up, until the budget is spent exactly.
The order is never materialised as one sorted run: documents are dealt into
ranges of the hash, the ranges' word sums are added up per source, and only
the documents of one range are sorted together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keyflow.llm.rows import numbered

WORD = r"[^\x20\x09-\x0D]+"

#: Ranges of the hash per source; a range is the most that one task sorts.
RANGES = 4096


def source_targets(
    sizes: DataFrame,
    weights: tuple[float, ...] = (3.0, 1.0, 2.0),
    share: float = 1.5,
    most_repeats: float = 2.0,
) -> DataFrame:
    """Word budget per source.

    ``sizes`` has one row per source (``source``, ``source_size``). Sources in
    code-point order, null last, take ``weights`` in turn and divide ``share``
    times all words by them. No source gets more than ``most_repeats`` times
    its size; what it cannot take goes to the others by weight. Returns
    ``sizes`` with ``target``. An empty source has target 0.

    The budgets are ``min(cap, level * weight)`` for one common level. Sources
    reach their caps in the order of cap / weight, so the level follows from
    running sums in that order.
    """
    named = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(named) - 1) % len(weights)
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn + 1).cast("int"))
    filling = Window.orderBy("_full", F.col("source").asc_nulls_last())
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy()
    capped = (
        sizes.withColumn("_weight", weight)
        .withColumn("_cap", F.col("source_size") * F.lit(float(most_repeats)))
        .withColumn("_full", F.col("_cap") / F.col("_weight"))
        .withColumn("_total", F.sum("source_size").over(whole) * F.lit(float(share)))
        .withColumn("_spent", F.coalesce(F.sum("_cap").over(before), F.lit(0.0)))
        .withColumn(
            "_open", F.sum("_weight").over(whole) - F.coalesce(F.sum("_weight").over(before), F.lit(0.0))
        )
        .withColumn("_level", (F.col("_total") - F.col("_spent")) / F.col("_open"))
    )
    # The level is set by the first source, in filling order, that stays below its cap.
    level = F.min(F.when(F.col("_level") <= F.col("_full"), F.struct("_full", "_level"))).over(whole)
    target = F.least("_cap", F.coalesce(level["_level"] * F.col("_weight"), F.col("_cap")))
    return capped.select("source", "source_size", target.alias("target"))


def mix_sources(
    docs: DataFrame,
    weights: tuple[float, ...] = (3.0, 1.0, 2.0),
    share: float = 1.5,
    most_repeats: float = 2.0,
    seed: int = 17,
    carried: tuple[str, ...] = (),
) -> DataFrame:
    """How many words of each document the mix takes.

    ``docs`` has ``doc_id``, ``text`` and ``source``; other columns are
    ignored, but those named in ``carried`` are returned too. Returns one row per input row: ``doc_id``, ``size`` (words of the
    text, null: 0), ``source``, ``source_size``, ``target`` and ``taken`` (repeats
    counted). The document at which a source's budget runs out gives only the
    words still missing, so ``taken`` adds up to the target, rounded to whole
    words. Rows with equal ids are separate documents; ties in the order are
    broken by id, size and text. An empty table gives an empty result.
    """
    # Rows without an id are spread by their text, or all would be sorted together.
    key = F.when(F.col("doc_id").isNull(), F.xxhash64(F.lit(seed), "text")).otherwise(F.xxhash64(F.lit(seed), "doc_id"))
    sized = docs.select(
        "doc_id",
        "source",
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        key.alias("_key"),
        F.xxhash64("text").alias("_text"),
        *carried,
        F.shiftrightunsigned(key, 64 - RANGES.bit_length() + 1).alias("_range"),
    )
    # Null sources are one source of their own; the flag keeps their rows in equality joins.
    sized = sized.withColumn("_named", F.col("source").isNotNull()).withColumn(
        "source", F.coalesce("source", F.lit(""))
    )
    ranges = sized.groupBy("_named", "source", "_range").agg(F.sum("size").alias("_words"))
    sizes = ranges.groupBy("_named", "source").agg(F.sum("_words").alias("source_size"))
    targets = source_targets(
        sizes.select(F.when(F.col("_named"), F.col("source")).alias("source"), "source_size"),
        weights,
        share,
        most_repeats,
    ).select(
        F.col("source").isNotNull().alias("_named"),
        F.coalesce("source", F.lit("")).alias("source"),
        "source_size",
        "target",
    )
    in_order = Window.partitionBy("_named", "source").orderBy("_range")
    starts = (
        ranges.withColumn("_start", F.sum("_words").over(in_order) - F.col("_words"))
        .drop("_words")
        .join(targets, ["_named", "source"])
    )
    within = Window.partitionBy("_named", "source", "_range").orderBy("_key", "doc_id", "size", "_text")
    before = F.col("_start") + F.sum("size").over(
        within.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ) - F.col("size")
    budget = F.round("target").cast("long")
    epochs = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0)
    rest = budget - epochs * F.col("source_size")
    last = F.greatest(F.lit(0), F.least(F.col("size"), rest - F.col("_before")))
    return (
        sized.join(starts, ["_named", "source", "_range"])
        .withColumn("_before", before)
        .select(
            "doc_id",
            "size",
            F.when(F.col("_named"), F.col("source")).alias("source"),
            "source_size",
            "target",
            (epochs * F.col("size") + last).cast("long").alias("taken"),
            *carried,
        )
    )


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: documents repeated as often as it takes them.

    Takes and returns the columns of ``docs``; ids may be null or repeated. A
    document taken for 2.5 times its size appears three times, the last copy
    ending where the budget does. Documents that the mix does not take, and
    those without words, are left out. ``n_chars`` follows the text, if there.
    """
    rows = numbered(docs, "mixing")
    taken = mix_sources(rows, carried=("_row",), **options).filter("taken > 0").select(
        "_row", F.col("size").alias("_size"), F.col("taken").alias("_taken")
    )
    copies = F.sequence(F.lit(1), F.ceil(F.col("_taken") / F.col("_size")).cast("int"))
    words = F.least(F.col("_size"), F.col("_taken") - (F.col("_copy") - 1) * F.col("_size"))
    # Each word with the white space before it; together they are the text up to its last word.
    pieces = F.regexp_extract_all("text", F.lit(rf"[\x20\x09-\x0D]*{WORD}"), F.lit(0))
    cut = F.array_join(F.slice(pieces, F.lit(1), F.col("_words").cast("int")), "")
    mixed = (
        rows.join(taken, "_row")
        .withColumn("_copy", F.explode(copies))
        .withColumn("_words", words)
        .withColumn("text", F.when(F.col("_words") == F.col("_size"), F.col("text")).otherwise(cut))
    )
    if "n_chars" in docs.columns:
        mixed = mixed.withColumn("n_chars", F.length("text").cast("long"))
    return mixed.select(*docs.columns)
