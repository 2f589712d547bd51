"""Counting an upserted table by its value, with retractions.

Each key (a user) holds its latest value (a colour). The tally counts keys
per value; when a key moves, its old value loses one and its new value gains
one. A value every key has left keeps its row with count 0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyflow.operators.changelog import latest_per_key


def tally_current(
    choices: DataFrame,
    key: str,
    group: str,
    order: list[str],
    count_name: str = "count",
    groups: list[str] | None = None,
) -> DataFrame:
    """Keys per group by each key's last choice; every group ever chosen appears.

    With the possible ``groups`` known (an allow-list), one per-key
    aggregation finds both the current group and which groups the key ever
    chose, and a tiny per-group sum finishes. Otherwise a second, tiny
    aggregation finds the groups ever chosen; the two are merged with a union
    and a sum rather than a join.
    """
    if groups:
        return _tally_known_groups(choices, key, group, order, count_name, groups)
    current = latest_per_key(choices, key, [group], order)
    live = current.groupBy(group).agg(F.count(F.lit(1)).alias(count_name))
    ever = choices.select(group).distinct().withColumn(count_name, F.lit(0).cast("long"))
    return (
        live.unionByName(ever)
        .groupBy(group)
        .agg(F.sum(count_name).cast("long").alias(count_name))
    )


def _tally_known_groups(
    choices: DataFrame, key: str, group: str, order: list[str], count_name: str, groups: list[str]
) -> DataFrame:
    last = F.max(F.struct(*[F.col(o) for o in order], F.col(group))).getField(group)
    ever = [F.max(F.when(F.col(group) == g, F.lit(1))).alias(f"_ever{i}") for i, g in enumerate(groups)]
    per_key = choices.filter(F.col(key).isNotNull()).groupBy(key).agg(last.alias("_current"), *ever)
    rows = F.array(
        *[
            F.struct(
                F.lit(g).alias("g"),
                F.col(f"_ever{i}").isNotNull().alias("ever"),
                (F.col("_current") == F.lit(g)).cast("long").alias("now"),
            )
            for i, g in enumerate(groups)
        ]
    )
    flat = per_key.select(F.explode(rows).alias("r")).filter("r.ever")
    return flat.groupBy(F.col("r.g").alias(group)).agg(F.sum("r.now").cast("long").alias(count_name))


def signed_changes(
    choices: DataFrame,
    key: str,
    group: str,
    previous: str,
    delta: str = "delta",
) -> DataFrame:
    """Retraction rows for choices that move a key: (old, -1) then (new, +1).

    ``previous`` holds the key's group just before each choice (null for its
    first). A choice repeating the current group yields no row.
    """
    moved = choices.filter(F.col(previous).isNull() | (F.col(previous) != F.col(group)))
    rows = F.filter(
        F.array(
            F.struct(F.col(previous).alias("g"), F.lit(-1).alias("d")),
            F.struct(F.col(group).alias("g"), F.lit(1).alias("d")),
        ),
        lambda r: r.getField("g").isNotNull(),
    )
    exploded = moved.withColumn("_r", F.explode(rows))
    return exploded.withColumn(group, F.col("_r.g")).withColumn(delta, F.col("_r.d")).drop(
        "_r", previous
    )
