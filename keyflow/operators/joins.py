"""Enrichment joins: lookup joins against a table and point-in-time joins.

A lookup join pairs each event with the current row of a table keyed by
the event's key. The table is shared with every worker (a broadcast) only
after its measured size is under a bound; past that bound the join is a
shuffle join that splits hot keys by their share of the events.

A point-in-time join pairs each event with the version of a changelog
that was current when the event happened: events and changes are merged in
one order (changes first on ties) and each event takes the last change
before it, computed with the skew-split running scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyflow.operators.running import Running, order_chunks, running_aggregates
from keyflow.operators.store import stored

# Largest table, in bytes of its column data, shared whole with every worker.
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024


def data_bytes(df: DataFrame) -> Column:
    """Aggregate estimating the column data size of ``df``."""
    parts = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.StringType, T.BinaryType)):
            parts.append(F.coalesce(F.octet_length(F.col(f.name)), F.lit(0)))
        else:
            parts.append(F.lit(8))
    total = parts[0]
    for p in parts[1:]:
        total = total + p
    return F.sum(total.cast("long"))


def shareable(table: DataFrame, max_bytes: int = DEFAULT_BROADCAST_BYTES) -> tuple[DataFrame, bool]:
    """Materialise ``table`` and decide whether it is small enough to broadcast.

    The table is written to the session's checkpoint folder, which cuts its
    lineage and makes the size check a cheap scan; returns the stored table
    and whether its data is under ``max_bytes``.
    """
    table = stored(table, "lookup_table")
    size = table.agg(data_bytes(table).alias("b")).first()["b"] or 0
    return table, size <= max_bytes


def lookup_join(
    events: DataFrame,
    table: DataFrame,
    key: str,
    how: str = "left",
    max_broadcast_bytes: int = DEFAULT_BROADCAST_BYTES,
) -> DataFrame:
    """Join events to a table on ``key`` (inner or left).

    A table under ``max_broadcast_bytes`` is broadcast; a larger one is
    joined with :func:`salted_join`, so hot event keys do not pile into one
    task.
    """
    kept, small = shareable(table, max_broadcast_bytes)
    if small:
        return events.join(F.broadcast(kept), on=key, how=how)
    return salted_join(events, kept, key, how)


# Share of event rows that makes a key hot; at most 1 / HOT_SHARE keys qualify.
HOT_SHARE = 0.001


def salted_join(
    events: DataFrame,
    table: DataFrame,
    key: str,
    how: str = "left",
    tasks: int | None = None,
    hot_share: float = HOT_SHARE,
) -> DataFrame:
    """Shuffle join on ``key`` that splits hot event keys over several tasks.

    Hot keys are those holding at least ``hot_share`` of the event rows, so
    there are at most ``1 / hot_share`` of them and their list is small enough
    to share. Each is split in proportion to its share of the rows, a key with
    all of them over ``tasks`` (by default the shuffle partitions), and its
    table row is repeated as often: at most ``tasks`` more rows in all, beside
    one per hot key. The events are stored first, as they are read twice.
    """
    n = tasks or max(2, int(events.sparkSession.conf.get("spark.sql.shuffle.partitions", "200")))
    events = stored(events, "lookup_events")
    counts = events.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    share = F.col("_n") / F.lit(max(1, events.count()))
    hot = stored(
        counts.filter(share >= hot_share).select(key, F.ceil(share * n).cast("int").alias("_salts")), "hot_keys"
    )
    hashable = [F.col(f.name) for f in events.schema.fields if not isinstance(f.dataType, T.MapType)]
    salts = F.coalesce(F.col("_salts"), F.when(F.col(key).isNull(), F.lit(n)), F.lit(1))
    salted_events = events.join(F.broadcast(hot), key, "left").withColumn(
        "_salt", F.pmod(F.xxhash64(*hashable), salts).cast("int")
    )
    salted_table = table.join(F.broadcast(hot), key, "left").withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), salts - 1))
    )
    return salted_events.drop("_salts").join(salted_table.drop("_salts"), [key, "_salt"], how).drop("_salt")


def point_in_time(
    events: DataFrame,
    changes: DataFrame,
    key: str,
    order: list[str],
    value: str,
    num_chunks: int | None = None,
) -> DataFrame:
    """Each event row with the changelog version current at its position.

    ``events`` and ``changes`` both carry ``key`` and the ``order`` columns;
    ``changes`` carries ``value`` (null = delete). The result is ``events``
    plus ``_found`` (a change exists at or before the event) and ``value``
    (that change's value, null for a delete). At equal order a change counts
    as before the event.
    """
    version_type = T.StructType([T.StructField("value", changes.schema[value].dataType, True)])
    event_cols = [c for c in events.columns if c not in (key, *order)]
    ev = events.select(
        key,
        *order,
        F.lit(1).alias("_side"),
        (F.struct(*[F.col(c) for c in event_cols]) if event_cols else F.lit(True)).alias("_event"),
        F.lit(None).cast(version_type).alias("_version"),
    )
    ch = changes.select(
        key,
        *order,
        F.lit(0).alias("_side"),
        F.lit(None).cast(ev.schema["_event"].dataType).alias("_event"),
        F.struct(F.col(value).alias("value")).alias("_version"),
    )
    merged_order = [order[0], "_side", *order[1:]]
    merged = order_chunks(ev.unionByName(ch), merged_order, num_chunks)
    scanned = running_aggregates(
        merged, [key], merged_order, [Running("_current", "last", F.col("_version"))]
    )
    return scanned.filter(F.col("_side") == 1).select(
        key,
        *order,
        *[F.col(f"_event.{c}").alias(c) for c in event_cols],
        F.col("_current").isNotNull().alias("_found"),
        F.col("_current.value").alias(value),
    )
