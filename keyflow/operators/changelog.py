"""Changelogs read as tables: latest value per key, deletes, compaction.

A changelog record replaces its key's previous value; a null value is a
delete (a tombstone). The current table keeps each key's last record by
order and drops keys whose last record is a delete. Compaction keeps each
key's last record, tombstones included, as a log cleaner would.

All of these are one hash-partitioned aggregation with map-side partial
aggregation, so a hot key costs no more than a cold one after the first
stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RECORD_ORDER = ["record_offset", "topic_partition"]


def latest_per_key(
    df: DataFrame,
    key: str | list[str],
    columns: list[str],
    order: list[str] = RECORD_ORDER,
) -> DataFrame:
    """One row per non-null key: that key's last row by ``order``.

    Null values are kept (a delete stays visible); rows with a null key are
    skipped. Returns the key, the ``order`` columns and ``columns``.
    """
    keys = [key] if isinstance(key, str) else list(key)
    carried = [c for c in order + columns if c not in keys]
    cond = None
    for k in keys:
        cond = F.col(k).isNotNull() if cond is None else cond & F.col(k).isNotNull()
    last = F.max(F.struct(*[F.col(c) for c in order + [c for c in carried if c not in order]]))
    agg = df.filter(cond).groupBy(*keys).agg(last.alias("_last"))
    return agg.select(*keys, *[F.col(f"_last.{c}").alias(c) for c in carried])


def compact(
    df: DataFrame,
    key: str,
    value: str,
    order: list[str] = RECORD_ORDER,
    purge_deletes: bool = False,
) -> DataFrame:
    """Each key's last record unchanged; deletes kept unless ``purge_deletes``.

    Keeping the tombstones lets a later merge know a key was deleted;
    purging them gives the smallest log once every reader has seen them.
    """
    others = [c for c in df.columns if c not in (key, *order)]
    last = latest_per_key(df, key, others, order)
    return last.filter(F.col(value).isNotNull()) if purge_deletes else last


def snapshot(df: DataFrame, key: str, value: str, order: list[str] = RECORD_ORDER) -> DataFrame:
    """The current table: keys whose last record holds a non-null value."""
    others = [c for c in df.columns if c not in (key, *order)]
    return latest_per_key(df, key, others, order).filter(F.col(value).isNotNull())


def tombstones(df: DataFrame, key: str, value: str, order: list[str] = RECORD_ORDER) -> DataFrame:
    """Keys whose last record is a delete, with that record."""
    others = [c for c in df.columns if c not in (key, *order)]
    return latest_per_key(df, key, others, order).filter(F.col(value).isNull())
