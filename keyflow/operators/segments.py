"""A compacted changelog in segments, of which a merge rewrites only those it changes.

Each key belongs to one segment. A merge writes the segments that hold a new or
replaced record into a version of its own, and then a new list that names the
version of every segment. Readers go by the newest complete list, so they see
all of a merge or nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.operators.changelog import RECORD_ORDER, latest_per_key
from keyflow.operators.store import TableStore, scratch_tables, stored

SEGMENT, VERSION = "segment", "version"


class SegmentedLog:
    """Each key's last record, deletes included, kept under ``root`` in ``segments`` parts.

    ``schema`` has the columns of the records, ``key`` among them, and the position
    by which the last one is found. All runs must use the same number of segments.
    """

    def __init__(self, root: str, schema: str, key: str, segments: int = 64) -> None:
        self.root = root.rstrip("/")
        self.schema = schema
        self.key = key
        self.segments = segments
        self._lists = TableStore(self.root)

    def read(self, spark: SparkSession, only: list[str] | None = None) -> DataFrame:
        """The current records with their ``segment`` and the ``version`` that wrote it; of some segments, if named."""
        if not self._lists.current(spark, "lists"):
            return spark.createDataFrame([], f"{self.schema}, {SEGMENT} string, {VERSION} int")
        current = self._lists.read(spark, "lists")
        if only is not None:
            current = current.filter(F.col(SEGMENT).isin(only))
        # One short path per segment.
        paths = [f"{self.root}/segments/{VERSION}={r[VERSION]}/{SEGMENT}={r[SEGMENT]}" for r in current.collect()]
        if not paths:
            return spark.createDataFrame([], f"{self.schema}, {SEGMENT} string, {VERSION} int")
        reader = spark.read.schema(f"{self.schema}, {VERSION} int, {SEGMENT} string")
        return reader.option("basePath", f"{self.root}/segments").parquet(*paths)

    def merge(self, changes: DataFrame) -> int:
        """Merge new records; returns the version of the segments that it wrote.

        A record that is older than its key's stored one changes nothing.
        Records with a null key are skipped.
        """
        spark = changes.sparkSession
        version = self._lists.current(spark, "lists") + 1
        columns = [f.name for f in spark.createDataFrame([], self.schema).schema]
        others = [c for c in columns if c not in (self.key, *RECORD_ORDER)]
        name = F.format_string("%05d", F.pmod(F.xxhash64(self.key), F.lit(self.segments))).alias(SEGMENT)
        with scratch_tables():
            new = stored(latest_per_key(changes, self.key, others).select(*columns, name), "segments")
            held = self.read(spark, self._names(new)).select(self.key, F.struct(*RECORD_ORDER).alias("_held"))
            later = F.col("_held").isNull() | (F.struct(*RECORD_ORDER) > F.col("_held"))
            applied = stored(new.join(held, self.key, "left").filter(later).drop("_held"), "segments")
            touched = self._names(applied)
            if touched or version == 1:
                kept = self.read(spark, touched).drop(VERSION).join(applied.select(self.key), self.key, "left_anti")
                rows = kept.unionByName(applied).repartition(SEGMENT)
                rows.write.mode("overwrite").partitionBy(SEGMENT).parquet(f"{self.root}/segments/{VERSION}={version}")
            written = spark.createDataFrame([(s, version) for s in touched], f"{SEGMENT} string, {VERSION} int")
            if version > 1:
                written = self._lists.read(spark, "lists").join(written, SEGMENT, "left_anti").unionByName(written)
            self._lists.write(written.coalesce(1), "lists", version)
        return version

    def _names(self, rows: DataFrame) -> list[str]:
        """The segments of some rows: at most ``segments`` names."""
        return [r[0] for r in rows.select(SEGMENT).distinct().collect()]
