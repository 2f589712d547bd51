"""Delivering a stored topic to stream jobs in the order of its days.

A topic dump holds records of many days in no order of time. For a job whose
result depends on arrival, such as a live enrichment, the dump is divided by the
UTC day of its producer time, and the days are handed over one after another.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from keyflow.sources.topics import utc_day


class DayFeed:
    """A topic as a stream that grows by whole days.

    Each day is written apart first and then renamed into the folder that the
    stream reads, so on file systems with atomic renames no batch sees a part of it.
    """

    def __init__(self, records: DataFrame, folder: str) -> None:
        self._spark: SparkSession = records.sparkSession
        self._schema = records.schema
        self._staged, self._landed = f"{folder}/staged", f"{folder}/landed"
        records.withColumn("_day", utc_day(F.col("record_ts"))).repartition("_day", F.spark_partition_id()).write.partitionBy(
            "_day"
        ).parquet(self._staged)
        self._fs, landed = self._path(self._landed)
        self._fs.mkdirs(landed)
        names = [f.getPath().getName() for f in self._fs.listStatus(self._path(self._staged)[1])]
        #: The days that have records, in order.
        self.days = sorted(dt.date.fromisoformat(n.split("=")[1]) for n in names if n.startswith("_day="))

    def _path(self, path: str):
        hpath = self._spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        return hpath.getFileSystem(self._spark.sparkContext._jsc.hadoopConfiguration()), hpath

    def stream(self) -> DataFrame:
        """The days delivered so far, and those to come, as a stream."""
        return self._spark.readStream.schema(self._schema).option("recursiveFileLookup", "true").parquet(self._landed)

    def deliver(self, days: list[dt.date]) -> None:
        """Hand over the records of some days."""
        for day in days:
            if day in self.days:
                self._fs.rename(self._path(f"{self._staged}/_day={day}")[1], self._path(f"{self._landed}/{day}")[1])


def play(feeds: list[DayFeed], queries: list[StreamingQuery], days: list[dt.date], at_once: int = 1) -> None:
    """Deliver days to running queries, so many at once, and wait each time until they are processed.

    Later feeds are delivered after earlier ones, and later queries read what
    earlier ones write. The queries are left running.
    """
    for start in range(0, len(days), at_once):
        for feed in feeds:
            feed.deliver(days[start : start + at_once])
        for query in queries:
            query.processAllAvailable()


def all_days(*feeds: DayFeed) -> list[dt.date]:
    """The days on which any of the feeds has records."""
    return sorted({day for feed in feeds for day in feed.days})


def stop(queries: list[StreamingQuery]) -> None:
    """Stop running queries; started again, they go on after their last batch."""
    for query in queries:
        query.stop()
