"""Stored tables and idempotent upsert sinks.

Incremental jobs keep their state as versioned Parquet tables: a run reads
version ``n`` and writes version ``n + 1`` beside it, so a failed run leaves
the previous version intact. Streaming jobs write each micro-batch's rows to
folders named by the batch id, and a commit log names the batches whose folders
are all complete. A failed batch is invisible and overwrites its own folders
when it is retried, so nothing lands twice or by halves.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.session import work_dir


def _file_system(spark: SparkSession, path: str):
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def _numbered_tables(spark: SparkSession, folder: str, prefix: str) -> list[int]:
    """Numbers of the completely written tables ``<folder>/<prefix><number>``."""
    fs, pattern = _file_system(spark, f"{folder}/{prefix}*/_SUCCESS")
    return sorted(int(f.getPath().getParent().getName()[len(prefix):]) for f in fs.globStatus(pattern) or [])


class TableStore:
    """Versioned tables under one root folder.

    A version counts once it is completely written; the current one is the
    highest of these.
    """

    def __init__(self, root: str) -> None:
        self.root = root.rstrip("/")
        self._written: set[tuple[str, int]] = set()

    def path(self, name: str, version: int) -> str:
        return f"{self.root}/{name}/v{version:06d}"

    def write(self, df: DataFrame, name: str, version: int) -> str:
        target = self.path(name, version)
        df.write.mode("overwrite").parquet(target)
        self._written.add((name, version))
        return target

    def read(self, spark: SparkSession, name: str, version: int | None = None) -> DataFrame:
        """The given version of a table, by default the current one."""
        return spark.read.parquet(self.path(name, version or self.current(spark, name)))

    def current(self, spark: SparkSession, name: str) -> int:
        """The current version of a table; 0 when it has none."""
        return max(_numbered_tables(spark, f"{self.root}/{name}", "v"), default=0)

    def replace(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` as the version that replaces the current one; returns it as read back."""
        spark = df.sparkSession
        return spark.read.parquet(self.write(df, name, self.current(spark, name) + 1))

    def drop_older(self, spark: SparkSession, name: str, version: int) -> None:
        """Delete the versions before ``version`` that this object wrote."""
        for old in [w for w in self._written if w[0] == name and w[1] < version]:
            _delete(spark, self.path(*old))
            self._written.remove(old)


_scratch: ContextVar[list[tuple[SparkSession, str]] | None] = ContextVar("scratch", default=None)


def stored(df: DataFrame, job: str, spark: SparkSession | None = None) -> DataFrame:
    """Write ``df`` as a table under the session's checkpoint folder and read it back.

    Cuts the lineage: later reads see exactly the rows written, however
    often they are read, and a lost executor costs a re-read instead of a
    re-computation. ``spark`` is the session that reads the table, by default
    that of ``df``.
    """
    spark = spark or df.sparkSession
    target = f"{work_dir(spark, job)}/data"
    df.write.mode("errorifexists").parquet(target)
    tables = _scratch.get()
    if tables is not None:
        tables.append((spark, target))
    return spark.read.parquet(target)


@contextmanager
def scratch_tables(later: list[tuple[SparkSession, str]] | None = None) -> Iterator[None]:
    """Delete the tables that :func:`stored` writes inside this block when it ends.

    For jobs that write their result before the block ends. Others pass a list
    ``later``, which gets the tables instead, for :func:`drop_tables`.
    """
    token = _scratch.set([] if later is None else later)
    try:
        yield
    finally:
        tables = _scratch.get()
        _scratch.reset(token)
        if later is None:
            drop_tables(tables)


def drop_tables(tables: list[tuple[SparkSession, str]]) -> None:
    """Delete scratch tables that were kept for later, and empty their list."""
    while tables:
        _delete(*tables.pop())


def _delete(spark: SparkSession, path: str) -> None:
    fs, hpath = _file_system(spark, path)
    fs.delete(hpath, True)


BATCH, BUCKET = "batch_id", "bucket"


class CommitLog:
    """Which batches of a stream job are finished, with everything they write.

    The marker of a batch comes last, after all its tables. Readers that go no
    further than :meth:`last` see either all or nothing of a batch.
    """

    def __init__(self, out_dir: str) -> None:
        self.folder = f"{out_dir.rstrip('/')}/commits"
        self._marked: list[str] = []

    def last(self, spark: SparkSession) -> int:
        """The last finished batch; -1 when there is none."""
        fs, pattern = _file_system(spark, f"{self.folder}/{BATCH}=*")
        return max((int(f.getPath().getName().split("=")[1]) for f in fs.globStatus(pattern) or []), default=-1)

    def once(self, write: Callable[[DataFrame, int], None]) -> Callable[[DataFrame, int], None]:
        """``write`` as a batch function that skips finished batches and marks the others when it is through."""

        def run(batch: DataFrame, batch_id: int) -> None:
            spark = batch.sparkSession
            if batch_id > self.last(spark):
                write(batch, batch_id)
                self._mark(spark, batch_id)

        return run

    def _mark(self, spark: SparkSession, batch_id: int) -> None:
        marker = f"{self.folder}/{BATCH}={batch_id}"
        fs, path = _file_system(spark, marker)
        fs.create(path, True).close()
        for old in self._marked:
            _delete(spark, old)
        self._marked = [marker]


def pinned(spark: SparkSession, folder: str, batch_id: int, value: Callable[[], int]) -> int:
    """``value()`` as it was when the batch first ran; a retried batch gets the same number."""
    fs, pattern = _file_system(spark, f"{folder}/{BATCH}={batch_id},*")
    found = [f.getPath().getName() for f in fs.globStatus(pattern) or []]
    if found:
        return int(found[0].split(",")[1])
    number = value()
    fs.create(_file_system(spark, f"{folder}/{BATCH}={batch_id},{number}")[1], True).close()
    return number


class AppendTable:
    """Rows that the batches of a stream job add, each batch in its own folder."""

    def __init__(self, path: str, schema: str) -> None:
        self.path = path.rstrip("/")
        self.schema = schema

    def write(self, rows: DataFrame, batch_id: int) -> None:
        rows.write.mode("overwrite").parquet(f"{self.path}/{BATCH}={batch_id}")

    def batch(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """The rows of one batch."""
        return spark.read.schema(self.schema).parquet(f"{self.path}/{BATCH}={batch_id}")

    def read(self, spark: SparkSession, through: int) -> DataFrame:
        """The rows of all batches up to ``through``."""
        if through < 0:
            return spark.createDataFrame([], self.schema)
        rows = spark.read.schema(f"{self.schema}, {BATCH} long").parquet(self.path)
        return rows.filter(F.col(BATCH) <= through).drop(BATCH)


class UpsertTable:
    """A table kept current by the changed rows of numbered batches.

    A key's current row is the greatest by the ``order`` columns, by default that
    of the latest batch. Rows are split into ``buckets`` by a hash of ``bucket_by``, by
    default the key, so that a batch reads only the buckets of its own keys; the
    number is fixed when the table is first written. Every ``compact_every``
    batches, the finished ones are merged, and a read scans the merged table and
    the batches after it. Folders merged before the last merge are deleted if this
    object wrote them; those of earlier runs stay, unread and unlisted.
    """

    def __init__(
        self,
        path: str,
        schema: str,
        key: list[str],
        order: list[str] | None = None,
        bucket_by: list[str] | None = None,
        buckets: int = 8,
        compact_every: int = 50,
    ) -> None:
        self.path = path.rstrip("/")
        self.schema = schema
        self.key = key
        self.order = order or [BATCH]
        self.bucket_by = bucket_by or key
        self.buckets = buckets
        self.compact_every = compact_every
        self._root: str | None = None
        self._written: list[int] = []

    def write(self, rows: DataFrame, batch_id: int) -> None:
        """Write the changed rows of a batch; all earlier batches must be finished."""
        spark = rows.sparkSession
        if batch_id and batch_id % self.compact_every == 0:
            self.compact(spark, batch_id - 1)
        self._save(rows, self._changes(spark, batch_id))
        self._written.append(batch_id)

    def read(self, spark: SparkSession, through: int, touching: DataFrame | None = None) -> DataFrame:
        """Each key's row as it was after batch ``through``.

        With ``touching``, rows that hold the ``bucket_by`` columns, only their buckets
        are read; the result then has their keys, if stored, and some others.
        """
        merged = self._merged_through(spark, through)
        later = [self._changes(spark, n) for n in range(merged + 1, through + 1)]
        schema = f"{self.schema}, {BUCKET} int"
        rows = spark.createDataFrame([], f"{schema}, {BATCH} long")
        if later:
            changes = spark.read.schema(f"{schema}, {BATCH} long").option("basePath", f"{self._at(spark)}/changes")
            rows = changes.parquet(*later)
        if merged >= 0:
            base = spark.read.schema(schema).parquet(self._merged(spark, merged)).withColumn(BATCH, F.lit(merged).cast("long"))
            rows = rows.unionByName(base) if later else base
        if touching is not None:
            # At most as many numbers as there are buckets.
            numbers = [r[0] for r in touching.select(self._bucket(spark)).distinct().collect()]
            rows = rows.filter(F.col(BUCKET).isin(numbers))
        names = [c for c in rows.columns if c not in (BATCH, BUCKET)]
        if not later:
            return rows.select(*names)
        others = [c for c in names if c not in (*self.key, *self.order)]
        last = F.max(F.struct(*self.order, *others)).alias("_last")
        latest = rows.groupBy(*self.key).agg(last)
        return latest.select(*[c if c in self.key else F.col(f"_last.{c}").alias(c) for c in names])

    def compact(self, spark: SparkSession, through: int) -> None:
        """Merge the batches up to ``through`` into one table."""
        earlier = self._merged_through(spark, through)
        self._save(self.read(spark, through), self._merged(spark, through))
        for batch_id in [n for n in self._written if n <= earlier]:
            _delete(spark, self._changes(spark, batch_id))
            self._written.remove(batch_id)

    def _save(self, rows: DataFrame, path: str) -> None:
        bucketed = rows.withColumn(BUCKET, self._bucket(rows.sparkSession)).repartition(BUCKET)
        bucketed.write.mode("overwrite").partitionBy(BUCKET).parquet(path)

    def _bucket(self, spark: SparkSession) -> Column:
        return F.pmod(F.xxhash64(*self.bucket_by), F.lit(int(self._at(spark).rsplit("=", 1)[1]))).cast("int")

    def _at(self, spark: SparkSession) -> str:
        """The table's folder, which names the number of buckets."""
        if self._root is None:
            fs, pattern = _file_system(spark, f"{self.path}/buckets=*")
            found = [f.getPath().getName() for f in fs.globStatus(pattern) or []]
            self._root = f"{self.path}/{found[0] if found else f'buckets={self.buckets}'}"
        return self._root

    def _merged_through(self, spark: SparkSession, through: int) -> int:
        merged = _numbered_tables(spark, f"{self._at(spark)}/merged", "through=")
        return max((n for n in merged if n <= through), default=-1)

    def _changes(self, spark: SparkSession, batch_id: int) -> str:
        return f"{self._at(spark)}/changes/{BATCH}={batch_id}"

    def _merged(self, spark: SparkSession, through: int) -> str:
        return f"{self._at(spark)}/merged/through={through}"
