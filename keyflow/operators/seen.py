"""Which records a stream job has applied, at about a bit per record.

An at-least-once source may deliver a record again, in the same batch or any
later one. Records are told apart by their position in the log, so a bitmap per
log and block of offsets remembers them all, without a row of state for each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.operators.store import UpsertTable, stored

#: Offsets per bitmap; Spark's bitmaps have this many bits.
BLOCK = 32_768


class SeenRecords:
    """Bitmaps of the offsets seen, per log and block.

    ``logs`` names the columns that tell logs apart, with their types, and
    ``offset`` the position within one.
    """

    def __init__(
        self, path: str, logs: dict[str, str] | None = None, offset: str = "record_offset", buckets: int = 8
    ) -> None:
        logs = logs or {"topic_partition": "int"}
        self.logs, self.offset = list(logs), offset
        columns = ", ".join(f"{name} {kind}" for name, kind in logs.items())
        self.bitmaps = UpsertTable(path, f"{columns}, block long, bitmap binary", [*logs, "block"], buckets=buckets)

    def fresh(self, spark: SparkSession, batch: DataFrame, batch_id: int) -> DataFrame:
        """The batch's records that no earlier batch had, each once; remembers them.

        Reads the batch once and keeps it in a stored table, so call it in a
        :func:`~keyflow.operators.store.scratch_tables` block.
        """
        block = F.floor(F.col(self.offset) / F.lit(BLOCK)).cast("long").alias("block")
        bit = F.pmod(F.col(self.offset), F.lit(BLOCK))
        records = stored(batch, "seen_records", spark)
        held = stored(
            records.groupBy(*self.logs, block).agg(F.bitmap_construct_agg(bit).alias("bitmap")), "seen_records", spark
        )
        key = [*self.logs, "block"]
        known = self.bitmaps.read(spark, batch_id - 1, touching=held).join(held.select(*key), key, "left_semi")
        together = held.unionByName(known).groupBy(*key).agg(F.bitmap_or_agg("bitmap").alias("bitmap"))
        self.bitmaps.write(together, batch_id)
        byte = F.conv(F.hex(F.substring("_seen", (F.floor(bit / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
        seen = F.coalesce(F.getbit(byte.cast("long"), F.pmod(bit, F.lit(8)).cast("int")), F.lit(0)) == 1
        earlier = known.select(*[F.col(k).alias(f"_{k}") for k in key], F.col("bitmap").alias("_seen"))
        same = (F.col("_block") == block) & F.lit(True)
        for name in self.logs:
            same &= F.col(f"_{name}") == F.col(name)
        new = records.join(earlier, same, "left").filter(~seen).select(*records.columns)
        return new.dropDuplicates([*self.logs, self.offset])
