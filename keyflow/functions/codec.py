"""Record value codecs: 8-byte big-endian longs as used by count topics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def encode_long(n: Column) -> Column:
    """BINARY of exactly 8 bytes: the long in two's-complement big-endian."""
    return F.unhex(F.lpad(F.hex(n.cast("long")), 16, "0"))


def decode_long(value: Column) -> Column:
    """The signed long held in an 8-byte big-endian value; null otherwise."""
    ok = value.isNotNull() & (F.octet_length(value) == 8)
    return F.when(ok, F.conv(F.hex(value), 16, -10).cast("long"))
