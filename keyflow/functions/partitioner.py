"""The partition of a keyed topic to which producers send a key."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# MurmurHash2 with 32 bits: the multiplier and the seed that producers use.
MULTIPLIER, SEED = 0x5BD1E995, 0x9747B28C
UNSIGNED = 0xFFFFFFFF


def _times(value: Column) -> Column:
    """Product modulo 2^32; it fits a signed long, as the multiplier has 31 bits."""
    return (value * MULTIPLIER).bitwiseAND(F.lit(UNSIGNED))


def _mixed(value: Column, bits: int) -> Column:
    return value.bitwiseXOR(F.shiftrightunsigned(value, bits))


def _little_endian(digits: Column) -> Column:
    """The number whose bytes, lowest first, are given by up to eight hexadecimal digits."""
    return F.conv(F.concat(*[F.substring(digits, at, 2) for at in (7, 5, 3, 1)]), 16, 10).cast("long")


def key_hash(key: Column) -> Column:
    """Unsigned 32-bit MurmurHash2 of the key's UTF-8 bytes, as a long."""
    digits, size = F.hex(key), F.octet_length(key)
    rest = F.right(digits, size % 4 * 2)

    def add(total: Column, digits: Column) -> Column:
        return _times(total).bitwiseXOR(_times(_mixed(_times(_little_endian(digits)), 24)))

    def finish(total: Column) -> Column:
        with_rest = F.when(size % 4 == 0, total).otherwise(_times(total.bitwiseXOR(_little_endian(rest))))
        return _mixed(_times(_mixed(with_rest, 13)), 15)

    start = F.lit(SEED).bitwiseXOR(size.cast("long"))
    return F.aggregate(F.regexp_extract_all(digits, F.lit("(.{8})"), F.lit(1)), start, add, finish)


def key_partition(key: Column, partitions: int) -> Column:
    """The partition, from 0, of a topic with so many partitions; null for a null key."""
    return (key_hash(key).bitwiseAND(F.lit(0x7FFFFFFF)) % partitions).cast("int")
