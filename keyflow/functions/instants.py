"""ISO-8601 instants as epoch milliseconds, parsed and printed in UTC.

Every conversion here is independent of the session time zone: parsing
reads the explicit ``Z`` offset, and printing builds the text from the epoch
value arithmetically.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Shape of an accepted instant: date, 'T', time, optional 1-9 fraction digits, 'Z'.
INSTANT_SHAPE = r"\A\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?Z\z"

MILLIS_PER_DAY = 86_400_000


def parse_instant_millis(text: Column) -> Column:
    """Epoch milliseconds of an instant ``yyyy-mm-ddThh:mm:ss[.f]Z``, floored to ms.

    Null when the text is null, has another shape or names no real date-time.
    """
    shaped = text.rlike(INSTANT_SHAPE)
    frac = F.regexp_extract(text, r"\.(\d{1,9})Z$", 1)
    millis3 = F.rpad(F.substring(frac, 1, 3), 3, "0")
    normal = F.concat(F.substring(text, 1, 19), F.lit("."), millis3, F.lit("Z"))
    ts = F.try_to_timestamp(normal, F.lit("yyyy-MM-dd'T'HH:mm:ss.SSSX"))
    return F.when(shaped, F.unix_millis(ts))


def ntz_millis(ts_ntz: Column) -> Column:
    """Epoch milliseconds of a TIMESTAMP_NTZ read as a UTC wall clock, floored."""
    days = F.unix_date(ts_ntz.cast("date")).cast("long")
    secs = F.date_part(F.lit("SECOND"), ts_ntz)
    return (
        days * MILLIS_PER_DAY
        + F.hour(ts_ntz).cast("long") * 3_600_000
        + F.minute(ts_ntz).cast("long") * 60_000
        + F.floor(secs * 1000).cast("long")
    )


def format_instant_millis(ms: Column) -> Column:
    """UTC text of epoch milliseconds: ``2020-01-01T10:00:00Z`` or ``...:01.120Z``.

    Seconds are always printed, three millisecond digits only when non-zero.
    """
    day = F.floor(ms / F.lit(MILLIS_PER_DAY)).cast("long")
    rem = ms - day * MILLIS_PER_DAY
    hh = F.floor(rem / 3_600_000)
    mi = F.floor(rem / 60_000) % 60
    ss = F.floor(rem / 1000) % 60
    milli = rem % 1000
    def two(c: Column) -> Column:
        return F.lpad(c.cast("string"), 2, "0")

    return F.concat(
        F.date_from_unix_date(day.cast("int")).cast("string"),
        F.lit("T"),
        two(hh),
        F.lit(":"),
        two(mi),
        F.lit(":"),
        two(ss),
        F.when(milli != 0, F.concat(F.lit("."), F.lpad(milli.cast("string"), 3, "0"))).otherwise(
            F.lit("")
        ),
        F.lit("Z"),
    )


def millis_to_timestamp(ms: Column) -> Column:
    """TIMESTAMP (an absolute instant) from epoch milliseconds."""
    return F.timestamp_millis(ms)
