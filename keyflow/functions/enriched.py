"""Text of an enriched purchase record."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def enriched_text(purchase: Column, profile: Column, matched: Column) -> Column:
    """``Purchase=<p>,UserInfo=[<u>]`` when matched, else ``Purchase=<p>,UserInfo=null``."""
    return F.when(
        matched, F.concat(F.lit("Purchase="), purchase, F.lit(",UserInfo=["), profile, F.lit("]"))
    ).otherwise(F.concat(F.lit("Purchase="), purchase, F.lit(",UserInfo=null")))


def profile_start(purchase: Column) -> Column:
    """How many characters of the enriched text come before the profile.

    Purchases and profiles may hold any text, so the place cannot be found by searching.
    """
    return F.length(purchase) + len("Purchase=,UserInfo=")


def without_profile(enriched: Column, start: Column) -> Column:
    """The enriched text with ``null`` for the profile that begins after ``start`` characters."""
    return F.concat(F.left(enriched, start), F.lit("null"))
