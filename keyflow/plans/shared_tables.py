"""The keyed jobs run over the shared warehouse tables.

``events`` drives three of them: click, view and purchase are colour choices
red, green and blue; signup and error events are a profile changelog
(signup sets the profile to ``props``, error deletes it); every event is a
transaction worth ``value`` in cents. Rows count as they are, repeated
``event_id`` included, in the order event_id, then ts, then event_type.
``orders`` and ``customer`` drive a late-data balance and a lookup join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.functions.instants import format_instant_millis, ntz_millis
from keyflow.operators.changelog import latest_per_key
from keyflow.operators.joins import lookup_join, point_in_time
from keyflow.operators.tally import tally_current
from keyflow.plans.words import count_words
from keyflow.sources.shared import read_table

EVENT_ORDER = ["event_id", "ts", "event_type"]

# Event types standing for the three allowed colours.
EVENT_COLOURS = {"click": "red", "view": "green", "purchase": "blue"}


def events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "events").filter(F.col("user_id").isNotNull())


def event_colour_tally(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users per colour by each user's latest click, view or purchase."""
    colour = F.create_map(*[F.lit(x) for kv in EVENT_COLOURS.items() for x in kv])[F.col("event_type")]
    choices = events(spark, tables_dir).select(*EVENT_ORDER, "user_id", colour.alias("colour"))
    valid = choices.filter(F.col("colour").isNotNull())
    return tally_current(valid, "user_id", "colour", EVENT_ORDER, groups=list(EVENT_COLOURS.values()))


def cents(x: Column) -> Column:
    """x * 100 rounded half away from zero, as a long; null gives 0."""
    return F.coalesce(F.round(x * F.lit(100.0), 0).cast("long"), F.lit(0).cast("long"))


def event_account_balances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user: events, value in cents summed, latest time."""
    ev = events(spark, tables_dir).filter(F.col("ts").isNotNull())
    agg = ev.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("count"),
        F.sum(cents(F.col("value"))).cast("long").alias("balance"),
        F.max(ntz_millis(F.col("ts"))).alias("t"),
    )
    latest = format_instant_millis(F.greatest(F.col("t"), F.lit(0).cast("long")))
    return agg.select("user_id", "count", "balance", latest.alias("time"))


def order_account_balances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per customer: orders, total in cents, latest order date and date of the last order."""
    o = read_table(spark, tables_dir, "orders").filter(
        F.col("o_custkey").isNotNull() & F.col("o_orderdate").isNotNull()
    )
    ms = ntz_millis(F.col("o_orderdate"))
    agg = o.groupBy("o_custkey").agg(
        F.count(F.lit(1)).alias("count"),
        F.sum(cents(F.col("o_totalprice"))).cast("long").alias("balance"),
        F.max(ms).alias("t"),
        F.max(F.struct(F.col("o_orderkey"), ms.alias("d"))).alias("last"),
    )
    def floor(c: Column) -> Column:
        return F.greatest(c, F.lit(0).cast("long"))

    return agg.select(
        "o_custkey",
        "count",
        "balance",
        format_instant_millis(floor(F.col("t"))).alias("time"),
        format_instant_millis(floor(F.col("last.d"))).alias("last_time"),
    )


def profile_changes_of(ev: DataFrame) -> DataFrame:
    """Signup and error events as a changelog: (user_id, order, profile or null)."""
    changes = ev.filter(F.col("event_type").isin("signup", "error"))
    return changes.select(
        "user_id",
        *EVENT_ORDER,
        F.when(F.col("event_type") == "signup", F.col("props")).alias("profile"),
    )


def final_event_profiles(ev: DataFrame) -> DataFrame:
    latest = latest_per_key(profile_changes_of(ev), "user_id", ["profile"], EVENT_ORDER)
    return latest.filter(F.col("profile").isNotNull())


def event_profile_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live users: those whose last change is a signup with props."""
    return final_event_profiles(events(spark, tables_dir)).select("user_id", "profile", "event_id")


def _purchase_events(ev: DataFrame) -> DataFrame:
    return ev.filter(F.col("event_type") == "purchase").select("user_id", *EVENT_ORDER)


def event_profile_enrich(spark: SparkSession, tables_dir: str, how: str) -> DataFrame:
    ev = events(spark, tables_dir)
    table = final_event_profiles(ev).select("user_id", "profile")
    return lookup_join(_purchase_events(ev), table, "user_id", how).select("event_id", "user_id", "profile")


def event_profile_enrich_left(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every purchase event with its user's final profile, or null."""
    return event_profile_enrich(spark, tables_dir, "left")


def event_profile_enrich_inner(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchase events whose user has a live final profile."""
    return event_profile_enrich(spark, tables_dir, "inner")


def event_profile_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    ev = events(spark, tables_dir)
    j = point_in_time(_purchase_events(ev), profile_changes_of(ev), "user_id", EVENT_ORDER, "profile")
    return j.select("event_id", "user_id", F.when(F.col("_found"), F.col("profile")).alias("profile"))


def event_profile_enrich_asof_left(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every purchase event with its user's profile as of that event."""
    return event_profile_as_of(spark, tables_dir)


def event_profile_enrich_asof_inner(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchase events whose user had a live profile at that moment."""
    return event_profile_as_of(spark, tables_dir).filter(F.col("profile").isNotNull())


def customer_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers outside the MACHINERY segment (a null segment is kept)."""
    c = read_table(spark, tables_dir, "customer")
    keep = F.col("c_mktsegment").isNull() | (F.col("c_mktsegment") != "MACHINERY")
    return c.filter(keep).select(F.col("c_custkey").alias("o_custkey"), "c_name", "c_mktsegment")


def order_customer_enrich(spark: SparkSession, tables_dir: str, how: str) -> DataFrame:
    o = read_table(spark, tables_dir, "orders").filter(F.col("o_custkey").isNotNull())
    j = lookup_join(o.select("o_orderkey", "o_custkey"), customer_lookup(spark, tables_dir), "o_custkey", how)
    return j.select("o_orderkey", "o_custkey", "c_name", "c_mktsegment")


def order_customer_enrich_left(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every order with its customer's name and segment when in the lookup table."""
    return order_customer_enrich(spark, tables_dir, "left")


def order_customer_enrich_inner(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders whose customer is in the lookup table, with name and segment."""
    return order_customer_enrich(spark, tables_dir, "inner")


def document_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The word count over the shared documents table, one record per text."""
    docs = read_table(spark, tables_dir, "documents").select(F.col("text").alias("line"))
    return count_words(docs)
