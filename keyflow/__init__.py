"""keyflow: keyed event and changelog analytics on Spark DataFrames.

The same operators run over stored topic dumps (batch) and over live topics
(Structured Streaming): continuous word counts, latest-value tables with
deletes, tallies that retract a key's old value when it changes, exactly-once
running balances over JSON transactions, and enrichment of events from a
changing lookup table.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
