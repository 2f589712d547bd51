"""Batch jobs: each reads stored topic dumps or shared tables and returns a result.

Every public job takes ``(spark, tables_dir)`` and returns a DataFrame; the
building blocks they compose take and return DataFrames, so the same logic
serves the streaming jobs in :mod:`keyflow.streaming`.
"""
