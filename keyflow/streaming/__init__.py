"""Continuous jobs on Structured Streaming.

Each job reads its topic as a stream from the earliest record, keeps its
state in a durable checkpoint (so a stopped job resumes where it left off),
and writes to an idempotent sink: upserts go to one folder per micro-batch
id, which a retried batch overwrites, and append outputs use Spark's
exactly-once file sink. The ``*_stream`` functions run a job until all
available input is processed and return its output table.
"""
