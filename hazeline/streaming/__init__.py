"""Structured Streaming jobs that consume the file layers.

Corrections arrive days late and must still be applied, so readings have no watermark. Without one,
Spark's state store would grow unbounded. Jobs on readings keep their state in partitioned tables
instead, and a micro-batch rewrites only the affected dates and site buckets. Every merge resolves
conflicts by a total order, so arrival order, batch boundaries and replays do not change the result.
"""
