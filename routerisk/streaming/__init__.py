"""Incremental jobs built on Structured Streaming.

Rows may arrive days late and must still be processed, so no job uses a watermark. State bounded by the size
of the payment network is kept in Spark's state store. State that grows over time is kept in the output table,
where each micro-batch accesses only the partitions it has rows for.
"""
