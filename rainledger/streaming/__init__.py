"""Structured Streaming jobs that incrementally update lake tables from a file source.

Rows can arrive weeks late, and bad dates can be decades in the future, so an event-time watermark
would drop valid rows. Without one, Spark's state store would grow without bound. The target table
therefore serves as the state: each micro-batch is aggregated, then merged into the affected partitions.
"""
