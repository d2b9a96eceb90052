"""Structured Streaming jobs that incrementally update tables as event files arrive.

Sources deliver duplicates and rows that are weeks late. Late data must not be dropped, so there is
no watermark. Jobs keyed by contact or deal keep their state in Spark's state store, which is saved
with the checkpoint. Each table records the number of the last micro-batch applied to it.
"""
