"""Structured Streaming versions of the incremental jobs.

Every job reads its table as a file stream, keeps its running state in Spark's
state store (streaming aggregation or de-duplication) and writes each
micro-batch's output to a folder of its own, ``batch_id=<n>``, replacing that
folder if the batch is replayed.  With the query checkpoint this gives
exactly-once output across restarts; readers resolve the latest row per key.
"""
