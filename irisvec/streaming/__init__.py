"""Structured Streaming jobs: requests answered, changes applied and images ingested as they arrive.

Each job writes inside ``foreachBatch`` to folders named by the batch id
(overwrite), so a micro-batch replayed after a failure rewrites its own
output instead of adding to it, and keeps Spark's checkpoint so a
restart resumes where the last committed batch ended.
"""
