"""Structured Streaming jobs: scoring, deduplication, running counts and
watermarked windows over the request log, and CSV uploads landing in a folder.

Every job writes through a checkpoint, so a stopped job restarts where it left
off. Sinks written from ``foreachBatch`` write each micro-batch to its own
``batch_id=N`` folder with overwrite, so a batch replayed after a failure
replaces its own output instead of duplicating it.
"""
