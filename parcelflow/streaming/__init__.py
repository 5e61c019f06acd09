"""Structured Streaming versions of the incremental jobs.

Each job reads a stream of feed rows (any streaming source with the feed's
columns), keeps its state in Spark's state store or in its own sink, and
writes through ``foreachBatch`` so a replayed micro-batch overwrites exactly
what it wrote before. Results are read back as ordinary tables.
"""
