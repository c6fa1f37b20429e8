"""Structured Streaming jobs.

Each ``start_*`` function takes a streaming DataFrame, from ``feeds.read_feed`` or any other source,
and returns the running query. Results do not depend on micro-batch boundaries or arrival order,
and a job restarted with the same directories resumes from its checkpoint.

No job uses a watermark, because late rows must never be dropped. Jobs that deduplicate
therefore keep one state entry per id; run them with the RocksDB state store, as
``shelfmatch.session`` does.
"""
