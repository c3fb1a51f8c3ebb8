"""Structured Streaming jobs: sources land in keyed, deduplicated log tables.

Each micro-batch appends only rows whose key the log does not hold yet, inside
``foreachBatch``, so a replayed batch (after a restart, or the same files read under
a new checkpoint) adds nothing.  Results that depend on order (last write wins,
running sets, rounds) are computed from the log by the batch operators, so late or
out-of-order input still lands in its place.
"""
