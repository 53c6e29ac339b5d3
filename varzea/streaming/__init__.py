"""Structured Streaming loads.

Feeds are read with ``readStream`` from their folder (any file order, any
split into micro-batches) and every micro-batch is merged into versioned
tables with ``foreachBatch``.  Each merge is idempotent - it keeps the newest
row per key by load time, then greatest row - so a micro-batch replayed after a
restart from the checkpoint changes nothing, and repeated rows change
nothing.
"""

__all__ = []
