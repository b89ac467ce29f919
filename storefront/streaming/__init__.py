"""Structured Streaming versions of the command jobs.

Each stream deduplicates redelivered messages by ``seq`` in Spark's state
store and hands every micro-batch to ``foreachBatch``, which publishes the
batch as a version numbered by the batch id (see
``storefront.sources.versions``). A batch re-run after a restart finds its
version committed and does nothing, so effects happen exactly once; the
stream's own checkpoint records the offsets read.
"""
