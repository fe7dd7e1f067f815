"""Structured Streaming jobs that keep funnel, screening and developer tables current.

Landed tables are read as file streams. Stateful steps keep exact state in the
state store (RocksDB by default, see :mod:`hiresight.session`); results are
merged into published tables inside ``foreachBatch`` so a replayed micro-batch
after a restart rewrites the same content instead of counting twice.
"""
