"""Structured Streaming jobs: change streams merged into stored tables.

Every job reads its input with ``readStream`` and applies each micro-batch with
``foreachBatch``.  Progress is kept in a checkpoint folder, and every batch write is keyed
by what it replaces (buckets, paths, batch ids), so a batch re-run after a stop or a lost
executor writes the same result again: nothing is lost or applied twice.
"""
