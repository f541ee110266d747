"""Incremental landing with Structured Streaming.

Every job reads arriving files with ``readStream``, keeps its progress in a
checkpoint folder, and writes each micro-batch into its own ``_batch=<id>``
partition with overwrite: a batch that is replayed after a stop replaces its
own output instead of adding to it, so restarts neither lose nor repeat rows.
"""
