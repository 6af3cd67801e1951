"""Structured Streaming versions of the incremental jobs.

Every job reads a table's files as a stream, keeps its progress in a
checkpoint folder, and writes each micro-batch to a folder named by the
batch id with overwrite, so a batch replayed after a restart replaces its
own earlier output instead of adding to it.
"""
