"""Structured Streaming jobs over landed feeds.

Every job reads with a declared schema, keeps its offsets and state in a
checkpoint folder, and writes each micro-batch to its own folder with
overwrite semantics, so a batch replayed after a failure replaces its own
output instead of doubling it.
"""
