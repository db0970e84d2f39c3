"""Structured Streaming jobs over arriving corpus lines and partial counts.

Every job keeps its progress and state in a checkpoint folder and publishes
its result after each micro-batch into a table folder. A table is a log of
per-batch folders (``batch=<id>``); a row of a later batch replaces the row
with the same key from an earlier one. A micro-batch replayed after a restart
rewrites exactly its own folder, so a stopped and restarted job neither loses
nor double-counts anything.
"""
