"""Structured Streaming jobs: live counters, positions, settings table, profiles, windows.

Every job reads a landed topic as a stream of files and keeps its progress in
a checkpoint folder, so it can be stopped and restarted without losing or
double-counting anything.  Outputs written from ``foreachBatch`` are committed
per batch id, so a batch replayed after a failure is applied once.
"""
