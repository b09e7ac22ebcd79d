"""Column-level building blocks: zones, time buckets, JSON checks and joins."""
