"""Streaming variants of the trip, throughput, run and grid jobs (planned)."""
