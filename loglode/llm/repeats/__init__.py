"""Exact substring deduplication: byte-level with suffix arrays and word-level with suffix trees."""
