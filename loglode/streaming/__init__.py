"""Structured Streaming jobs for feeds with at-least-once delivery."""
