"""Shared-prefix detection for conversations."""
