"""Shared utilities for corpus operators: document keys, size-bounded batching, tokenization and task-side file I/O."""
