"""Readers and writers for log files, point files, tables and versioned directories."""
