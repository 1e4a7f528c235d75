"""Operators on log lines: headers, terms, vectors, topics, labels and time series."""
