"""Tokenize and pack documents into binary shards of fixed-length token sequences."""
