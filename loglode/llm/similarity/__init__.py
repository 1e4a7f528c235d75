"""Similarity search for documents (by word n-grams) and vectors (by inner product)."""
