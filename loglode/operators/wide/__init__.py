"""Euclidean neighbor search for vectors with too many dimensions for a grid index.

Trees and pivot cells replace the grid. Within them, matrix multiplication computes distances in bounded-size batches.
"""
