"""Operators on points: radius joins, nearest neighbors, extents and tiles."""
