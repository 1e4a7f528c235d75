"""K-means, leader clustering and density-based clustering of points."""
