"""Metrics for undirected graphs, represented as a deduplicated edge list with columns ``low_id, high_id``."""
