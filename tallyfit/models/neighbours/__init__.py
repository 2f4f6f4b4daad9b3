"""Exact nearest-neighbour search and classification without comparing all pairs."""
