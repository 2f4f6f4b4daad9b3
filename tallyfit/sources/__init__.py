"""Input readers and storage for intermediate and output tables."""
