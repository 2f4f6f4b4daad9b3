"""Analyses and jobs on movie ratings."""
