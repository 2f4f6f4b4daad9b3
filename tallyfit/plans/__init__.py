"""Analyses and jobs built from the operators and models."""
