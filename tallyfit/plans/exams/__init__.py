"""Analyses and jobs on cardiac exams."""
