"""Whole jobs: each takes (spark, table folder) and returns a DataFrame."""
