"""Whole jobs of (spark, root) over the tables under root."""
