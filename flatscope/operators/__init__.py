"""Operators: percentiles, trimming, lookups, ranking and feed merging."""
