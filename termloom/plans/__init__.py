"""Scalable query plan patterns: materialized intermediates, skewed joins and ranking in large groups."""
