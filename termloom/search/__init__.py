"""Keyword search: single queries, batch queries and related reports."""
