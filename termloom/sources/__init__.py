"""Readers and writers for tables, text file directories and versioned outputs."""
