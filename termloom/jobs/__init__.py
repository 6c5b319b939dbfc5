"""Built-in jobs that run on a directory of input tables, as described in the README.

Each job takes a session and that directory, and returns its result. Jobs that write data also take
an ``output`` directory, defaulting to a temporary one that lasts for the application's lifetime.
Each module has a companion ``*_sql`` module with equivalent DuckDB reference queries for the tests.
"""
