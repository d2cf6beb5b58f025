"""Predefined queries: each takes a session and a `Dataset` directory and returns a DataFrame.

The input directory is never modified. Jobs that write run in a new scratch directory on shared
storage, with a copy of the store if needed, so every query is safe to run against real data.

Each query with an exactly specified result has a `.sql` file of the same name alongside it. That
file is a simple DuckDB reference implementation, and the tests compare the two results.
"""
