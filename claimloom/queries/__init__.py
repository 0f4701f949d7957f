"""Predefined queries: each takes a session and an input directory, and returns a DataFrame.

They run the library on ``<data_dir>/<table>.parquet`` with the dates in :mod:`.snapshot`. Queries
that write output use a new path in the shared directory and return the data read back from it.

Each ``*_sql`` module holds DuckDB SQL reference implementations of its sibling module's queries,
and the tests compare their results.
"""
