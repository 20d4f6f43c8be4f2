"""Ready-made queries: each takes a session and a data folder and returns a DataFrame.

A plan only wires input tables to jobs, operators and models. Plans that write tables take a ``namespace``;
without one they use a new warehouse in the shared folder. ``today`` defaults to the clock's UTC date.

The ``*_sql`` module beside each plan module states the same results in DuckDB SQL, written independently and
without regard to scale, for the tests to compare. There, today is 15 May 2024 for an ingest and else 1 May 2024.
"""
