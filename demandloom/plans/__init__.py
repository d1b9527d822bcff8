"""Batch jobs, organized by domain.

Each job is a DataFrame transformation followed by an entry point ``(spark, data_dir)`` that runs it
on the tables in a directory. Entry points that write tables also take an ``output`` directory. Jobs
that can be expressed in SQL have a DuckDB ``.sql`` file next to the code as a cross-check.
"""
