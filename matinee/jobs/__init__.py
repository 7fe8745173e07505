"""Batch entry points.

Every job takes a session and the location of the source tables and returns a DataFrame. Jobs
that publish tables also take an output location; without one they publish to scratch space.
Each `*_sql` module holds the DuckDB reference queries used to test the matching job module.
"""
