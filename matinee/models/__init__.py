"""Spark ML jobs that train models on the rental history and the catalogue."""
