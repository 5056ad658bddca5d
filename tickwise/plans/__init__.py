"""Queries over a dataset folder; each takes ``(spark, folder)`` and returns a DataFrame."""
