"""Batch jobs, grouped by subject area.

Each job takes a Spark session and a warehouse location and returns a DataFrame. Jobs that
modify tables also take a ``target``; see :func:`tillhouse.sources.warehouse.open_target`.
"""
