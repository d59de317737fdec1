"""Batch jobs, with one module per subject area.

Each module defines its DataFrame transformations first, then its jobs. A job takes
`(spark, data_dir)`, reads the input tables from that directory and returns a DataFrame. Jobs that
persist data also take a `warehouse`, which defaults to a new, empty one.
"""
