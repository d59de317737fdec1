"""Column functions built from native Spark expressions, with no Python UDFs.

Arguments are column names, or SQL expressions where a name is not enough.
"""
