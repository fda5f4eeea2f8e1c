"""Named jobs: each binds operators to input tables and returns one DataFrame.

Every job takes ``(spark, base)`` where ``base`` is the folder holding the
input tables as ``<name>.parquet``.
"""
