"""Batch jobs, organized by domain.

Each job is a function that takes ``(spark, source)``, loads its tables and returns its result. A
companion function exposes the same logic as a DataFrame transformation, for use with other data
sources. Jobs that write data take an ``output`` directory and default to a location under
``spark.checkpoint.dir``.
"""
