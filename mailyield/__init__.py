"""E-mail marketing performance analytics on Apache Spark.

Jobs take ``(spark, source)`` and return a DataFrame. They live in ``plans`` (batch), ``streaming``
and ``models``, and are built from ``operators`` (DataFrame to DataFrame), ``functions`` (Column to
Column) and ``sources`` (reading and writing).
"""

__version__ = "0.1.0"
