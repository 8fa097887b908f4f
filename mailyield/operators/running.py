"""Global running totals that avoid moving all rows to a single partition."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mailyield.functions.series import cumulative_window
from mailyield.sources.literals import create_literal_df
from mailyield.sources.scratch import materialize


def add_exclusive_running_total(
    df: DataFrame, order_by: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Add ``output_col`` with the sum of ``value_col`` over all preceding rows.

    ``order_by`` must be unique. Each range partition is summed independently, and only the
    partition totals are collected to the driver. The partitions are materialized first because
    Spark resamples the range boundaries for every job.
    """
    partitioned = df.repartitionByRange(*order_by).withColumn(
        "_range", F.spark_partition_id()
    )
    partitioned = materialize(partitioned)
    partition_totals = dict(
        sorted(partitioned.groupBy("_range").agg(F.sum(value_col)).collect())
    )
    offsets = zip(
        partition_totals, accumulate(partition_totals.values(), initial=0), strict=False
    )
    offsets = create_literal_df(df.sparkSession, offsets, "_range int, _base long")
    partition_window = cumulative_window(
        Window.partitionBy("_range").orderBy(*order_by)
    )
    running_total = (
        F.col("_base") + F.sum(value_col).over(partition_window) - F.col(value_col)
    )
    return partitioned.join(F.broadcast(offsets), "_range").select(
        *df.columns, running_total.alias(output_col)
    )
