"""Replicate rows by a per-row count."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REPEAT_BLOCK_SIZE = 1000


def repeat_rows(df: DataFrame, num_copies: Column, index_col: str) -> DataFrame:
    """Return ``num_copies`` copies of each row, with a 1-based index in ``index_col``.

    ``num_copies`` must be at least 1. Rows are first exploded into blocks and repartitioned, so
    repeating a row millions of times does not build a huge array or overload a single task.
    """
    block_start = F.col("_first")
    return (
        df.withColumn(
            "_first",
            F.explode(F.sequence(F.lit(1), num_copies, F.lit(REPEAT_BLOCK_SIZE))),
        )
        .repartition(df.sparkSession.sparkContext.defaultParallelism)
        .withColumn(
            index_col,
            F.explode(
                F.sequence(
                    block_start,
                    F.least(block_start + REPEAT_BLOCK_SIZE - 1, num_copies),
                )
            ),
        )
        .drop("_first")
    )
