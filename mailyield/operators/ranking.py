"""Ranking within groups that may be too large for one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mailyield.functions.rates import signed_log
from mailyield.functions.series import preceding_window
from mailyield.operators.joins import join_lookup

# Values are bucketed into log-scale bands, with this many bands per factor of e above _MIN_SCALE.
_BANDS_PER_FACTOR = 256
_MIN_SCALE = 1e-6


def top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    output_col: str,
) -> DataFrame:
    """Return the top ``n`` rows of each group, with a 1-based row number in ``output_col``.

    Spark applies the limit in each task before the shuffle, so even large groups shuffle few rows.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn(output_col, row_number).filter(F.col(output_col) <= n)


def rank_in_group(
    df: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Add ``group_size`` and ``rank``: 1 plus the count of group rows with a higher finite value.

    To avoid sorting a whole group in one task, ties are pre-aggregated, distinct values are ranked
    within narrow bands, and only the band counts are accumulated across the group.
    """
    band = F.floor(signed_log(F.col(value_col) / _MIN_SCALE) * _BANDS_PER_FACTOR)
    value_counts = (
        df.groupBy(*group_cols, value_col)
        .agg(F.count("*").alias("ties"))
        .withColumn("band", band)
    )

    group_window = Window.partitionBy(*group_cols)
    band_offsets = (
        value_counts.groupBy(*group_cols, "band")
        .agg(F.sum("ties").alias("size"))
        .select(
            *group_cols,
            "band",
            F.sum("size")
            .over(preceding_window(group_window.orderBy(F.desc("band"))))
            .alias("above_band"),
            F.sum("size").over(group_window).alias("group_size"),
        )
    )
    band_window = Window.partitionBy(*group_cols, "band").orderBy(F.desc(value_col))
    value_offsets = value_counts.withColumn(
        "above_in_band", F.sum("ties").over(preceding_window(band_window))
    )
    ranks = join_lookup(
        value_offsets, band_offsets, [*group_cols, "band"], "inner", nulls_match=True
    ).select(
        *group_cols,
        value_col,
        (F.zeroifnull("above_band") + F.zeroifnull("above_in_band") + 1).alias("rank"),
        "group_size",
    )
    return join_lookup(df, ranks, [*group_cols, value_col], "inner", nulls_match=True)
