"""Aggregations over sends. Duplicate rows are counted and null amounts are treated as zero."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Data type of each measure after aggregation. ``drops`` is the number of sends.
MEASURE_TYPES = {
    "drops": "bigint",
    "revenue": "decimal(28,4)",
    "delivered": "bigint",
    "opens": "bigint",
    "clicks": "bigint",
    "opportunity_cost": "decimal(28,4)",
}
ALL_MEASURES = tuple(MEASURE_TYPES)
AMOUNT_MEASURES = ("revenue", "delivered", "opens", "clicks", "opportunity_cost")
RATE_MEASURES = ("drops", "revenue", "delivered", "clicks")
LOSS_MEASURES = ("drops", "revenue", "delivered", "opportunity_cost")
LOSS_SCHEMA = ", ".join(f"{name} {MEASURE_TYPES[name]}" for name in LOSS_MEASURES)


def add_drop_count(sends: DataFrame) -> DataFrame:
    """Add ``drops`` = 1 if absent, so raw and pre-aggregated sends can be summed the same way."""
    return sends if "drops" in sends.columns else sends.withColumn("drops", F.lit(1))


def cast_measure(value: Column | str, measure: str) -> Column:
    """Cast a total to the measure's data type, replacing null with 0."""
    return F.coalesce(value, F.lit(0)).cast(MEASURE_TYPES[measure])


def sum_measure(measure: str, condition: str | None = None) -> Column:
    """Return an expression that sums the measure, optionally filtered by a SQL ``condition``."""
    value = f"if({condition}, {measure}, NULL)" if condition else measure
    return F.expr(f"CAST(coalesce(sum({value}), 0) AS {MEASURE_TYPES[measure]})")


def sum_measures(
    measures: Sequence[str], condition: str | None = None, name: str = "{}"
) -> list[Column]:
    """Return one ``sum_measure`` expression per measure, aliased using the ``name`` template."""
    return [
        sum_measure(measure, condition).alias(name.format(measure))
        for measure in measures
    ]


def aggregate_measures(
    df: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str],
    *,
    keep_null_keys: bool = False,
) -> DataFrame:
    """Sum the measures by key, from raw or pre-aggregated sends.

    Rows with a null in any key are dropped unless ``keep_null_keys`` is set.
    """
    if not keep_null_keys:
        df = filter_not_null(df, *keys)
    return add_drop_count(df).groupBy(*keys).agg(*sum_measures(measures))


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of ``columns``. Unlike ``dropna``, allows predicate pushdown."""
    return df.filter(
        " AND ".join(f"`{name}` IS NOT NULL" for name in columns) or "true"
    )
