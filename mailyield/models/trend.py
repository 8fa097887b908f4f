"""Linear trend forecast of each affiliate's monthly revenue."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailyield.plans.affiliates.revenue import compute_monthly_revenue
from mailyield.settings import TREND_RULES
from mailyield.sources.readers import Source, load_tables
from mailyield.sources.schemas import AFFILIATE_OVERRIDES, SENDS

MIN_MONTHS = 3


def forecast_next_month(monthly_revenue: DataFrame) -> DataFrame:
    """Fit a least-squares trend per affiliate and extrapolate one month past its latest month.

    All regressions are fitted in a single aggregation.
    """
    month_index = F.year("month_start") * 12 + F.month("month_start")
    revenue = F.col("revenue").cast("double")
    slope = F.regr_slope(revenue, month_index)
    return (
        monthly_revenue.groupBy("affiliate_id")
        .agg(
            F.count("*").cast("int").alias("month_count"),
            slope.alias("slope"),
            F.add_months(F.max("month_start"), 1).alias("forecast_month"),
            (
                F.avg(revenue) + slope * (F.max(month_index) + 1 - F.avg(month_index))
            ).alias("forecast_revenue"),
        )
        .filter(F.col("month_count") >= MIN_MONTHS)
    )


def affiliate_revenue_forecast(
    spark: SparkSession, source: Source, *, since: date = TREND_RULES.since
) -> DataFrame:
    """Fit each affiliate's monthly revenue trend and forecast its next month.

    Months without sends are not zero-filled, and a downward trend may produce a negative forecast.
    """
    sends, overrides = load_tables(spark, source, SENDS, AFFILIATE_OVERRIDES)
    return forecast_next_month(compute_monthly_revenue(sends, overrides, since))
