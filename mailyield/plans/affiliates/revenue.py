"""Drivers of affiliate health: offer-level revenue changes and cohort retention."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mailyield.functions.dates import month_of, year_month
from mailyield.operators.joins import join_lookup, union_all
from mailyield.operators.lookups import get_affiliate_sends
from mailyield.operators.totals import (
    cast_measure,
    filter_not_null,
    sum_measure,
    aggregate_measures,
)
from mailyield.settings import TREND_RULES
from mailyield.sources.readers import Source, load_tables
from mailyield.sources.schemas import AFFILIATE_OVERRIDES, SENDS
from mailyield.sources.scratch import materialize

# Affiliates with more offer-month rows than this are salted to spread them over several tasks.
_PART_ROWS = 20_000


def compute_monthly_revenue(
    sends: DataFrame, overrides: DataFrame, since: date, *extra_keys: str
) -> DataFrame:
    """Sum revenue by affiliate, ``month_start`` and any extra keys, keeping null keys."""
    affiliate_sends = get_affiliate_sends(sends, overrides, since).withColumn(
        "month_start", month_of("send_ts")
    )
    return aggregate_measures(
        affiliate_sends,
        ["affiliate_id", "month_start", *extra_keys],
        ["revenue"],
        keep_null_keys=True,
    )


def _salt_large_affiliates(offer_revenue: DataFrame) -> DataFrame:
    """Add the salt column ``part``: a hash bucket of the offer id for large affiliates, else 0.

    Each bucket is padded with a zero-revenue row per active month, so it has all of its affiliate's months.
    """
    materialized = materialize(offer_revenue)
    row_counts = aggregate_measures(
        materialized, ["affiliate_id"], ["drops"], keep_null_keys=True
    )
    num_buckets = F.ceil(F.col("drops") / _PART_ROWS).alias("parts")
    large_affiliates = materialize(
        row_counts.select("affiliate_id", num_buckets).filter("parts > 1")
    )
    with_bucket_counts = join_lookup(
        materialized, large_affiliates, ["affiliate_id"], nulls_match=True
    )

    salted = with_bucket_counts.withColumn(
        "part", F.zeroifnull(F.pmod(F.hash("offer_id"), "parts"))
    )
    months = (
        filter_not_null(with_bucket_counts, "parts")
        .select("affiliate_id", "month_start", "parts")
        .distinct()
    )
    salt_values = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    padding_rows = months.withColumns({"part": salt_values, "revenue": F.lit(0)})
    return union_all([salted, padding_rows], pad=True).drop("parts")


def _compute_offer_deltas(offer_revenue: DataFrame) -> DataFrame:
    """Compute each offer's change in ``revenue`` since the affiliate's previous active month."""
    # Both windows need the same row order, so they share a single sort.
    bucket_window = Window.partitionBy("affiliate_id", "part").orderBy(
        "offer_id", "month_start"
    )
    offer_window = Window.partitionBy("affiliate_id", "part", "offer_id").orderBy(
        "month_start"
    )
    unbounded_window = bucket_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    month = F.col("month_start")
    revenue = F.col("revenue")
    windowed = _salt_large_affiliates(offer_revenue).select(
        "*",
        F.sort_array(F.collect_set(month).over(unbounded_window)).alias("months"),
        F.lag(month).over(offer_window).alias("last_mailed"),
        F.lag(revenue).over(offer_window).alias("last_revenue"),
        F.lead(month).over(offer_window).alias("next_mailed"),
    )

    month_index = F.array_position("months", month).cast("int") - 1
    previous_month = F.get("months", month_index - 1)
    next_month = F.get("months", month_index + 1)
    previous_revenue = F.when(
        F.col("last_mailed") == previous_month, F.col("last_revenue")
    )
    deltas = windowed.select(
        "*",
        F.when(month_index > 0, month).alias("mailed_in"),
        cast_measure(revenue - F.zeroifnull(previous_revenue), "revenue").alias("gain"),
        F.nullif(next_month, F.col("next_mailed")).alias("missed_in"),
    ).selectExpr(
        "affiliate_id",
        "offer_id",
        "stack(2, mailed_in, gain, missed_in, -revenue) AS (month_start, revenue)",
    )
    return filter_not_null(deltas, "month_start")


def explain_revenue_changes(offer_revenue: DataFrame) -> DataFrame:
    """Return each monthly revenue change and the offers with the largest decrease and increase.

    Offer rows are shuffled once, by affiliate. Deltas are computed and partially aggregated within
    each partition, so only one row per month and salt bucket enters the next shuffle.
    """

    def largest_decrease(delta: Column) -> Column:
        is_candidate = (delta < 0) & F.isnotnull("offer_id")
        return F.min(F.when(is_candidate, F.struct(delta.alias("amount"), "offer_id")))

    return (
        _compute_offer_deltas(offer_revenue)
        .groupBy("affiliate_id", "month_start")
        .agg(
            sum_measure("revenue").alias("revenue_change"),
            largest_decrease(F.col("revenue")).alias("falling"),
            largest_decrease(-F.col("revenue")).alias("rising"),
        )
        .withColumns(year_month("month_start"))
        .selectExpr(
            "affiliate_id",
            "year",
            "month",
            "revenue_change",
            "falling.offer_id AS falling_offer_id",
            "falling.amount AS falling_change",
            "rising.offer_id AS rising_offer_id",
            "-rising.amount AS rising_change",
        )
    )


def compute_cohort_retention(monthly_revenue: DataFrame) -> DataFrame:
    """Compute active affiliates and retention by cohort and months since the cohort started."""
    cohort_month = F.min("month_start").over(Window.partitionBy("affiliate_id"))
    activity = materialize(
        monthly_revenue.withColumn("cohort_month", cohort_month)
        .groupBy(
            "cohort_month",
            _months_since_cohort(F.col("month_start")).alias("months_since"),
        )
        .agg(F.count("*").alias("active"), sum_measure("revenue").alias("revenue"))
    )
    last_month = activity.agg(
        F.max(F.add_months("cohort_month", "months_since"))
    ).first()[0]
    max_months_since = _months_since_cohort(F.lit(last_month).cast("date"))
    month_spine = activity.filter("months_since = 0").select(
        "cohort_month",
        F.explode(F.sequence(F.lit(0), max_months_since)).alias("months_since"),
        F.col("active").alias("cohort_size"),
    )
    active_count = F.zeroifnull("active")
    return month_spine.join(activity, ["cohort_month", "months_since"], "left").select(
        *month_spine.columns,
        active_count.alias("active_affiliates"),
        cast_measure("revenue", "revenue").alias("revenue"),
        (active_count / F.col("cohort_size")).alias("retention"),
    )


def _months_since_cohort(month_start: Column) -> Column:
    return F.months_between(month_start, "cohort_month").cast("int")


def revenue_change_drivers(
    spark: SparkSession, source: Source, *, since: date = TREND_RULES.since
) -> DataFrame:
    """Report each affiliate's monthly revenue change with the offers that fell and rose the most.

    Each month is compared with the affiliate's previous month with sends, regardless of any gap.
    """
    sends, overrides = load_tables(spark, source, SENDS, AFFILIATE_OVERRIDES)
    return explain_revenue_changes(
        compute_monthly_revenue(sends, overrides, since, "offer_id")
    )


def affiliate_cohort_retention(
    spark: SparkSession, source: Source, *, since: date = TREND_RULES.since
) -> DataFrame:
    """Report how many affiliates in each monthly cohort remain active in later months.

    Health labels skip months without sends, so affiliate churn is only visible in this report.
    """
    sends, overrides = load_tables(spark, source, SENDS, AFFILIATE_OVERRIDES)
    return compute_cohort_retention(compute_monthly_revenue(sends, overrides, since))
