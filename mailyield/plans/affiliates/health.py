"""Month-over-month affiliate trends and health scores.

The send log is first aggregated to one row per affiliate and month. All window functions then
share a single shuffle, and each window partition holds at most one row per month.
"""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from mailyield.functions import scores
from mailyield.functions.dates import year_month
from mailyield.functions.rates import cto, percent_change, ratio
from mailyield.functions.series import (
    forward_fill,
    previous_non_null,
    rolling_mean,
    cumulative_window,
)
from mailyield.operators.lookups import get_affiliate_sends
from mailyield.operators.totals import filter_not_null, aggregate_measures
from mailyield.settings import TREND_RULES, TrendRules
from mailyield.sources import files
from mailyield.sources.literals import create_literal_df
from mailyield.sources.readers import Source, load, load_tables
from mailyield.sources.schemas import AFFILIATE_OVERRIDES, SENDS
from mailyield.sources.scratch import resolve_output_folder
from mailyield.sources.writers import write_table

AFFILIATE_MONTH_KEYS = ("affiliate_id", "year", "month")
TREND_MEASURES = ("revenue", "delivered", "clicks", "opens")


def affiliate_month_window() -> WindowSpec:
    """Return a window partitioned by affiliate and ordered by year and month."""
    return Window.partitionBy("affiliate_id").orderBy("year", "month")


def compute_monthly_totals(
    sends: DataFrame, overrides: DataFrame, since: date
) -> DataFrame:
    """Sum revenue, delivered, clicks and opens for each affiliate and month with sends."""
    affiliate_sends = get_affiliate_sends(sends, overrides, since).withColumns(
        year_month("send_ts")
    )
    return aggregate_measures(
        affiliate_sends, AFFILIATE_MONTH_KEYS, TREND_MEASURES, keep_null_keys=True
    )


def add_rolling_means(monthly_totals: DataFrame, months: int) -> DataFrame:
    """Add a ``rolling_`` mean of each measure over the affiliate's last ``months`` active months."""
    window = affiliate_month_window()
    return monthly_totals.withColumns(
        {
            f"rolling_{name}": rolling_mean(name, window, months)
            for name in TREND_MEASURES
        }
    )


def skip_first_month(trend: DataFrame) -> DataFrame:
    """Filter out each affiliate's first month, which is usually a partial month."""
    numbered = trend.withColumn(
        "position", F.row_number().over(affiliate_month_window())
    )
    return numbered.filter("position > 1").drop("position")


def add_rolling_rates(trend: DataFrame) -> DataFrame:
    """Add the eCPM and click-to-open rate derived from the rolling means."""
    return trend.withColumns(
        {
            "rolling_ecpm": ratio("rolling_revenue", "rolling_delivered") * 1000,
            "rolling_cto": cto("rolling_clicks", "rolling_opens"),
        }
    )


def add_changes(trend: DataFrame, figures: Sequence[str]) -> DataFrame:
    """Add the ``_pct_change`` of each rolling metric relative to the previous row.

    Null rates are forward-filled, so those months show no change.
    """
    window = affiliate_month_window()
    temp_cols = {}
    change_cols = {}
    for name in figures:
        temp_cols[f"{name}_now"] = forward_fill(f"rolling_{name}", window)
        temp_cols[f"{name}_before"] = previous_non_null(f"rolling_{name}", window)
        change_cols[f"{name}_pct_change"] = percent_change(
            f"{name}_now", f"{name}_before"
        )
    return trend.withColumns(temp_cols).withColumns(change_cols).drop(*temp_cols)


def score_health(trend: DataFrame) -> DataFrame:
    """Score the changes in rolling revenue, eCPM and volume, and map the total to a health label.

    Changes are computed after the first month is dropped. An affiliate's second month therefore
    has no baseline, gets the lowest score and is labelled Low.
    """
    score_cols = {
        "revenue_score": scores.revenue_score("revenue_pct_change"),
        "ecpm_score": scores.ecpm_score("ecpm_pct_change"),
        "delivered_score": scores.delivered_score("delivered_pct_change"),
    }
    return (
        skip_first_month(trend)
        .transform(add_rolling_rates)
        .transform(add_changes, ["revenue", "ecpm", "delivered"])
        .withColumns(score_cols)
        .withColumn("severity_total", scores.severity_total())
        .withColumn("health_label", scores.health_label("severity_total"))
    )


def compute_monthly_trend(
    sends: DataFrame, overrides: DataFrame, rules: TrendRules
) -> DataFrame:
    """Compute each affiliate's monthly totals and their rolling means."""
    return add_rolling_means(
        compute_monthly_totals(sends, overrides, rules.since), rules.rolling_months
    )


def get_latest_labels(health: DataFrame) -> DataFrame:
    """Return each affiliate's latest label, its ``streak`` in months and total ``low_months``."""
    window = affiliate_month_window()
    label = F.col("health_label")
    position = F.col("position")
    flagged = health.withColumns(
        {
            "position": F.row_number().over(window),
            "changed": ~label.eqNullSafe(F.lag(label).over(window)),
            "is_last": F.isnull(F.lead(label).over(window)),
            "low_months": F.count_if(label == scores.LOW_PERFORMING_LABEL)
            .over(cumulative_window(window))
            .cast("int"),
        }
    )
    streak = (
        position
        - F.max(F.when(F.col("changed"), position)).over(cumulative_window(window))
        + 1
    )
    return (
        flagged.withColumn("streak", streak)
        .filter("is_last")
        .select(*AFFILIATE_MONTH_KEYS, label, "streak", "low_months")
    )


def count_transitions(health: DataFrame) -> DataFrame:
    """Count affiliates by month, previous label and current label."""
    transitions = health.withColumns(
        {
            "from_label": F.lag("health_label").over(affiliate_month_window()),
            "to_label": F.col("health_label"),
        }
    )
    return (
        filter_not_null(transitions, "from_label")
        .groupBy("year", "month", "from_label", "to_label")
        .agg(F.count("*").alias("affiliates"))
    )


def affiliate_monthly_trend(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    rules: TrendRules = TREND_RULES,
    overrides: Mapping[str, str] | None = None,
    output_format: str = "parquet",
) -> DataFrame:
    """Write each affiliate's monthly totals and rolling means.

    Overwrites ``<output>/affiliate_monthly``. ``overrides`` maps lists to the affiliate ids they
    are reported under, and defaults to the source's ``affiliate_overrides`` table.
    """
    sends = load(spark, source, SENDS)
    if overrides is None:
        overrides_df = load(spark, source, AFFILIATE_OVERRIDES)
    else:
        overrides_df = create_literal_df(
            spark, overrides.items(), AFFILIATE_OVERRIDES.schema
        )
    path = files.join(resolve_output_folder(spark, output), "affiliate_monthly")
    return write_table(
        compute_monthly_trend(sends, overrides_df, rules), path, output_format
    )


def affiliate_health_report(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    rules: TrendRules = TREND_RULES,
    overrides: Mapping[str, str] | None = None,
    output_format: str = "parquet",
) -> DataFrame:
    """Label each affiliate's months High, Average, Stable or Low by month-over-month change.

    Overwrites ``<output>/affiliate_monthly`` and the derived ``<output>/affiliate_health``.
    """
    output = resolve_output_folder(spark, output)
    trend = affiliate_monthly_trend(
        spark,
        source,
        output,
        rules=rules,
        overrides=overrides,
        output_format=output_format,
    )
    health = score_health(trend).orderBy(*AFFILIATE_MONTH_KEYS)
    return write_table(health, files.join(output, "affiliate_health"), output_format)


def affiliate_current_health(
    spark: SparkSession, source: Source, *, rules: TrendRules = TREND_RULES
) -> DataFrame:
    """Return each affiliate's latest health label and its streak length in months."""
    sends, overrides = load_tables(spark, source, SENDS, AFFILIATE_OVERRIDES)
    return get_latest_labels(
        score_health(compute_monthly_trend(sends, overrides, rules))
    )


def health_label_transitions(
    spark: SparkSession, source: Source, *, rules: TrendRules = TREND_RULES
) -> DataFrame:
    """Count monthly affiliate transitions between each pair of health labels."""
    sends, overrides = load_tables(spark, source, SENDS, AFFILIATE_OVERRIDES)
    return count_transitions(
        score_health(compute_monthly_trend(sends, overrides, rules))
    )
