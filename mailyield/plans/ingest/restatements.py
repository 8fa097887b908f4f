"""Restatements and late-arriving data, found by comparing exports on their overlapping dates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailyield.functions.dates import calendar_day
from mailyield.functions.rates import ratio
from mailyield.operators.joins import join_lookup, union_all
from mailyield.operators.totals import (
    cast_measure,
    filter_not_null,
    sum_measure,
    add_drop_count,
)
from mailyield.operators.trailing import add_send_date
from mailyield.sources.exports import EXPORT_PREFIX, ExportReader, parse_valid_lines
from mailyield.sources.literals import create_empty_df
from mailyield.sources.readers import Source, load
from mailyield.sources.schemas import OFFERS, SENDS
from mailyield.sources.scratch import materialize

_SIDES = ("old", "new")
_SIDE_MEASURES = [
    (side, measure) for measure in ("drops", "revenue") for side in _SIDES
]


def compare_exports(old_sends: DataFrame, new_sends: DataFrame) -> DataFrame:
    """Compare two parsed exports' drops and revenue by date and offer, on their overlapping dates.

    ``age_days`` is the number of days before the old export's last date.
    """
    combined = union_all(
        [
            old_sends.withColumn("side", F.lit("old")),
            new_sends.withColumn("side", F.lit("new")),
        ]
    )
    daily_totals = materialize(
        add_drop_count(add_send_date(filter_not_null(combined, "send_ts", "offer_id")))
        .groupBy("send_date", "offer_id")
        .agg(
            *(
                sum_measure(name, f"side = '{side}'").alias(f"{side}_{name}")
                for side, name in _SIDE_MEASURES
            )
        )
    )
    send_date = F.col("send_date")
    dates_by_side = [F.when(F.col(f"{side}_drops") > 0, send_date) for side in _SIDES]
    date_ranges = daily_totals.agg(
        *(F.array(F.min(dates), F.max(dates)) for dates in dates_by_side)
    ).first()
    old_range, new_range = (
        [*map(calendar_day, date_range)] for date_range in date_ranges
    )
    overlap = daily_totals.filter(
        send_date.between(*old_range) & send_date.between(*new_range)
    )
    return overlap.withColumn("age_days", F.date_diff(old_range[1], send_date))


def compare_latest_exports(spark: SparkSession, reader: ExportReader) -> DataFrame:
    """Compare the two latest exports, or return an empty DataFrame if there are fewer than two."""
    file_names = list(reader.numbered().values())
    if len(file_names) < 2:
        empty_df = create_empty_df(spark, SENDS.schema)
        return compare_exports(empty_df, empty_df)
    new_sends, old_sends = (
        parse_valid_lines(reader.lines(name)) for name in file_names[:2]
    )
    return compare_exports(old_sends, new_sends)


def list_changes(comparison: DataFrame) -> DataFrame:
    """Return the (date, offer) rows that differ between the exports, with their ``change_type``."""
    change_type = (
        F.when(F.col("old_drops") == 0, "added")
        .when(F.col("new_drops") == 0, "removed")
        .otherwise("restated")
    )
    changed = comparison.filter("old_drops != new_drops OR old_revenue != new_revenue")
    return changed.drop("age_days").withColumn("change_type", change_type)


def compute_maturity_by_week(comparison: DataFrame, offers: DataFrame) -> DataFrame:
    """Aggregate the comparison by age in weeks and whether the offer has delayed reporting."""
    delayed_offers = offers.filter(F.col("delayed_reporting") == "Yes").select(
        "offer_id", F.lit(True).alias("is_delayed")
    )
    measure_by_column = {
        f"{side}_{measure}": measure for side, measure in _SIDE_MEASURES
    }
    return (
        join_lookup(comparison, delayed_offers.distinct(), ["offer_id"])
        .fillna({"is_delayed": False})
        .groupBy(
            "is_delayed", F.floor(F.col("age_days") / 7).cast("int").alias("age_weeks")
        )
        .agg(
            *(
                cast_measure(F.sum(name), measure).alias(name)
                for name, measure in measure_by_column.items()
            )
        )
        .withColumn("reported_share", ratio("old_revenue", "new_revenue"))
    )


def export_restatements(
    spark: SparkSession, source: Source, *, prefix: str = EXPORT_PREFIX
) -> DataFrame:
    """Report late, voided and restated sends between the two latest exports, by date and offer."""
    return list_changes(
        compare_latest_exports(spark, ExportReader(spark, source, prefix))
    )


def export_revenue_maturity(
    spark: SparkSession, source: Source, *, prefix: str = EXPORT_PREFIX
) -> DataFrame:
    """Measure how much of a week's revenue has been reported by review time.

    ``reported_share`` is the previous export's revenue divided by the latest export's. If it
    is well below 1 in the first two weeks, the 14-day review flags offers too early.
    """
    offers = load(spark, source, OFFERS)
    return compute_maturity_by_week(
        compare_latest_exports(spark, ExportReader(spark, source, prefix)), offers
    )
