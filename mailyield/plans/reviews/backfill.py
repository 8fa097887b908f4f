"""Backfill of the offer review for every historical date.

Aggregating each window separately would read each day's sends thirty times. Instead, daily totals
are added to a running sum on the send date and subtracted once they leave the window, so the cost
is independent of window length.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mailyield.functions.dates import calendar_day, day_of
from mailyield.functions.rates import ecpm
from mailyield.functions.series import consecutive_run_id, cumulative_window
from mailyield.operators.flags import flag_losses
from mailyield.operators.totals import LOSS_MEASURES, cast_measure, aggregate_measures
from mailyield.operators.trailing import add_send_date
from mailyield.settings import REVIEW_RULES, LossRules
from mailyield.sources import files
from mailyield.sources.readers import Source, load_tables
from mailyield.sources.schemas import OFFERS, SENDS
from mailyield.sources.scratch import materialize, resolve_output_folder
from mailyield.sources.writers import (
    replace_dates,
    count_rows_by_date,
    list_partition_dates,
)

_SERIES_KEYS = ("offer_id", "window_days")
_CUMULATIVE_MEASURES = ("drops", "opportunity_cost")


def get_send_date_range(sends: DataFrame) -> tuple[date | None, date | None]:
    """Return the earliest and latest send dates."""
    return tuple(sends.agg(day_of(F.min("send_ts")), day_of(F.max("send_ts"))).first())


def compute_window_intervals(
    sends: DataFrame, windows: Sequence[int], max_date: date | None
) -> DataFrame:
    """Compute the date intervals over which rolling totals are constant, per offer and window.

    An interval runs from ``first_date`` to ``last_date``, inclusive. ``ever_drops`` and
    ``ever_opportunity_cost`` are cumulative totals of all the offer's sends as of that interval.
    """
    daily_totals = aggregate_measures(
        add_send_date(sends), ["offer_id", "send_date"], LOSS_MEASURES
    )
    event_structs = [
        F.struct(
            F.lit(days).alias("window_days"),
            F.date_add("send_date", offset).alias("first_date"),
            F.lit(offset == 0).alias("enters"),
        )
        for days in windows
        for offset in (0, days + 1)
    ]
    window_spec = Window.partitionBy(*_SERIES_KEYS).orderBy("first_date", "enters")
    entry_values = {
        name: F.when(F.col("enters"), F.col(name)) for name in LOSS_MEASURES
    }
    deltas = [
        (name, name, entry_values[name].otherwise(-F.col(name)))
        for name in LOSS_MEASURES
    ]
    deltas += [
        (f"ever_{name}", name, entry_values[name]) for name in _CUMULATIVE_MEASURES
    ]
    day_before_next_event = F.date_sub(F.lead("first_date").over(window_spec), 1)
    # Repartition before exploding daily totals into entry and exit events to shuffle fewer rows.
    events = daily_totals.repartition("offer_id").select(
        "*", F.inline(F.array(*event_structs))
    )
    intervals = events.select(
        *_SERIES_KEYS,
        "first_date",
        F.least(day_before_next_event, calendar_day(max_date)).alias("last_date"),
        *(
            cast_measure(
                F.sum(delta).over(cumulative_window(window_spec)), measure
            ).alias(name)
            for name, measure, delta in deltas
        ),
    )
    return intervals.filter("first_date <= last_date AND drops > 0")


def explode_report_dates(intervals: DataFrame) -> DataFrame:
    """Explode each interval into one row per ``report_date``."""
    offsets = F.sequence(F.lit(0), F.date_diff("last_date", "first_date"))
    return (
        intervals.withColumn("ecpm", ecpm())
        .withColumn("offset", F.explode(offsets))
        .withColumn("report_date", F.date_add("first_date", "offset"))
        .select("report_date", "window_days", "offer_id", *LOSS_MEASURES, "ecpm")
    )


def find_flag_episodes(
    sends: DataFrame, offers: DataFrame, rules: LossRules
) -> DataFrame:
    """Group consecutive flagged dates into episodes per offer and window, with send totals."""
    _, max_date = get_send_date_range(sends)
    intervals = flag_losses(
        compute_window_intervals(sends, rules.windows, max_date), offers, rules
    )
    window_spec = Window.partitionBy(*_SERIES_KEYS).orderBy("first_date")
    is_consecutive = (
        F.date_diff("first_date", F.lag("last_date").over(window_spec)) == 1
    )
    start = F.min("first_date")
    end = F.max("last_date")
    post_flag_totals = {
        name: F.max_by(f"ever_{name}", "first_date")
        - F.min_by(f"ever_{name}", "first_date")
        for name in _CUMULATIVE_MEASURES
    }
    return (
        intervals.withColumn("episode", consecutive_run_id(is_consecutive, window_spec))
        .groupBy(*_SERIES_KEYS, "episode")
        .agg(
            start.alias("start_date"),
            end.alias("end_date"),
            (F.date_diff(end, start) + 1).alias("flagged_days"),
            (end == calendar_day(max_date)).alias("ongoing"),
            *(
                cast_measure(post_flag_totals[name], name).alias(f"later_{name}")
                for name in _CUMULATIVE_MEASURES
            ),
        )
        .drop("episode")
    )


def offer_flag_backfill(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    rules: LossRules = REVIEW_RULES,
) -> DataFrame:
    """Backfill the offer review for every past date, to rebuild history or test other thresholds.

    Writes ``<output>/offer_flags_by_date``, partitioned by ``report_date``. A rerun overwrites only
    the partitions within the send log's date range, including those that no longer have flags.
    """
    sends, offers = load_tables(spark, source, SENDS, OFFERS)
    min_date, max_date = get_send_date_range(sends)
    intervals = flag_losses(
        compute_window_intervals(sends, rules.windows, max_date), offers, rules
    )
    flags = explode_report_dates(
        materialize(intervals.drop(*(f"ever_{name}" for name in _CUMULATIVE_MEASURES)))
    )
    if min_date is not None:
        path = files.join(resolve_output_folder(spark, output), "offer_flags_by_date")
        existing_dates = list_partition_dates(spark, path, "report_date")
        default_counts = {
            day: 0 for day in existing_dates if min_date <= day <= max_date
        }
        replace_dates(
            flags,
            path,
            "report_date",
            default_counts | count_rows_by_date(flags, "report_date"),
        )
    return flags


def offer_flag_episodes(
    spark: SparkSession, source: Source, *, rules: LossRules = REVIEW_RULES
) -> DataFrame:
    """Report how long each offer stayed flagged and its opportunity cost after the first flag.

    Uses flags from the shortest window. ``later_`` columns cover the sends after an episode's
    first date, which could have been avoided by acting on the flag.
    """
    sends, offers = load_tables(spark, source, SENDS, OFFERS)
    return find_flag_episodes(sends, offers, rules.only(min(rules.windows))).drop(
        "window_days"
    )
