"""Trailing windows over the send log.

Windows are measured back from the latest send timestamp (the anchor) and have an inclusive lower
bound. Reports therefore cover a full window even when an export arrives late.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailyield.functions.dates import (
    calendar_day,
    day_of,
    days_before,
    timestamp_ntz_lit,
    month_of,
)
from mailyield.settings import get_default_as_of

# Supported partition columns and the functions that derive them from the send timestamp.
_PARTITION_TRANSFORMS = {"send_date": day_of, "send_month": month_of}


def get_latest_send_ts(sends: DataFrame) -> datetime | None:
    """Return the latest send timestamp, or ``None`` if there is none, making every window empty.

    The value is collected eagerly so that window bounds are literals, which enables partition
    pruning when the log is partitioned by date or month.
    """
    for partition_col in _PARTITION_TRANSFORMS.keys() & sends.columns:
        latest_partition = sends.agg(F.max(partition_col)).first()[0]
        sends = sends.filter(F.col(partition_col) == calendar_day(latest_partition))
    return sends.agg(F.max("send_ts")).first()[0]


def filter_sends_since(sends: DataFrame, start_ts: Column) -> DataFrame:
    """Return the sends at or after ``start_ts``."""
    for partition_col in _PARTITION_TRANSFORMS.keys() & sends.columns:
        sends = sends.filter(
            F.col(partition_col) >= _PARTITION_TRANSFORMS[partition_col](start_ts)
        )
    return sends.filter(F.col("send_ts") >= start_ts)


def within(anchor: datetime | None, days: int) -> Column:
    """Check whether a send is at most ``days`` before the anchor."""
    return F.col("send_ts") >= days_before(anchor, days)


def filter_trailing_window(
    sends: DataFrame, anchor: datetime | None, days: int
) -> DataFrame:
    """Return the sends at most ``days`` before the anchor."""
    return filter_sends_since(sends, days_before(anchor, days))


def get_recent_sends(sends: DataFrame, days: int) -> DataFrame:
    """Return the sends at most ``days`` before the latest send."""
    return filter_trailing_window(sends, get_latest_send_ts(sends), days)


def explode_trailing_windows(
    sends: DataFrame, anchor: datetime | None, windows: Sequence[int]
) -> DataFrame:
    """Explode sends into one row per matching ``window_days``, so one scan covers all windows."""
    matching_windows = F.array(
        *(F.when(within(anchor, days), days) for days in windows)
    )
    return (
        filter_trailing_window(sends, anchor, max(windows))
        .withColumn("window_days", F.explode(matching_windows))
        .filter(F.isnotnull("window_days"))
    )


def add_send_date(sends: DataFrame) -> DataFrame:
    """Add ``send_date``, the calendar date of the send."""
    return sends.withColumn("send_date", day_of("send_ts"))


def filter_upcoming(planned_sends: DataFrame, as_of: datetime | None) -> DataFrame:
    """Return the sends scheduled at or after ``as_of``, which defaults to the current time."""
    return planned_sends.filter(
        F.col("scheduled_ts") >= timestamp_ntz_lit(as_of or get_default_as_of())
    )
