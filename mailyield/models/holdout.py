"""Time-based holdout that reserves the most recent sends for out-of-sample evaluation."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame

from mailyield.operators.trailing import get_latest_send_ts

HOLDOUT_DAYS = 14


def get_holdout_cutoff(sends: DataFrame, holdout_days: int) -> datetime | None:
    """Return the start of the holdout period, or ``None`` if no send has a timestamp.

    If ``holdout_days`` is 0, the cutoff falls just after the latest send and the holdout is empty.
    """
    latest_ts = get_latest_send_ts(sends)
    if latest_ts is None:
        return None
    return (
        latest_ts - timedelta(days=holdout_days)
        if holdout_days
        else latest_ts + timedelta.resolution
    )
