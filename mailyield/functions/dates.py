"""Date expressions. Timestamps are timezone-naive, so the session time zone has no effect."""

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from mailyield.functions import ColumnOrName, as_column


def timestamp_ntz_lit(value: date | datetime | None) -> Column:
    """Create a timestamp literal without a time zone."""
    return F.lit(value and value.isoformat()).cast("timestamp_ntz")


def calendar_day(value: date | datetime | None) -> Column:
    """Create a date literal. Unlike ``lit``, supports any year and skips time zone conversion."""
    return day_of(timestamp_ntz_lit(value))


def days_before(anchor: datetime | None, days: int) -> Column:
    """Return the timestamp ``days`` days before ``anchor``, or null if the log has no anchor."""
    return timestamp_ntz_lit(anchor) - F.make_dt_interval(F.lit(days))


def day_of(timestamp: ColumnOrName) -> Column:
    """Cast a timestamp to a date."""
    return as_column(timestamp).cast("date")


def month_of(timestamp: ColumnOrName) -> Column:
    """Truncate a timestamp to the first day of its month."""
    return F.trunc(day_of(timestamp), "month")


def year_month(timestamp: ColumnOrName) -> dict[str, Column]:
    """Return ``year`` and ``month`` expressions for ``withColumns``."""
    return {"year": F.year(timestamp), "month": F.month(timestamp)}


def format_report_date(timestamp: ColumnOrName) -> Column:
    """Format a date as ``MM-DD-YY`` for reports."""
    return F.date_format(timestamp, "MM-dd-yy")
