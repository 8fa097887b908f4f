"""Number formatting for published sheets. Reports stay numeric until this final step."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from mailyield.functions import ColumnOrName, as_column


def round_metric(value: ColumnOrName) -> Column:
    """Round to two decimals by scaling the double by 100, with ties to even: 2.675 gives 2.68."""
    return F.rint(as_column(value).cast("double") * 100) / 100


def _format_two_decimals(value: ColumnOrName) -> Column:
    formatted = F.format_number(as_column(value).cast("double"), 2)
    return F.replace(formatted, F.lit("\N{INFINITY}"), F.lit("inf"))


def format_currency(value: ColumnOrName) -> Column:
    """Format as ``$-1,234.50`` or ``$inf``. Rounds the binary double, so 2.675 gives ``$2.67``."""
    return F.concat(F.lit("$"), _format_two_decimals(value))


def percent(value: ColumnOrName) -> Column:
    """Format a value that is already a percentage, e.g. ``1,234.50%``."""
    return F.concat(_format_two_decimals(value), F.lit("%"))


def fill_no_history(columns: Iterable[str], days: int) -> dict[str, Column]:
    """Return ``withColumns`` expressions that cast to string and fill nulls with a placeholder."""
    placeholder = F.lit(f"No drops in last {days} days.")
    return {
        name: F.coalesce(F.col(name).cast("string"), placeholder) for name in columns
    }
