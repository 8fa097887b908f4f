"""Window expressions over an ordered series. Frames are row-based, so time gaps are ignored."""

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F

from mailyield.functions import ColumnOrName, as_column


def cumulative_window(window: WindowSpec) -> WindowSpec:
    """Return a window frame from the start of the partition through the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def preceding_window(window: WindowSpec) -> WindowSpec:
    """Return a window frame covering all rows before the current row."""
    return window.rowsBetween(Window.unboundedPreceding, -1)


def rolling_mean(value: ColumnOrName, window: WindowSpec, num_rows: int) -> Column:
    """Compute the mean of the last ``num_rows`` rows as a double, allowing partial windows."""
    return F.avg(as_column(value).cast("double")).over(
        window.rowsBetween(1 - num_rows, 0)
    )


def forward_fill(value: ColumnOrName, window: WindowSpec) -> Column:
    """Fill nulls with the most recent non-null value."""
    return F.last(value, ignorenulls=True).over(cumulative_window(window))


def previous_non_null(value: ColumnOrName, window: WindowSpec) -> Column:
    """Return the last non-null value before the current row."""
    return F.last(value, ignorenulls=True).over(preceding_window(window))


def consecutive_run_id(continues_run: Column, window: WindowSpec) -> Column:
    """Assign run ids (gaps and islands). A run starts where ``continues_run`` is false or null."""
    return F.count_if(~continues_run.eqNullSafe(True)).over(cumulative_window(window))
