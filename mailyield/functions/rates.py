"""Rate and change metrics.

All metrics are computed as doubles. Division by zero returns infinity with the numerator's sign, so
a clawback with no deliveries still falls below an eCPM threshold. NaN is converted to null because
Spark orders NaN above every number, so it would pass any minimum threshold.

The order of multiplication and division is part of each definition: it affects the last
floating-point bit, which can move a value across a threshold or a rounding boundary.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from mailyield.functions import ColumnOrName, as_column


def _to_double(value: ColumnOrName) -> Column:
    return as_column(value).cast("double")


def nan_to_null(value: ColumnOrName) -> Column:
    """Replace NaN with null."""
    return F.nanvl(value, F.lit(None))


def ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Compute ``numerator / denominator``, where x/0 is signed infinity and 0/0 is null."""
    num = _to_double(numerator)
    denom = as_column(denominator)
    return nan_to_null(
        F.when(denom == 0, num * math.inf).otherwise(F.try_divide(num, denom))
    )


def per_mille(amount: ColumnOrName, base: ColumnOrName) -> Column:
    """Compute ``amount * 1000 / base``."""
    return ratio(_to_double(amount) * 1000, base)


def per_hundred(amount: ColumnOrName, base: ColumnOrName) -> Column:
    """Compute ``amount * 100 / base``."""
    return ratio(_to_double(amount) * 100, base)


def ecpm(
    revenue: ColumnOrName = "revenue", delivered: ColumnOrName = "delivered"
) -> Column:
    """Compute revenue per 1,000 delivered e-mails."""
    return per_mille(revenue, delivered)


def ctr(
    clicks: ColumnOrName = "clicks", delivered: ColumnOrName = "delivered"
) -> Column:
    """Compute the click-through rate: ``clicks / delivered * 100``."""
    return ratio(clicks, delivered) * 100


def cto(clicks: ColumnOrName = "clicks", opens: ColumnOrName = "opens") -> Column:
    """Compute the click-to-open rate: ``clicks / opens * 100``."""
    return ratio(clicks, opens) * 100


def difference(value: ColumnOrName, baseline: ColumnOrName) -> Column:
    """Compute ``value - baseline``, returning null for two infinities of the same sign."""
    return nan_to_null(as_column(value) - as_column(baseline))


def percent_change(value: ColumnOrName, previous: ColumnOrName) -> Column:
    """Compute ``(value / previous - 1) * 100``."""
    return (ratio(value, previous) - 1) * 100


def signed_log(value: ColumnOrName) -> Column:
    """Compute ``sign(value) * log(1 + |value|)`` to compress large values and preserve order."""
    return F.signum(value) * F.log1p(F.abs(value))
