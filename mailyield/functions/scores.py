"""Scores for an affiliate's monthly changes, and the health label derived from their total."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from mailyield.functions import ColumnOrName, as_column

LOW_PERFORMING_LABEL = "Low Performing"

# Score bands map a minimum percent change to a score. The floor applies below the lowest band.
REVENUE_BANDS = {10: 0.75, 0: 0.5, -5: 0.0, -10: -0.5}
REVENUE_FLOOR = -0.75
ECPM_BANDS = {0: 0.25, -10: 0.0}
ECPM_FLOOR = -0.25
DELIVERED_BANDS = {0: 0.25, -10: 0.0}
DELIVERED_FLOOR = -0.25

# Label bands map a minimum total score to a label.
LABEL_BANDS = {
    0.75: "High Performing",
    0.5: "Average Performing",
    0.25: "Stable Performing",
}


def map_to_band(
    value: ColumnOrName, bands: Mapping[float, object], default: object
) -> Column:
    """Return the result for the highest lower bound met, or ``default`` if unmatched or null."""
    value = as_column(value)
    cases = [
        F.when(value >= bound, bands[bound]) for bound in sorted(bands, reverse=True)
    ]
    return F.coalesce(*cases, F.lit(default))


def revenue_score(pct_change: ColumnOrName) -> Column:
    """Score a percent change in revenue on a scale of -0.75 to 0.75."""
    return map_to_band(pct_change, REVENUE_BANDS, REVENUE_FLOOR)


def ecpm_score(pct_change: ColumnOrName) -> Column:
    """Score a percent change in eCPM on a scale of -0.25 to 0.25."""
    return map_to_band(pct_change, ECPM_BANDS, ECPM_FLOOR)


def delivered_score(pct_change: ColumnOrName) -> Column:
    """Score a percent change in delivered volume on a scale of -0.25 to 0.25."""
    return map_to_band(pct_change, DELIVERED_BANDS, DELIVERED_FLOOR)


def severity_total() -> Column:
    """Sum the three score columns. The total ranges from -1.25 to 1.25."""
    return F.col("revenue_score") + F.col("ecpm_score") + F.col("delivered_score")


def health_label(total_score: ColumnOrName) -> Column:
    """Map a total score to its health label."""
    return map_to_band(total_score, LABEL_BANDS, LOW_PERFORMING_LABEL)
