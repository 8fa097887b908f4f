"""Business rules and default settings shared by all jobs."""

import os
from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from datetime import date, datetime

AS_OF_ENV_VAR = "MAILYIELD_AS_OF"

# Lookback windows in days.
OFFER_HISTORY_DAYS = 30
CREATIVE_HISTORY_DAYS = 120
YEAR_DAYS = 365

# Placeholder for nulls in a report's key columns.
NONE_LABEL = "(none)"


def get_default_as_of() -> datetime:
    """Return the default as-of timestamp: ``MAILYIELD_AS_OF`` if set, else the current local time.

    To replay a past run, a scheduler sets ``MAILYIELD_AS_OF`` to that run's ISO 8601 timestamp.
    """
    override = os.environ.get(AS_OF_ENV_VAR)
    return (
        datetime.fromisoformat(override)
        if override
        else datetime.now().replace(microsecond=0)
    )


@dataclass(frozen=True)
class LossRules:
    """Rules for flagging an offer or creative as losing money.

    Attributes:
        cost_limits: opportunity cost threshold per window length in days; lower values are losses.
        ecpm_below: the eCPM must also be below this threshold to count as a loss.
        exempt_payout: offers with this payout type are never flagged.
    """

    cost_limits: Mapping[int, float] = field(
        default_factory=lambda: {14: -1000, 30: -2500}
    )
    ecpm_below: float = 1.0
    exempt_payout: str = "CPM"

    def __post_init__(self) -> None:
        if not self.cost_limits or min(self.cost_limits) < 0:
            raise ValueError(
                "cost_limits needs at least one window, and no negative length"
            )

    @property
    def windows(self) -> list[int]:
        """The window lengths in days, shortest first."""
        return sorted(self.cost_limits)

    def only(self, window_days: int) -> "LossRules":
        """Return a copy of these rules restricted to a single window."""
        return replace(self, cost_limits={window_days: self.cost_limits[window_days]})


@dataclass(frozen=True)
class TrendRules:
    """Settings for monthly affiliate trends.

    Attributes:
        since: sends before this date are ignored.
        rolling_months: window size of the rolling mean, in monthly rows per affiliate.
    """

    since: date = date(2022, 1, 1)
    rolling_months: int = 2

    def __post_init__(self) -> None:
        if self.rolling_months < 1:
            raise ValueError("rolling_months must be at least 1")


REVIEW_RULES = LossRules()
TREND_RULES = TrendRules()
