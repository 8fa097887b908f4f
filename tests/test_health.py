"""Test affiliate health scoring against hand-computed results."""

from datetime import date, datetime

import pytest

from mailyield.jobs import (
    affiliate_current_health,
    affiliate_health_report,
    affiliate_monthly_trend,
)
from mailyield.operators.lookups import MAX_INLINE_OVERRIDES
from mailyield.settings import TrendRules
from tests.comparing import collect_rows, read_in_stored_order
from tests.tables import send

# Affiliate, month, revenue, delivered, then the expected revenue/eCPM/volume scores and label.
MONTHS = [
    ("a", 1, 100, 100_000, None),
    ("a", 2, 100, 100_000, (-0.75, -0.25, -0.25, "Low")),
    ("a", 3, 140, 100_000, (0.75, 0.25, 0.25, "High")),
    ("a", 5, 88, 60_000, (-0.5, 0.25, -0.25, "Low")),
    ("one month", 1, 10, 1000, None),
    ("from zero", 1, 0, 0, None),
    ("from zero", 2, 0, 0, (-0.75, -0.25, -0.25, "Low")),
    ("from zero", 3, 50, 1000, (0.75, -0.25, 0.25, "High")),
    ("to zero", 1, 10, 1000, None),
    ("to zero", 2, 0, 0, (-0.75, -0.25, -0.25, "Low")),
    ("to zero", 3, 0, 0, (-0.75, 0.25, -0.25, "Low")),
    ("e", 1, 100, 1000, None),
    ("e", 2, 100, 1000, (-0.75, -0.25, -0.25, "Low")),
    ("e", 3, 110, 1600, (0.5, -0.25, 0.25, "Average")),
    ("e", 4, 96, 900, (0, 0.25, 0, "Stable")),
]
SENDS = [
    send(
        affiliate_id=affiliate,
        send_ts=datetime(2022, month, 1),
        revenue=revenue,
        delivered=delivered,
    )
    for affiliate, month, revenue, delivered, _ in MONTHS
]


def test_scores_and_labels(spark, tables):
    report = affiliate_health_report(spark, tables(sends=SENDS))
    score_columns = ["revenue_score", "ecpm_score", "delivered_score"]
    assert collect_rows(
        report, "affiliate_id", "month", *score_columns, "health_label"
    ) == sorted(
        (affiliate, month, *expected[:3], f"{expected[3]} Performing")
        for affiliate, month, _, _, expected in MONTHS
        if expected
    )


def test_current_health_returns_latest_label_and_streak(spark, tables):
    assert collect_rows(affiliate_current_health(spark, tables(sends=SENDS))) == [
        ("a", 2022, 5, "Low Performing", 1, 2),
        ("e", 2022, 4, "Stable Performing", 1, 1),
        ("from zero", 2022, 3, "High Performing", 1, 1),
        ("to zero", 2022, 3, "Low Performing", 2, 2),
    ]


def test_overwrites_both_tables_and_sorts_health_output(spark, tables, output):
    affiliate_health_report(spark, tables(sends=[send(affiliate_id="gone")]), output)
    affiliate_health_report(spark, tables(sends=SENDS), output)
    assert spark.read.parquet(f"{output}/affiliate_monthly").count() == len(MONTHS)
    stored_rows = read_in_stored_order(
        f"{output}/affiliate_health", "affiliate_id", "month"
    )
    assert stored_rows == sorted(
        (affiliate, month) for affiliate, month, _, _, expected in MONTHS if expected
    )


def test_start_date_overrides_and_rolling_window_are_configurable(spark, tables):
    sends = [
        send(send_ts=datetime(2021, month, 1), revenue=month * 10)
        for month in range(1, 6)
    ]
    sends.append(
        send(send_ts=datetime(2021, 3, 1), dp_pub="other", affiliate_id=None, revenue=7)
    )
    rules = TrendRules(since=date(2021, 2, 1), rolling_months=3)
    trend = affiliate_monthly_trend(
        spark, tables(sends=sends), rules=rules, overrides={"other": "b"}
    )
    assert collect_rows(trend, "affiliate_id", "month", "rolling_revenue") == [
        ("a", 2, 20),
        ("a", 3, 25),
        ("a", 4, 30),
        ("a", 5, 40),
        ("b", 3, 7),
    ]


@pytest.mark.parametrize("count", [0, MAX_INLINE_OVERRIDES, MAX_INLINE_OVERRIDES + 5])
def test_overrides_are_applied_regardless_of_count(spark, tables, count):
    sends = [send(dp_pub=f"list {n}") for n in range(count + 1)] + [send(dp_pub=None)]
    overrides = {f"list {n}": f"own {n}" for n in range(count)}
    trend = affiliate_monthly_trend(spark, tables(sends=sends), overrides=overrides)
    expected = dict.fromkeys(overrides.values(), 50) | {"a": 100}
    assert dict(collect_rows(trend, "affiliate_id", "revenue")) == expected
