"""Tests for monthly revenue change drivers, with and without salting of large affiliates."""

import re

import pytest

from mailyield import jobs
from mailyield.definitions import load_sql_definition
from mailyield.plans.affiliates import revenue
from tests.comparing import assert_matches_sql, collect_rows
from tests.explaining import plan_of
from tests.tables import LATEST_SEND_TS, send


def make_monthly_send(
    month: int, offer_id: int | None, amount: int | None, **overrides
) -> dict:
    send_ts = LATEST_SEND_TS.replace(month=month, day=1)
    return send(send_ts=send_ts, offer_id=offer_id, revenue=amount) | overrides


@pytest.fixture
def irregular(tables):
    """Affiliate "a" has no sends in March, no offer 2 in February, and only a null offer in May."""
    return tables(
        sends=[
            *[make_monthly_send(1, 1, 5)] * 2,
            make_monthly_send(1, 2, 10),
            make_monthly_send(2, 1, None),
            make_monthly_send(2, None, 7),
            *(make_monthly_send(4, offer_id, 4) for offer_id in (3, 2, None)),
            make_monthly_send(4, 1, -6),
            make_monthly_send(5, None, None),
            make_monthly_send(6, 9, 0),
            make_monthly_send(3, 1, 99, affiliate_id=None),
            make_monthly_send(3, 1, 99, affiliate_id="only once"),
            make_monthly_send(3, 1, 99, send_ts=None),
        ]
    )


IRREGULAR_CHANGES = [
    ("a", 2023, 2, -13, 1, -10, None, None),
    ("a", 2023, 4, -1, 1, -6, 2, 4),
    ("a", 2023, 5, -6, 2, -4, 1, 6),
    ("a", 2023, 6, 0, None, None, None, None),
]


def test_handles_gaps_ties_nulls_and_duplicates(spark, irregular):
    assert (
        collect_rows(jobs.revenue_change_drivers(spark, irregular)) == IRREGULAR_CHANGES
    )


@pytest.mark.parametrize("part_rows", [1, 8])
def test_salting_affiliates_preserves_results(
    spark, irregular, awkward, monkeypatch, part_rows
):
    monkeypatch.setattr(revenue, "_PART_ROWS", part_rows)
    assert (
        collect_rows(jobs.revenue_change_drivers(spark, irregular)) == IRREGULAR_CHANGES
    )
    result = jobs.revenue_change_drivers(spark, awkward)
    assert_matches_sql(result, awkward, load_sql_definition("revenue_change_drivers"))


def test_only_large_affiliates_are_salted_and_buckets_are_balanced(spark, monkeypatch):
    monkeypatch.setattr(revenue, "_PART_ROWS", 1000)
    offer_revenue = spark.range(50_000).selectExpr(
        "if(id % 5 = 0, 'large', string(id % 100)) AS affiliate_id",
        "add_months(DATE '2023-01-01', int(id % 3)) AS month_start",
        "id AS offer_id",
        "1 AS revenue",
    )
    buckets = (
        revenue._salt_large_affiliates(offer_revenue)
        .groupBy("affiliate_id", "part")
        .count()
        .collect()
    )
    assert {affiliate for affiliate, salt, _ in buckets if salt > 0} == {"large"}
    assert max(size for *_, size in buckets) < 1200


def test_offer_comparison_uses_one_shuffle_and_one_sort(spark, awkward):
    plan = plan_of(jobs.revenue_change_drivers(spark, awkward))
    assert not re.search(r"Exchange.*offer_id", plan)
    comparison_plan = plan[plan.index("Generate stack") : plan.index("Union")]
    assert comparison_plan.count("Exchange") == comparison_plan.count("Sort [") == 1
