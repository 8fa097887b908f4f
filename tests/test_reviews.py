"""Tests for the review jobs against hand-calculated expected results."""

from datetime import datetime

import pytest

from mailyield import jobs
from mailyield.settings import LossRules
from tests.comparing import collect_rows
from tests.tables import (
    NOW,
    make_account,
    ago,
    make_losing_send,
    make_offer,
    make_plan,
    send,
)


@pytest.fixture
def borderline(tables):
    """Offers at or near the thresholds and window boundaries, each named after its test case."""
    cases = {
        "first moment of the window": make_losing_send(
            send_ts=ago(14), opportunity_cost=-1500
        ),
        "just before the window": make_losing_send(send_ts=ago(14, microseconds=1)),
        "eCPM at the limit": make_losing_send(revenue=10),
        "cost at the limit": make_losing_send(opportunity_cost=-1000),
        "nothing earned or delivered": make_losing_send(revenue=0, delivered=0),
        "clawback with nothing delivered": make_losing_send(revenue=-5, delivered=0),
    }
    sends = [row | {"offer_id": n} for n, row in enumerate(cases.values())]
    return tables(
        sends=[*sends, make_losing_send(offer_id=None)],
        offers=[
            make_offer(offer_id=n, offer_name=name) for n, name in enumerate(cases)
        ],
    )


def test_thresholds_are_exclusive_and_window_start_is_inclusive(spark, borderline):
    assert collect_rows(
        jobs.offer_underperformers(spark, borderline), "window_days", "offer_name"
    ) == [
        (14, "clawback with nothing delivered"),
        (14, "first moment of the window"),
        (30, "clawback with nothing delivered"),
        (30, "just before the window"),
    ]


def test_windows_and_thresholds_are_configurable(spark, borderline):
    report = jobs.offer_underperformers(
        spark, borderline, rules=LossRules({7: -999.5}, 1.5)
    )
    assert collect_rows(report, "window_days", "offer_name") == [
        (7, "clawback with nothing delivered"),
        (7, "cost at the limit"),
        (7, "eCPM at the limit"),
    ]


def test_offer_is_exempt_only_when_all_active_rows_are_cpm(spark, tables):
    source = tables(
        sends=[make_losing_send(offer_id=n) for n in range(1, 6)],
        offers=[
            make_offer(offer_id=1, payout_type="CPM"),
            make_offer(offer_id=2, payout_type="CPM", operational_status="Canceled"),
            make_offer(offer_id=3, payout_type="CPM"),
            make_offer(offer_id=3, payout_type="CPC", operational_status=None),
            make_offer(offer_id=4),
            make_offer(offer_id=4),
        ],
    )
    report = jobs.offer_underperformers(spark, source).filter("window_days = 14")
    expected = [(2, None), (3, "CPC"), (4, "CPA"), (4, "CPA"), (5, None)]
    assert collect_rows(report, "offer_id", "payout_type") == expected


def test_each_baseline_aggregates_only_matching_sends(spark, tables):
    source = tables(
        sends=[
            make_losing_send(message="DKIM"),
            send(creative_type=None, revenue=35, clicks=300),
            send(send_ts=ago(365), revenue=80, clicks=500),
            send(send_ts=None, offer_id=2, clicks=700),
            send(send_ts=ago(366), vertical="Solar"),
        ],
        offers=[make_offer()],
        content_catalog=[{"offer_ids": ids} for ids in ("1", "1", "1,2", "2, 1")],
    )
    report = jobs.creative_underperformers(spark, source).filter("window_days = 14")
    expected = {
        "creative_ecpm": 0.5,
        "dkim_creative_ecpm": 0.5,
        "non_dkim_creative_ecpm": None,
        "offer_ecpm": 2,
        "non_dkim_ecpm": 3.5,
        "year_offer_ecpm": 4,
        "ecpm_diff": -1.5,
        "creative_ctr": 1,
        "offer_ctr": 2,
        "year_offer_ctr": 3,
        "vertical_ctr": 4,
    }
    assert collect_rows(report, *expected) == [tuple(expected.values())] * 2
    assert collect_rows(report, "content_inventory") == [(1,), (2,)]
    merged = jobs.creative_underperformers(spark, source, merge_inventory=True)
    assert collect_rows(merged, "window_days", "content_inventory") == [
        (14, 4),
        (30, 4),
    ]


def test_filters_and_enriches_upcoming_sends_for_flagged_creative(spark, tables):
    cases = {
        "as logged": make_plan(),
        "this very moment": make_plan(scheduled_ts=NOW),
        "today at midnight": make_plan(scheduled_ts=datetime(2023, 8, 1)),
        "longer creative": make_plan(creative_type="CC12 v2"),
        "lower case": make_plan(creative_type="cc1"),
        "no creative": make_plan(creative_type=None),
        "other offer": make_plan(offer_id=2),
        "secondary account": make_plan(dataset="8_S"),
        "no dataset": make_plan(dataset=None),
        "padded campaign": make_plan(campaign_id="01-x"),
    }
    source = tables(
        sends=[make_losing_send()],
        offers=[make_offer()],
        accounts=[
            make_account(),
            make_account(revenue_pub_id="8", status="SECONDARY"),
            make_account(source_code=None, analyst="sourceless"),
        ],
        planned_sends=[row | {"drop_slot": name} for name, row in cases.items()],
    )
    report = jobs.upcoming_creative_sends(spark, source)
    assert collect_rows(
        report, "drop_slot", "revenue", "vertical_ctr", "account_rep", "analyst"
    ) == [
        ("as logged", 5, 1, "rep", "analyst"),
        ("longer creative", None, None, "rep", "analyst"),
        ("no dataset", 5, 1, "rep", "sourceless"),
        ("other offer", None, None, "rep", "analyst"),
        ("padded campaign", 5, 1, None, "analyst"),
        ("this very moment", 5, 1, "rep", "analyst"),
    ]
    assert jobs.upcoming_creative_sends(
        spark, source, as_of=datetime(2023, 9, 1)
    ).isEmpty()


def test_creatives_match_literally_unless_regex_is_enabled(spark, tables):
    plans = [make_plan(creative_type=name) for name in ("CC7+B", "CC77B")]
    source = tables(
        sends=[make_losing_send(creative_type="CC7+B")],
        accounts=[make_account()],
        planned_sends=plans,
    )
    literal_matches = jobs.upcoming_creative_sends(spark, source)
    regex_matches = jobs.upcoming_creative_sends(spark, source, regex=True)
    assert collect_rows(literal_matches, "creative_type") == [("CC7+B",)]
    assert collect_rows(regex_matches, "creative_type") == [("CC77B",)]


def test_only_regex_job_matches_all_non_null_creatives_when_none_are_flagged(
    spark, tables
):
    plans = [make_plan(creative_type=name) for name in ("CC1", "", None)]
    source = tables(sends=[send()], accounts=[make_account()], planned_sends=plans)
    assert jobs.upcoming_creative_sends(spark, source).isEmpty()
    matches = jobs.upcoming_creative_regex_match(spark, source)
    assert collect_rows(matches, "creative_type") == [("",), ("CC1",)]


def test_flag_episode_ends_when_loss_leaves_trailing_window(spark, tables):
    sends = [make_losing_send(send_ts=ago(days)) for days in (60, 50, 2)] + [
        send(offer_id=2)
    ]
    episodes = jobs.offer_flag_episodes(spark, tables(sends=sends))
    assert collect_rows(episodes) == [
        (1, ago(60).date(), ago(36).date(), 25, False, 1, -3000),
        (1, ago(2).date(), ago(0).date(), 3, True, 0, 0),
    ]
