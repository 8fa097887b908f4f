"""Tests for invariants that must hold for any send log and any Spark session configuration."""

import random
from collections import Counter
from pathlib import Path

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from mailyield import jobs
from mailyield.definitions import load_sql_definition
from tests.awkward import AGES_IN_DAYS, CREATIVES, MESSAGES, generate_edge_case_tables
from tests.comparing import assert_matches_sql, collect_rows
from tests.tables import ago, send, write_rows

send_logs = st.lists(
    st.builds(
        send,
        send_ts=st.sampled_from([*map(ago, AGES_IN_DAYS), None]),
        affiliate_id=st.sampled_from(["a", "b", None]),
        offer_id=st.sampled_from([1, 2, 3, None]),
        creative_type=st.sampled_from([*CREATIVES, None]),
        message=st.sampled_from([*MESSAGES, None]),
        revenue=st.none() | st.decimals(-(10**13), 10**13, places=4),
        delivered=st.none() | st.integers(-1, 10**15),
    ),
    min_size=20,
    max_size=60,
)
fast_settings = settings(
    max_examples=5,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)


@fast_settings
@given(sends=send_logs)
def test_segments_sum_to_total_and_window_counts_are_monotonic(spark, tables, sends):
    source = tables(sends=sends)
    segments = (
        jobs.dkim_segment_comparison(spark, source).filter("grain = 'offer'").collect()
    )
    drops_by_offer = {
        row.offer_id: row.dkim_drops + row.non_dkim_drops for row in segments
    }
    for row in jobs.offer_window_baselines(spark, source).collect():
        assert row.drops_14 <= row.drops_30 <= row.drops_120 <= row.drops_365
        assert row.drops_30 == drops_by_offer.pop(row.offer_id, 0)
    assert not drops_by_offer


@fast_settings
@given(sends=send_logs)
def test_every_affiliate_month_except_first_has_health_label(
    spark, tables, output, sends
):
    health = jobs.affiliate_health_report(spark, tables(sends=sends), output)
    label_counts = Counter(
        collect_rows(health.filter("health_label IS NOT NULL"), "affiliate_id")
    )
    month_counts = Counter(
        collect_rows(spark.read.parquet(f"{output}/affiliate_monthly"), "affiliate_id")
    )
    assert label_counts + Counter(set(month_counts)) == month_counts


@pytest.mark.parametrize(
    "name",
    [
        "affiliate_health_report",
        "creative_underperformers",
        "upcoming_creative_sends",
        "upcoming_offer_sends",
        "export_validation",
        "offer_content_families",
    ],
)
def test_results_are_independent_of_row_order_file_layout_and_config(
    spark, tables, configured, name
):
    rows_by_table = generate_edge_case_tables(seed=3)
    sends = rows_by_table.pop("sends")
    random.Random(3).shuffle(sends)
    source = tables(**rows_by_table)
    for part in range(1, 6):
        path = Path(source, "sends.parquet", f"part-{part}.parquet")
        write_rows(path, "sends", sends[part - 1 :: 5])
    conf_overrides = {
        "spark.sql.ansi.enabled": "false",
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "7",
        "spark.sql.session.timeZone": "Pacific/Kiritimati",
    }
    with configured(conf_overrides):
        assert (
            assert_matches_sql(
                jobs.JOBS[name](spark, source), source, load_sql_definition(name)
            )
            > 0
        )
