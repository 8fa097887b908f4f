"""Sketch-based approximate aggregates stay within their error bounds."""

import math

import pytest

from mailyield import jobs
from tests.comparing import connect_duckdb, collect_rows


@pytest.fixture(params=["sample", "awkward"])
def source(request):
    return request.getfixturevalue(request.param)


def test_reach_relative_error_is_within_five_percent(spark, source):
    exact = connect_duckdb(source).sql("""
        SELECT d.vertical, day, count(*), count(DISTINCT dp_pub), count(DISTINCT creative_type)
        FROM (SELECT DISTINCT vertical, send_ts::DATE AS day FROM sends) d
        JOIN sends s ON s.vertical = d.vertical AND send_ts::DATE BETWEEN day - 30 AND day
        GROUP BY ALL
    """)
    estimates = collect_rows(jobs.approx_window_reach(spark, source))
    for approx_row, exact_row in zip(estimates, sorted(exact.fetchall()), strict=True):
        assert approx_row[:3] == exact_row[:3]
        assert approx_row[3:] == pytest.approx(exact_row[3:], rel=0.05)


def test_quantile_rank_error_is_within_one_percent(spark, source):
    exact = connect_duckdb(source).sql("""
        SELECT
            vertical, coalesce(message ILIKE '%dkim%', false),
            list_sort(list(revenue::DOUBLE * 1000 / delivered))
        FROM sends
        WHERE vertical IS NOT NULL AND revenue IS NOT NULL AND delivered > 0
        GROUP BY ALL
    """)
    estimates = collect_rows(jobs.approx_ecpm_quantiles(spark, source))
    for approx_row, (*group_key, values) in zip(
        estimates, sorted(exact.fetchall()), strict=True
    ):
        count = len(values)
        assert approx_row[:4] == (*group_key, count, sum(value < 1 for value in values))
        for probability, quantile in zip((0.1, 0.5, 0.9), approx_row[4:], strict=True):
            min_rank = max(math.floor((probability - 0.01) * count) - 1, 0)
            max_rank = min(math.ceil((probability + 0.01) * count), count - 1)
            assert values[min_rank] <= quantile <= values[max_rank]
