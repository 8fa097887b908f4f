"""Tests for finding each planned send's last drop when most of the send log matches no plan."""

import pytest

from mailyield import jobs
from mailyield.definitions import load_sql_definition
from mailyield.plans.schedule import history
from tests.comparing import assert_matches_sql, assert_same_rows, collect_rows
from tests.explaining import plan_of, written_frames
from tests.tables import TOMORROW, make_account, ago, make_plan, send

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def test_scans_send_log_once_and_filters_unplanned_sends_early(spark, tables):
    sends = [send(offer_id=n, send_ts=ago(n)) for n in range(1, 100)]
    source = tables(sends=sends, planned_sends=[make_plan()], accounts=[make_account()])
    with written_frames() as written_dfs:
        result = jobs.planned_send_last_drop(spark, source)
    assert collect_rows(result, "last_send_ts") == [(ago(1),)]
    assert max(df.count() for df in written_dfs) == 2
    input_files = [path for df in [*written_dfs, result] for path in df.inputFiles()]
    assert sum("/sends.parquet/" in path for path in input_files) == 1


def test_large_schedule_uses_shuffled_hash_join_without_sort(
    spark, awkward, configured, monkeypatch
):
    monkeypatch.setattr(history, "_SHORT_SCHEDULE_ROWS", 10)
    with configured(NO_BROADCAST), written_frames() as written_dfs:
        result = jobs.planned_send_last_drop(spark, awkward)
        assert_matches_sql(
            result, awkward, load_sql_definition("planned_send_last_drop")
        )
        (semi_join_plan,) = [
            plan for plan in map(plan_of, written_dfs) if "LeftSemi" in plan
        ]
    assert "ShuffledHashJoin" in semi_join_plan and "Sort" not in semi_join_plan


@pytest.mark.parametrize("settings", [{}, NO_BROADCAST])
def test_null_keys_never_match_and_duplicates_are_counted(
    spark, tables, configured, settings
):
    source = tables(
        accounts=[make_account()] * 2,
        sends=[
            send(send_ts=ago(900), revenue=1),
            *[send(send_ts=ago(800), delivered=None)] * 2,
            send(send_ts=TOMORROW),
            *(send(**{column: None}) for column in ("send_ts", "dp_pub", "offer_id")),
        ],
        planned_sends=[
            *[make_plan()] * 2,
            make_plan(scheduled_ts=ago(900)),
            *(
                make_plan(**{column: None})
                for column in ("scheduled_ts", "dataset", "offer_id")
            ),
        ],
    )
    with configured(settings):
        result = jobs.planned_send_last_drop(spark, source)
        actual = collect_rows(
            result, "last_send_ts", "last_revenue", "last_delivered", "rest_days"
        )
    assert_same_rows(actual, [(ago(800), 100, 0, 802)] * 2 + [(None,) * 4] * 4)
