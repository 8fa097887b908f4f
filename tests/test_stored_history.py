"""Tests for tables persisted across runs: send history, flag register and backfill."""

from datetime import date
from itertools import permutations

import pytest

from mailyield import jobs
from mailyield.plans.ingest import history
from mailyield.plans.reviews import register
from mailyield.sources import keyed
from mailyield.sources.exports import ExportReader
from mailyield.sources.keyed import KeyedTable
from mailyield.sources.literals import create_literal_df
from tests.comparing import collect_rows
from tests.faults import stopped_at
from tests.tables import ago, make_export_lines, make_losing_send, send


def date_days_ago(days_ago: int):
    return ago(days_ago).date()


@pytest.fixture
def overlapping(tables):
    """Create overlapping exports: 2 invalidates day 7 of export 1, and 3 invalidates day 4 of export 2."""
    ages_by_export = {1: [9, 8, 7, 7], 2: [8, 8, 6, 4], 3: [5, 0]}
    exports = {
        f"send_log ({export_no}).csv": [send(send_ts=ago(age)) for age in ages]
        for export_no, ages in ages_by_export.items()
    }
    # Add two synthetic rows: one with a null timestamp and one with a malformed value.
    exports["send_log (3).csv"] += [
        send(send_ts=None),
        send(send_ts=ago(9), clicks="n/a"),
    ]
    return tables(send_exports=make_export_lines(exports))


EXPECTED_HISTORY = [
    (date_days_ago(9), 1),
    (date_days_ago(8), 2),
    (date_days_ago(8), 2),
    (date_days_ago(6), 2),
    (date_days_ago(5), 3),
    (date_days_ago(0), 3),
]


@pytest.mark.parametrize("order", [*permutations([1, 2, 3]), (1, 2, 3, 2, 1)], ids=str)
def test_export_merge_is_order_independent_and_idempotent(
    spark, overlapping, output, order
):
    reader = ExportReader(spark, overlapping)
    send_history = history.SendHistory(spark, output)
    for export_no in order:
        send_history.merge(export_no, reader.lines(reader.numbered()[export_no]))
    assert (
        collect_rows(send_history.read(), "send_date", "export_no") == EXPECTED_HISTORY
    )


def test_interrupted_merge_resumes_with_uncommitted_exports(spark, overlapping, output):
    send_history = history.SendHistory(spark, output)
    with stopped_at(history, "replace_dates", call=2, after=True):
        jobs.export_history_merge(spark, overlapping, output)
    assert send_history.applied() == {3: (date_days_ago(5), date_days_ago(0))}

    jobs.export_history_merge(spark, overlapping, output)
    assert (
        collect_rows(send_history.read(), "send_date", "export_no") == EXPECTED_HISTORY
    )
    assert sorted(send_history.applied()) == [1, 2, 3]
    quarantine_df = spark.read.parquet(f"{output}/send_history_quarantine")
    assert collect_rows(quarantine_df, "export_no", "failing_columns") == [
        (3, ["clicks"]),
        (3, ["send_ts"]),
    ]


@pytest.fixture
def four_weeks(tables):
    ages = {"cleared": [30], "ongoing": [10], "new": [0], "back": [25, 1]}
    return tables(
        sends=[
            make_losing_send(creative_type=name, send_ts=ago(age))
            for name in ages
            for age in ages[name]
        ]
    )


EXPECTED_REGISTER = [
    (1, "back", date_days_ago(21), date_days_ago(0), 3, -3000, "new"),
    (1, "cleared", date_days_ago(21), date_days_ago(21), 1, -3000, "cleared"),
    (1, "new", date_days_ago(0), date_days_ago(0), 1, -3000, "new"),
    (1, "ongoing", date_days_ago(7), date_days_ago(0), 2, -3000, "ongoing"),
]


@pytest.mark.parametrize("after", [False, True])
def test_interrupted_register_job_resumes_from_next_review(
    spark, four_weeks, output, after
):
    with stopped_at(register, "apply_review", call=3, after=after):
        jobs.creative_flag_register(spark, four_weeks, output)
    assert (
        collect_rows(jobs.creative_flag_register(spark, four_weeks, output))
        == EXPECTED_REGISTER
    )


def test_apply_review_is_idempotent(spark, four_weeks, output):
    active_flags_df = jobs.creative_flag_register(spark, four_weeks).filter(
        "status != 'cleared'"
    )
    jobs.creative_flag_register(spark, four_weeks, output)
    register.apply_review(
        register.open_register(spark, output), active_flags_df, date_days_ago(0)
    )
    assert (
        collect_rows(jobs.creative_flag_register(spark, four_weeks, output))
        == EXPECTED_REGISTER
    )


def test_backfill_overwrites_only_its_date_range(spark, tables, output):
    jobs.offer_flag_backfill(
        spark,
        tables(sends=[make_losing_send(send_ts=ago(5)), send(offer_id=9)]),
        output,
    )
    corrected_sends = [
        send(send_ts=ago(3)),
        make_losing_send(send_ts=ago(1), offer_id=2),
    ]
    jobs.offer_flag_backfill(spark, tables(sends=corrected_sends), output)
    stored_df = spark.read.parquet(f"{output}/offer_flags_by_date").filter(
        "window_days = 14"
    )
    expected = [
        (date_days_ago(5), 1),
        (date_days_ago(4), 1),
        (date_days_ago(1), 2),
        (date_days_ago(0), 1),
    ]
    assert collect_rows(stored_df, "report_date", "offer_id") == expected


def test_upsert_replaces_all_rows_for_key_across_snapshots(spark, output, monkeypatch):
    monkeypatch.setattr(keyed, "SNAPSHOT_EVERY", 3)
    schema = "k int, v int"
    table = KeyedTable(spark, output, schema, ["k"])
    expected = {}
    for step in range(8):
        key = [1, 2, None][step % 3]
        expected[key] = [(key, step)] * (1 + step % 2)
        table.upsert(create_literal_df(spark, expected[key], schema), step)
        expected_df = create_literal_df(
            spark, [row for group in expected.values() for row in group], schema
        )
        assert collect_rows(table.read()) == collect_rows(expected_df)
        if step == 5:
            assert collect_rows(table.read(before=2)) == [(1, 0), (2, 1), (2, 1)]
    assert collect_rows(table.read(before=4)) == [
        (None, 2),
        (1, 3),
        (1, 3),
        (2, 1),
        (2, 1),
    ]
    scanned_dirs = {path.split("/")[-2] for path in table.read().inputFiles()}
    assert scanned_dirs == {"snapshot-6", "changes-7"}


def test_failed_upsert_is_not_visible_to_readers(spark, output):
    table = KeyedTable(spark, output, "id bigint", ["id"])
    table.upsert(spark.range(1), 0)
    failing_df = spark.range(1, 9, 1, 4).selectExpr(
        "if(id < 8, id, raise_error('lost')) AS id"
    )
    with pytest.raises(Exception, match="lost"):
        table.upsert(failing_df, 1)
    assert (table.last_step(), collect_rows(table.read())) == (0, [(0,)])


# The mistyped years are synthetic test data.
@pytest.mark.parametrize(
    ("in_old", "in_new"), [*permutations(["0202-07-01", "9999-12-31"])]
)
def test_mistyped_year_only_extends_export_date_range(spark, tables, in_old, in_new):
    exports = {
        "send_log (1).csv": [send(send_ts=in_old), send(revenue=20)],
        "send_log (2).csv": [send(send_ts=in_new), send(revenue=80)],
    }
    source = tables(send_exports=make_export_lines(exports))
    today = date(2023, 7, 31)
    history_rows = collect_rows(
        jobs.export_history_merge(spark, source), "export_no", "send_date", "revenue"
    )
    mistyped_rows = [
        (1, date.fromisoformat(in_old), 50),
        (2, date.fromisoformat(in_new), 50),
    ]
    assert history_rows == sorted([*mistyped_rows, (2, today, 80)])
    assert collect_rows(jobs.export_restatements(spark, source)) == [
        (today, 1, 1, 1, 20, 80, "restated")
    ]
    assert collect_rows(
        jobs.export_revenue_maturity(spark, source), "reported_share"
    ) == [(0.25,)]
