"""Tests that streaming output is independent of batching, arrival order and restarts."""

import random
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from mailyield import jobs
from mailyield.definitions import load_sql_definition
from mailyield.sources.keyed import SNAPSHOT_EVERY, KeyedTable
from mailyield.sources.schemas import SENDS
from mailyield.streaming import alerts
from mailyield.streaming.runner import Pace
from tests.awkward import generate_edge_case_tables
from tests.comparing import assert_matches_sql, collect_rows
from tests.faults import stopped_at
from tests.tables import ago, make_losing_send, send, write_rows

ONE_FILE_PER_BATCH = Pace(files_per_batch=1)

# Each stream's input table, and the write in its second micro-batch after which a failure is injected.
STREAMS = {
    "stream_affiliate_health": ("sends", KeyedTable, "upsert", 3),
    "stream_offer_flags": ("sends", KeyedTable, "replace", 3),
    "stream_payout_segment_windows": ("sends", KeyedTable, "upsert", 2),
    "stream_creative_flights": ("sends", KeyedTable, "upsert", 2),
    "stream_schedule_alerts": ("planned_sends", alerts, "write_table", 2),
}


def add_input_file(source: str, table: str, part_no: int, records: list[dict]) -> None:
    """Add a part file to a table atomically by writing a hidden file and renaming it."""
    temp_path = Path(source, f"{table}.parquet", ".arriving")
    write_rows(temp_path, table, records)
    temp_path.rename(temp_path.with_name(f"part-{part_no}.parquet"))


def split_into_batches(table: str) -> tuple[dict, list[list[dict]]]:
    """Split one edge-case table into four roughly time-ordered batches with late-arriving rows.

    Return all edge-case tables, with `table` limited to its first batch, and the list of batches.
    """
    table_data = generate_edge_case_tables(seed=2)
    rng = random.Random(2)

    def simulate_arrival_day(row):
        event_ts = row.get("send_ts") or row.get("scheduled_ts") or ago(20)
        return event_ts.toordinal() + rng.choice([0, 0, 0, 20, 600])

    records = sorted(table_data[table], key=simulate_arrival_day)
    batch_size = len(records) // 4 + 1
    batches = [
        records[start : start + batch_size]
        for start in range(0, len(records), batch_size)
    ]
    return table_data | {table: batches[0]}, batches


@pytest.mark.parametrize("name", STREAMS)
def test_batch_replay_is_idempotent(spark, tables, output, name):
    table, patch_target, method, failing_call = STREAMS[name]
    table_data, batches = split_into_batches(table)
    source = tables(**table_data)
    job = jobs.JOBS[name]
    add_input_file(source, table, 1, batches[1])
    with stopped_at(patch_target, method, failing_call, after=True):
        job(spark, source, output, pace=ONE_FILE_PER_BATCH)

    add_input_file(source, table, 2, batches[2])
    add_input_file(source, table, 3, batches[3])
    result_df = job(spark, source, output, pace=ONE_FILE_PER_BATCH)
    assert assert_matches_sql(result_df, source, load_sql_definition(name)) > 0


def test_union_of_dated_and_undated_sends_matches_input(spark, tables, output):
    table_data, batches = split_into_batches("sends")
    source = tables(**table_data)
    jobs.stream_send_ingest(spark, source, output)
    # Simulate a failure after the batch is written but before it is committed to the checkpoint.
    for commit_file in Path(output).glob("checkpoints/*/commits/*"):
        commit_file.unlink()
    for part_no in (1, 2, 3):
        add_input_file(source, "sends", part_no, batches[part_no])
    jobs.stream_send_ingest(spark, source, output, pace=Pace(files_per_batch=2))
    totals_df = jobs.stream_send_ingest(spark, source, output)

    assert_matches_sql(totals_df, source, load_sql_definition("stream_send_ingest"))
    dated_df = spark.read.parquet(f"{output}/sends_by_date").select(*SENDS.columns)
    undated_df = spark.read.parquet(f"{output}/undated_sends")
    assert collect_rows(dated_df.union(undated_df)) == collect_rows(
        spark.read.parquet(f"{source}/sends.parquet")
    )


def test_late_arriving_send_merges_two_flights(spark, tables, output):
    source = tables(sends=[send(send_ts=ago(28)), send()])
    assert jobs.stream_creative_flights(spark, source, output).count() == 2
    add_input_file(source, "sends", 1, [send(send_ts=ago(14))])
    flights_df = jobs.stream_creative_flights(spark, source, output)
    assert collect_rows(flights_df, "first_send_ts", "last_send_ts", "drops") == [
        (ago(28), ago(0), 3)
    ]


def test_flag_expires_when_window_advances_intraday(spark, tables, output):
    source = tables(sends=[make_losing_send(send_ts=ago(14)), send(offer_id=None)])
    assert collect_rows(
        jobs.stream_offer_flags(spark, source, output), "window_days"
    ) == [(14,), (30,)]
    add_input_file(
        source, "sends", 1, [send(offer_id=None, send_ts=ago(microseconds=-1))]
    )
    assert collect_rows(
        jobs.stream_offer_flags(spark, source, output), "window_days"
    ) == [(30,)]
    add_input_file(source, "sends", 2, [send(offer_id=2, send_ts=ago(5))])
    assert collect_rows(
        jobs.stream_offer_flags(spark, source, output), "window_days"
    ) == [(30,)]
    add_input_file(source, "sends", 3, [send(send_ts=ago(20), revenue=1000)])
    assert jobs.stream_offer_flags(spark, source, output).isEmpty()


def test_stream_starts_with_empty_source_dir(spark, tmp_path, output):
    (tmp_path / "sends.parquet").mkdir()
    assert jobs.stream_send_ingest(spark, str(tmp_path), output).isEmpty()
    add_input_file(str(tmp_path), "sends", 0, [send()])
    assert collect_rows(
        jobs.stream_send_ingest(spark, str(tmp_path), output), "drops"
    ) == [(1,)]


def test_processing_time_trigger_ingests_files_until_stopped(spark, tables, output):
    source = tables(sends=[send()])

    def wait_for_batch(batch_id):
        deadline = time.monotonic() + 120
        while not Path(
            output, "checkpoints/live_creative_flights/commits", str(batch_id)
        ).exists():
            assert time.monotonic() < deadline and not future.done()
            time.sleep(0.1)

    with ThreadPoolExecutor() as pool:
        trigger = Pace(every="1 second")
        future = pool.submit(
            jobs.stream_creative_flights, spark, source, output, pace=trigger
        )
        try:
            wait_for_batch(0)
            add_input_file(source, "sends", 1, [send()])
            wait_for_batch(1)
        finally:
            for query in spark.streams.active:
                query.stop()
    assert collect_rows(future.result(), "drops") == [(2,)]


def test_retention_bounds_step_count_and_preserves_earlier_runs(spark, output):
    KeyedTable(spark, output, "id long", ["id"]).upsert(spark.range(1), 0)
    table = KeyedTable(spark, output, "id long", ["id"])
    for step in range(1, 35):
        table.upsert(spark.range(step, step + 1, 1, 1), step)
        assert len(list(Path(output).iterdir())) <= 2 * SNAPSHOT_EVERY + 1
    assert (
        Path(output, "snapshot-0").exists() and not Path(output, "snapshot-10").exists()
    )
    assert (table.read().count(), table.read(before=30).count()) == (35, 30)


def test_flag_stream_evicts_state_outside_windows(spark, tables, output):
    source = tables(sends=[make_losing_send(send_ts=ago(100))])
    for part_no, days_ago in enumerate([60, 20, 0], start=1):
        add_input_file(
            source, "sends", part_no, [make_losing_send(send_ts=ago(days_ago))]
        )
    flags_df = jobs.stream_offer_flags(spark, source, output, pace=ONE_FILE_PER_BATCH)
    assert collect_rows(flags_df, "window_days", "drops") == [(14, 1), (30, 2)]
    for pattern in [
        "live_offer_flags/*",
        "live_offer_days/*",
        "live_offer_moments/send_date=*",
    ]:
        assert len(list(Path(output).glob(pattern))) == 2
