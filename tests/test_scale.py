"""Tests for the query plan properties that jobs rely on at scale."""

import re

import pytest

from mailyield import jobs
from mailyield.definitions import load_sql_definition
from mailyield.operators.joins import join_lookup
from mailyield.operators.ranking import top_n_per_group
from mailyield.operators.trailing import add_send_date
from mailyield.sources import writers
from mailyield.sources.readers import Folder, load
from mailyield.sources.schemas import SENDS
from tests.comparing import assert_matches_sql
from tests.explaining import assert_scalable, plan_of, written_frames
from tests.faults import simulate_shuffle_loss

# Disable automatic broadcast joins and scale the AQE thresholds down to the test data size.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
}


def test_plan_check_captures_writes_and_rejects_global_window(spark, output):
    with written_frames() as written_dfs:
        writers.write_table(
            spark.range(9).selectExpr("rank() OVER (ORDER BY -id) AS r"), output
        )
    with pytest.raises(AssertionError):
        assert_scalable(*written_dfs)


@pytest.mark.parametrize("how", ["left", "inner", "left_semi"])
def test_skew_join_applies_between_aggregations_on_join_key(spark, configured, how):
    skewed_df = spark.range(0, 300_000, 1, 8).selectExpr(
        "if(id % 3 = 0, 0, id) AS k", "id"
    )
    lookup_df = spark.range(1000).selectExpr("id % 500 AS k").groupBy("k").count()
    with configured(LARGE_SCALE_CONF):
        joined_df = (
            join_lookup(skewed_df, lookup_df, ["k"], how)
            .groupBy("k")
            .sum()
            .filter("`sum(id)` < 9")
        )
        joined_df.collect()
        assert "skew=true" in plan_of(joined_df)


def test_large_date_partition_is_written_by_multiple_tasks(
    spark, configured, output, monkeypatch
):
    monkeypatch.setattr(writers, "_SMALL_DATE_ROWS", 1000)
    df = spark.range(0, 100_000, 1, 8).selectExpr("id", "DATE '2023-07-01' AS day")
    with configured(LARGE_SCALE_CONF):
        writers.replace_dates(df, output, "day", writers.count_rows_by_date(df, "day"))
    stored_df = spark.read.parquet(output)
    assert stored_df.count() == 100_000 and len(stored_df.inputFiles()) > 1


def test_small_date_partitions_do_not_create_oversized_tasks(
    spark, configured, output, monkeypatch
):
    monkeypatch.setattr(writers, "_SMALL_DATE_ROWS", 10_000)
    num_days = 40 * spark.sparkContext.defaultParallelism
    log_df = spark.range(0, 500 * num_days, 1, 8).selectExpr(
        "md5(string(id)) AS message",
        f"DATE '2023-01-01' + int(nullif(id % {num_days}, 0)) AS day",
    )
    with configured(
        LARGE_SCALE_CONF
        | {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"}
    ):
        partitioned_df = writers.by_date(
            log_df, "day", writers.count_rows_by_date(log_df, "day")
        )
        stored_df = writers.write_table(
            partitioned_df.selectExpr("*", "spark_partition_id() AS task"), output
        )
    rows_per_task = [count for _, count in stored_df.groupBy("task").count().collect()]
    assert sum(rows_per_task) == 500 * num_days
    assert max(rows_per_task) <= 10_000


@pytest.mark.parametrize(
    "name", ["creative_underperformers", "affiliate_identity_groups"]
)
def test_results_are_recomputed_after_shuffle_output_loss(spark, awkward, name):
    result_df = jobs.JOBS[name](spark, awkward)
    result_df.collect()
    simulate_shuffle_loss(spark)
    assert_matches_sql(result_df, awkward, load_sql_definition(name))


def test_window_group_limit_is_applied_before_shuffle(spark, awkward):
    top_df = top_n_per_group(
        load(spark, awkward, SENDS), ["dp_pub"], ["revenue"], 3, "position"
    )
    for df in (top_df, jobs.creative_fatigue(spark, awkward)):
        assert re.search(r"WindowGroupLimit .* Partial", plan_of(df))


def test_health_labels_use_one_scan_and_two_shuffles(spark, awkward):
    plan = plan_of(jobs.affiliate_current_health(spark, awkward))
    assert plan.count("FileScan parquet [send_ts") == 1
    assert plan.count("Exchange hashpartitioning") == 2
    assert "message" not in plan


@pytest.fixture(scope="module")
def kept_by_date(spark, awkward, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("by_date") / "sends")
    add_send_date(load(spark, awkward, SENDS)).write.partitionBy("send_date").parquet(
        path
    )
    return Folder(awkward, paths={"sends": path})


def test_trailing_windows_prune_date_partitions(spark, kept_by_date):
    plan = plan_of(jobs.offer_underperformers(spark, kept_by_date), "formatted")
    assert re.search(r"PartitionFilters: .*send_date#\d+ >= 2023-07-01", plan)


@pytest.mark.parametrize(
    "name",
    [
        "creative_underperformers",
        "creative_flag_register",
        "low_health_loss_exposure",
        "planned_vs_actual",
        "send_log_audit",
        "stream_offer_flags",
        "stream_send_ingest",
    ],
)
def test_date_partitioned_log_gives_same_results(spark, awkward, kept_by_date, name):
    assert_matches_sql(
        jobs.JOBS[name](spark, kept_by_date), awkward, load_sql_definition(name)
    )


@pytest.fixture
def plans_of(spark, configured, awkward):
    """Return a function listing the plans of a job's writes and result, with auto-broadcast off."""

    def explain(job):
        metadata_conf = {"spark.sql.maxMetadataStringLength": "2000"}
        with configured(
            LARGE_SCALE_CONF | metadata_conf
        ), written_frames() as written_dfs:
            result_df = job(spark, awkward)
            return [plan_of(df) for df in [*written_dfs, result_df]]

    return explain


def test_daily_run_aggregates_windows_once_and_prunes_older_months(plans_of):
    plans = "".join(plans_of(jobs.daily_review_run))
    partition_filters = re.findall(r"/send_log\], PartitionFilters: \[(.*?)\]", plans)
    # The scans for the windows, the past year and two histories are pruned; only verticals need a full scan.
    assert sorted(">=" in filters for filters in partition_filters) == [
        False,
        True,
        True,
        True,
        True,
    ]


@pytest.mark.parametrize(
    "job",
    [
        jobs.upcoming_creative_sends,
        jobs.upcoming_offer_sends,
        jobs.planned_send_last_drop,
    ],
)
def test_sends_are_semi_joined_before_aggregation_with_one_shuffle(plans_of, job):
    _, aggregate_subplan = re.split(r"keys=\[dp_pub.*partial_sum", plans_of(job)[-1])
    operators_above_scan = aggregate_subplan[: aggregate_subplan.index("FileScan")]
    assert (
        "LeftSemi" in operators_above_scan
        and operators_above_scan.count("Exchange") == 1
    )


def test_shuffles_exclude_message_in_audit_and_timestamp_in_fatigue(plans_of):
    assert not re.search(r"Exchange.*message", plans_of(jobs.send_log_audit)[-1])
    assert not re.search(r"Exchange.*send_ts", plans_of(jobs.creative_fatigue)[-1])
