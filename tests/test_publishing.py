"""Tests for bundle publishing: sheet contents, reruns, failure recovery and delivery."""

from datetime import date
from pathlib import Path

import pytest

from mailyield import jobs
from mailyield.plans.reviews.publishing import read_latest_reports
from mailyield.plans.reviews.underperformers import CREATIVE_COLUMNS
from mailyield.sources import bundles
from mailyield.sources.bundles import get_latest_bundles, open_bundle, publish_bundle
from mailyield.sources.readers import Folder, MissingColumnsError
from tests.comparing import collect_rows, read_in_stored_order
from tests.faults import stopped_at
from tests.tables import (
    TOMORROW,
    make_account,
    ago,
    make_export_lines,
    make_losing_send,
    make_offer,
    make_plan,
    send,
)

LOOKUPS = {
    "offers": [make_offer()],
    "accounts": [make_account()],
    "planned_sends": [
        make_plan(
            scheduled_ts=ago(-9),
            dataset="7_S",
            campaign_id=None,
            creative_type="CC1 v2",
        ),
        make_plan(),
    ],
}


def list_folders(output: str) -> list[str]:
    return sorted(path.name for path in Path(output).iterdir())


def test_creative_sheets_round_and_format_values_and_fill_nulls(spark, tables, output):
    sends = [make_losing_send(revenue=2.675, opportunity_cost=-2999.995, clicks=25)]
    jobs.creative_review_publish(spark, tables(sends=sends, **LOOKUPS), output)
    bundle = open_bundle(spark, f"{output}/review_creative_2023-07-31")
    assert list(bundle.sheets) == ["flagged_14_days", "flagged_30_days", "upcoming"]

    flagged_df = bundle.read(spark, "flagged_30_days")
    expected = {
        "creative_revenue": "$2.67",
        "offer_revenue": "$2.67",
        "creative_ecpm": "$0.27",
        "ecpm_diff": "$0.00",
        "dkim_ecpm": None,
        "vertical_ctr": "0.25%",
        "ctr_diff": "0.00%",
        "opportunity_cost": "$-3,000.00",
        "delivered": 10_000,
    }
    assert flagged_df.columns == CREATIVE_COLUMNS
    assert collect_rows(flagged_df, *expected) == [tuple(expected.values())]

    placeholder = "No drops in last 120 days."
    columns = [
        "scheduled_ts",
        "campaign_id",
        "revenue",
        "delivered",
        "vertical_ctr",
        "account_rep",
    ]
    assert read_in_stored_order(f"{bundle.path}/upcoming", *columns) == [
        (TOMORROW, "1-x", "$2.67", "10000", "0.25", "rep"),
        (ago(-9), placeholder, placeholder, placeholder, placeholder, None),
    ]


def test_sheets_contain_report_rows_in_order(spark, awkward, output):
    jobs.creative_review_publish(spark, awkward, output)
    bundle_path = open_bundle(spark, f"{output}/review_creative_2023-07-31").path
    report = jobs.creative_underperformers(spark, awkward).filter("window_days = 14")
    keys = ["offer_id", "creative_type"]
    assert read_in_stored_order(
        f"{bundle_path}/flagged_14_days", *keys
    ) == collect_rows(report, *keys)
    plans = jobs.upcoming_creative_sends(spark, awkward)
    assert read_in_stored_order(
        f"{bundle_path}/upcoming", "scheduled_ts"
    ) == collect_rows(plans, "scheduled_ts")


def test_csv_sheets_match_parquet_sheets(spark, awkward):
    csv_result = jobs.offer_review_publish(spark, awkward, output_format="csv")
    assert collect_rows(csv_result) == collect_rows(
        jobs.offer_review_publish(spark, awkward)
    )


def test_rerun_overwrites_only_its_date_even_with_empty_sheets(spark, tables, output):
    for sends in ([make_losing_send(send_ts=ago(1))], [make_losing_send()], [send()]):
        jobs.offer_review_publish(spark, tables(sends=sends, **LOOKUPS), output)
    assert list_folders(output) == [
        "review_offer_2023-07-30",
        "review_offer_2023-07-31",
    ]
    rerun, previous = get_latest_bundles(spark, output, "review_")
    assert [rerun.read(spark, sheet).count() for sheet in rerun.sheets] == [0, 0, 0]
    assert [previous.read(spark, sheet).count() for sheet in previous.sheets] == [
        1,
        1,
        2,
    ]


def test_latest_reports_are_selected_by_prefix_and_write_time(spark, output):
    def publish(prefix, day, num_rows):
        publish_bundle(
            spark, output, prefix, date(2023, 7, day), {"sheet": spark.range(num_rows)}
        )

    with pytest.raises(FileNotFoundError):
        read_latest_reports(spark, output, "sheet")
    for prefix, day in [
        ("review_", 1),
        ("review_", 2),
        ("review_", 3),
        ("review_", 1),
        ("x_", 3),
    ]:
        publish(prefix, day, 1)
    latest = read_latest_reports(spark, output, "sheet")
    assert collect_rows(latest) == [(1, date(2023, 7, 1), 0), (2, date(2023, 7, 3), 0)]

    publish("review_", 2, 0)
    assert collect_rows(read_latest_reports(spark, output, "sheet")) == [
        (2, date(2023, 7, 1), 0)
    ]


def test_failed_rerun_leaves_previous_bundle_readable(spark, output):
    def publish(num_rows):
        sheets = {"one": spark.range(num_rows), "two": spark.range(num_rows)}
        publish_bundle(spark, output, "review_", date(2023, 7, 1), sheets)

    def get_published_row_counts():
        latest = get_latest_bundles(spark, output, "review_")
        return [
            bundle.read(spark, sheet).count()
            for bundle in latest
            for sheet in bundle.sheets
        ]

    for num_rows, previous_counts in [(1, []), (2, [1, 1]), (3, [2, 2])]:
        with stopped_at(bundles, "write_table", call=2):
            publish(9)
        assert get_published_row_counts() == previous_counts
        publish(num_rows)
    assert get_published_row_counts() == [3, 3]


@pytest.mark.parametrize("job", [jobs.creative_review_publish, jobs.daily_review_run])
def test_published_plans_support_regex_matching(spark, tables, output, job):
    sends = [make_losing_send(creative_type="CC7+B")]
    plans = [make_plan(creative_type="CC77B"), make_plan(creative_type="CC7+B")]
    exports = make_export_lines({"send_log (1).csv": sends})
    source = tables(
        sends=sends, send_exports=exports, **LOOKUPS | {"planned_sends": plans}
    )
    job(spark, source, output, regex=True)
    bundle = open_bundle(spark, f"{output}/review_creative_2023-07-31")
    assert collect_rows(bundle.read(spark, "upcoming"), "creative_type") == [("CC77B",)]


@pytest.fixture
def downloaded(tables):
    # The malformed revenue value is synthetic test data.
    downloads = {
        "send_log (9).csv": [make_losing_send(offer_id=9)],
        "send_log (10).csv": [
            make_losing_send(),
            make_losing_send(offer_id=2, revenue="#REF!"),
        ],
    }
    return tables(send_exports=make_export_lines(downloads), **LOOKUPS)


def test_interrupted_daily_run_completes_on_rerun(spark, downloaded, output):
    with stopped_at(bundles, "write_table", call=2):
        jobs.daily_review_run(spark, downloaded, output)
    summary = jobs.daily_review_run(spark, downloaded, output)

    assert collect_rows(summary) == [
        (review, days, "send_log (10).csv", date(2023, 7, 31), 1, -3000)
        for review in ("creative", "offer")
        for days in (14, 30)
    ]
    bundle_names = ["review_creative_2023-07-31", "review_offer_2023-07-31"]
    tables = ["content_catalog_clean", "delivery", "send_log", "send_log_quarantine"]
    assert list_folders(output) == sorted(bundle_names + tables)
    delivery = spark.read.parquet(f"{output}/delivery")
    assert collect_rows(delivery, "path") == [
        (open_bundle(spark, f"{output}/{n}").path,) for n in bundle_names
    ]
    for bundle in get_latest_bundles(spark, output, "review_"):
        assert [bundle.read(spark, sheet).count() for sheet in bundle.sheets] == [
            1,
            1,
            2,
        ]


def test_daily_run_writes_nothing_when_input_column_is_missing(
    spark, downloaded, output
):
    invalid_source = Folder(
        downloaded, headers={"accounts": {"status": "something else"}}
    )
    with pytest.raises(MissingColumnsError, match="status"):
        jobs.daily_review_run(spark, invalid_source, output)
    assert not Path(output).exists()
