"""Tests that compare job output on a small example dataset with hand-calculated results."""

from datetime import date

import pytest

from mailyield import jobs
from tests.comparing import collect_rows
from tests.tables import (
    make_account,
    ago,
    make_export_lines,
    make_losing_send,
    make_offer,
    make_plan,
    send,
)

MAY, JUNE, JULY, AUGUST = (date(2023, month, 1) for month in (5, 6, 7, 8))
NO_DROPS = "No drops in last 30 days."

# Affiliate a earns 100 in May, 200 in June and 165 in July. Offer 1 loses money with creative CC1.
EXAMPLE_TABLES = {
    "sends": [
        send(send_ts=ago(70), revenue=100),
        send(send_ts=ago(40), revenue=200, creative_type="1234567"),
        send(send_ts=ago(20), offer_id=2, creative_type="HTML", vertical="Solar"),
        send(send_ts=ago(20), offer_id=2, creative_type="HTML", vertical="Solar"),
        make_losing_send(send_ts=ago(2)),
        send(
            send_ts=ago(1), offer_id=3, creative_type=None, revenue=10, delivered=1000
        ),
        send(
            dp_pub="S_8", offer_id=2, creative_type="HTML", vertical="Solar", clicks=400
        ),
    ],
    "offers": [
        make_offer(advertiser_name="Acme", delayed_reporting="Yes"),
        make_offer(offer_id=2, vertical="Solar"),
        *[make_offer(offer_id=3)] * 2,
        make_offer(offer_id=4, operational_status="Canceled"),
    ],
    "accounts": [
        make_account(),
        make_account(source_code=None, dp_pub="S_9"),
        make_account(status="RETIRED"),
    ],
    "planned_sends": [
        *(make_plan(drop_slot=f"Drop {slot}") for slot in (1, 2, 3)),
        make_plan(drop_slot="Drop 4", offer_id=4),
    ],
    "content_catalog": [
        dict(
            reporting_content_id="1234567-b",
            pitch_resolution="Urgency",
            offer_ids="1, 2",
        ),
        dict(reporting_content_id="7654321", type_pitch="Savings", offer_ids="1.4"),
    ],
    "send_exports": make_export_lines(
        {
            "send_log (1).csv": [
                send(send_ts=ago(8)),
                send(revenue=20),
                send(offer_id=2),
            ],
            "send_log (2).csv": [
                send(send_ts=ago(8)),
                send(revenue=80),
                send(offer_id=3),
            ],
        }
    ),
}


def test_lookup_tables_are_written_with_join_keys(spark, tables, output):
    jobs.lookup_tables_load(spark, tables(**EXAMPLE_TABLES), output)
    join_keys = {
        "offers": "offer_id",
        "accounts": "dataset",
        "content_catalog": "content_id",
    }
    stored_keys = [
        collect_rows(spark.read.parquet(f"{output}/lookups/{name}"), join_keys[name])
        for name in join_keys
    ]
    assert stored_keys == [
        [(1,), (2,), (3,), (3,)],
        [(None,), ("7_S",)],
        [("1234567",), ("7654321",)],
    ]


def test_repair_normalizes_ids_and_labels_and_logs_each_change(spark, tables, output):
    sends = [
        *[send(send_ts=ago(2), affiliate_id="12.0")] * 2,
        send(send_ts=ago(2), affiliate_id="9", creative_type=" cc1 "),
        send(send_ts=ago(2), affiliate_id=None, vertical=" "),
        send(send_ts=ago(3), affiliate_id=None),
        send(send_ts=None, affiliate_id=None, dp_pub="own"),
    ]
    source = tables(
        sends=sends, affiliate_overrides=[{"dp_pub": "own", "affiliate_id": "5.0"}]
    )
    repaired_df = jobs.send_log_repair(spark, source, output)
    assert collect_rows(
        repaired_df, "affiliate_id", "creative_type", "vertical", "copies", "repaired"
    ) == [
        (None, "CC1", "Pets", 1, False),
        ("12", "CC1", None, 1, True),
        ("12", "CC1", "Pets", 2, True),
        ("5.0", "CC1", "Pets", 1, True),
        ("9", "CC1", "Pets", 1, True),
    ]
    assert collect_rows(
        spark.read.parquet(f"{output}/send_log_changes"), "column_name", "old", "new"
    ) == [
        ("affiliate_id", None, "12"),
        ("affiliate_id", None, "5.0"),
        ("affiliate_id", "12.0", "12"),
        ("creative_type", " cc1 ", "CC1"),
        ("vertical", " ", None),
    ]
