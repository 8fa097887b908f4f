"""Generate small random tables with a high density of edge cases.

Keys have low cardinality to force collisions, timestamps fall on or near window boundaries, and
amounts fall on thresholds. All values, including the malformed cells, are synthetic.
"""

import random
from datetime import datetime, timedelta

from tests.tables import NOW, ago, make_export_lines

OFFER_IDS = list(range(1, 15))
LISTS = [f"S_{number}" for number in range(1, 8)]
CREATIVES = [
    "CC1",
    "CC12",
    "cc1",
    "CC7+B",
    "CC3 (b)",
    "1000001",
    "1000001 ",
    "é🌱00002",
    "ｚ",
]
VERTICALS = ["Pets", "pets", "Solar", "(none)", "(all)", "", "Café"]
MESSAGES = [
    "main",
    "DKIM pool",
    "non-dkim",
    "reDkim\nsecond line",
    "ＤＫＩＭ",
    "D-KIM",
    "",
]
AGES_IN_DAYS = [
    0,
    1,
    3,
    7,
    13,
    14,
    15,
    21,
    28,
    30,
    31,
    35,
    44,
    60,
    90,
    120,
    150,
    200,
    365,
    366,
    576,
    600,
]
ID_LISTS = [
    *[
        "1",
        "2",
        "1,2",
        "2.3",
        "3, 4",
        ",5,",
        "6,6",
        "7.0",
        "008",
        "9;10",
        "TBD",
        "",
        "11,99",
    ],
    *["99,12", "1\n", "\t2", "٣", "-4", "+5", "9" * 20, "0" * 20 + "9"],
]
MALFORMED_CELLS = {
    "send_ts": [
        *[
            "2023-02-30",
            "2023-7-1",
            "2023-07-01 24:00:00",
            "2023-07-01T10:00:00",
            "0000-01-01",
        ],
        *["2023-07-01 10:00:60", "2023-07-01 10:00", "2023-07-01\n", "07/15/2023", ""],
    ],
    "offer_id": [" 1", "1.00", "1.0", "+1", "١", "9" * 19, "007", ""],
    "delivered": ["1e5", "-", "12,400", "5\n", "-40", ""],
    "revenue": ["NaN", "$1.50", "1.", ".5", "1.00001", "1" * 15, "-0.5", ""],
    "dp_pub": ["", " "],
}


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate rows for every input table, keyed by table name."""
    rng = random.Random(seed)

    def generate_rows(count: int, **choices: list) -> list[dict]:
        rows = [
            {
                column: rng.choice(choices[column])
                for column in choices
                if rng.random() > 0.07
            }
            for _ in range(count)
        ]
        return rows + rng.sample(rows, count // 10)

    def generate_sends(count: int, ages: list[int]) -> list[dict]:
        offsets = [{}, {}, {"microseconds": 1}, {"hours": 18}, {"hours": 19}]
        return generate_rows(
            count,
            send_ts=[ago(days, **offset) for days in ages for offset in offsets],
            affiliate_id=["7", "7.0", "8", "", *map(str, range(20, 45))],
            dp_pub=LISTS,
            offer_id=[1] * 6 + OFFER_IDS,
            creative_type=["CC1"] * 4 + CREATIVES,
            vertical=VERTICALS,
            message=MESSAGES,
            revenue=[0, 0, 0, -5, -0.001, 0.125, 2.675, 10, 95, 100],
            delivered=[0, 0, 1000, 10_000, 100_000],
            opens=[0, 0, 300],
            clicks=[0, 0, 7, 50, -1],
            opportunity_cost=[0, 500, -500, -1000, -1000.005, -2500],
        )

    def generate_export_rows(count: int, ages: list[int]) -> list[dict]:
        rows = generate_sends(count, ages)
        malformed = [
            (column, cell)
            for column, cells in MALFORMED_CELLS.items()
            for cell in cells
        ]
        return rows + [rng.choice(rows) | {column: cell} for column, cell in malformed]

    older_export = generate_export_rows(150, AGES_IN_DAYS[3:-2])
    scheduled_times = [
        NOW + timedelta(hours=hours) for hours in (0, 0, 5, 24, 100, -9, -1e-6)
    ]
    return {
        "sends": generate_sends(700, AGES_IN_DAYS),
        "send_exports": make_export_lines(
            {
                "send_log (9).csv": older_export,
                "send_log (10).csv": older_export[:60]
                + generate_export_rows(150, AGES_IN_DAYS[:-6]),
                "send_log (2).csv": generate_export_rows(30, AGES_IN_DAYS[-7:]),
                "send_log (011).csv": generate_export_rows(5, AGES_IN_DAYS),
                "send_log (12).csv.bak": generate_export_rows(5, AGES_IN_DAYS),
                "send_log.csv": generate_sends(5, AGES_IN_DAYS),
                "other_send_log (99).csv": generate_sends(5, AGES_IN_DAYS),
            }
        ),
        "planned_sends": generate_rows(
            250,
            scheduled_ts=[
                *scheduled_times,
                ago(0),
                ago(3),
                ago(14, hours=1),
                datetime(2023, 7, 1, 20),
            ],
            dataset=[*(f"{number}_S" for number in range(1, 9)), "nan_S"],
            drop_slot=["Drop 1", "Drop 2", "Drop 3"],
            send_strategy=["Test", ""],
            campaign_id=["1-a", "1", "01-a", "1 -a", "2-b-c", "3-", "-4", "5-x", ""],
            offer_id=[1] * 6 + OFFER_IDS,
            creative_type=[
                *CREATIVES,
                "CC1 v2",
                "CC77B",
                "CC3 b",
                "x" * 900 + "CC12",
                "",
                "CC",
            ],
            content_type=["Custom", "Template"],
        ),
        "offers": generate_rows(
            20,
            offer_id=OFFER_IDS[:-2],
            offer_name=["One", 'Two, "quoted"\nand broken'],
            account_rep=["rep a", "rep b"],
            payout_type=["CPM", "CPM", "CPA", "CPC", "cpm", "CPM "],
            vertical=[*VERTICALS[:4], "Unmailed"],
            advertiser_name=["🌱", "ｚ", "(none)", "Zed"],
            delayed_reporting=["Yes", "No"],
            operational_status=[
                "Live",
                "Live",
                "Canceled",
                "Canceled",
                "Cancelled",
                "canceled",
            ],
        ),
        "accounts": [
            {
                "revenue_pub_id": "1",
                "dp_pub": "S_1",
                "status": "PRIMARY",
                "analyst": "no source",
            },
            *generate_rows(
                16,
                revenue_pub_id=["1.0", "2", "3.0.1", "4.0", "5.0", "6", ".0"],
                source_code=["S"],
                dp_pub=LISTS,
                status=["PRIMARY"] * 5 + ["Primary", "PRIMARY ", "PAUSED"],
                analyst=["ana", "both"],
                emailer=["emi", "both"],
            ),
        ],
        "content_catalog": generate_rows(
            70,
            reporting_content_id=[
                "1000001",
                "1000001.0",
                " 1000001",
                "é🌱00002-b",
                "CC1",
                "9",
                "",
            ],
            type_pitch=["Question", "", None],
            pitch_resolution=["Story", "Question"],
            offer_ids=ID_LISTS,
        ),
        "affiliate_overrides": [
            {"dp_pub": "S_1", "affiliate_id": "own"},
            {"dp_pub": "S_2", "affiliate_id": "8"},
        ],
    }
