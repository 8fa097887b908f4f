"""Tests for header mapping, file formats, CSV exports, the checkpoint directory and the CLI."""

import csv
import json
import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from mailyield import cli, jobs
from mailyield.settings import AS_OF_ENV_VAR, TrendRules
from mailyield.sources.exports import ExportReader, NoExportError
from mailyield.sources.readers import Folder, MissingColumnsError, load
from mailyield.sources.schemas import (
    ACCOUNTS,
    CONTENT_CATALOG,
    OFFERS,
    PLANNED_SENDS,
    SENDS,
)
from mailyield.sources.scratch import materialize, shared_folder
from mailyield.sources.writers import write_table
from mailyield.streaming.runner import Pace
from tests.comparing import collect_rows
from tests.tables import (
    TOMORROW,
    make_account,
    make_losing_send,
    make_offer,
    make_plan,
    send,
)


def write_csv(path: Path, records: list[dict]) -> None:
    path.parent.mkdir(exist_ok=True)
    with path.open("w", newline="", encoding="utf-8") as file:
        writer = csv.DictWriter(file, list(records[0]))
        writer.writeheader()
        writer.writerows(records)


@pytest.mark.parametrize("format", ["parquet", "csv", "json", "orc"])
def test_every_format_round_trips(spark, awkward, tmp_path, format):
    sends_df = load(spark, awkward, SENDS)
    stored_df = write_table(sends_df, str(tmp_path / f"sends.{format}"), format)
    loaded_df = load(spark, Folder(str(tmp_path), format), SENDS)
    assert loaded_df.schema == SENDS.schema
    assert collect_rows(stored_df) == collect_rows(sends_df)
    # CSV input comes from spreadsheets, so empty strings are read as null.
    assert collect_rows(loaded_df) == collect_rows(
        sends_df.replace("", None) if format == "csv" else sends_df
    )


def test_headers_are_renamed_simultaneously(spark, tmp_path):
    row = make_plan(creative_type="Custom", content_type="CC1", offer_id="12.0")
    row["Id (mailers) / No. `2`"] = row.pop("content_type")
    write_csv(tmp_path / "schedule.csv", [{"ignored": "x", **row}])
    headers = {
        "creative_type": "content_type",
        "Id (mailers) / No. `2`": "creative_type",
    }
    source = Folder(
        "unused",
        "csv",
        headers={"planned_sends": headers},
        paths={"planned_sends": str(tmp_path / "schedule.csv")},
    )
    expected = (TOMORROW, "7_S", "Drop 1", "Test", "1-x", 12, "CC1", "Custom")
    assert collect_rows(load(spark, source, PLANNED_SENDS)) == [expected]


def test_float_ids_are_normalized_to_integers(spark, tmp_path):
    ids = [12345678.0, float("nan")]
    offers = [dict.fromkeys(OFFERS.columns, "") | {"offer_id": value} for value in ids]
    accounts = [make_account(revenue_pub_id=value) for value in ids]
    pq.write_table(pa.Table.from_pylist(offers), tmp_path / "offers.parquet")
    pq.write_table(pa.Table.from_pylist(accounts), tmp_path / "accounts.parquet")
    assert collect_rows(load(spark, tmp_path, OFFERS), "offer_id") == [
        (None,),
        (12345678,),
    ]
    assert collect_rows(load(spark, tmp_path, ACCOUNTS), "revenue_pub_id") == [
        (None,),
        ("12345678",),
    ]


def test_parses_custom_timestamp_format(spark, tmp_path):
    write_csv(
        tmp_path / "sends.csv", [send(send_ts="7/4/2023", message="", revenue="NaN")]
    )
    source = Folder(str(tmp_path), "csv", timestamp_format="M/d/yyyy")
    assert collect_rows(load(spark, source, SENDS), "send_ts", "revenue") == [
        (datetime(2023, 7, 4), None)
    ]


# The malformed values are synthetic test data.
@pytest.mark.parametrize(
    "cell", [{"send_ts": "pending"}, {"offer_id": "1.5"}, {"revenue": "$1"}]
)
@pytest.mark.parametrize("ansi", ["true", "false"])
def test_invalid_cast_raises(spark, configured, tmp_path, cell, ansi):
    write_csv(tmp_path / "sends.csv", [send(message="", **cell)])
    with configured({"spark.sql.ansi.enabled": ansi}), pytest.raises(
        Exception, match="is not a"
    ):
        load(spark, Folder(str(tmp_path), "csv"), SENDS).collect()


def test_csv_part_with_different_column_order_raises(spark, tmp_path):
    write_csv(tmp_path / "accounts.csv" / "a.csv", [make_account()])
    write_csv(
        tmp_path / "accounts.csv" / "b.csv", [dict(reversed(make_account().items()))]
    )
    with pytest.raises(Exception, match="header does not conform"):
        load(spark, Folder(str(tmp_path), "csv"), ACCOUNTS).collect()


def test_error_names_missing_column(spark, tmp_path):
    pq.write_table(pa.Table.from_pylist([make_offer()]), tmp_path / "offers.parquet")
    with pytest.raises(MissingColumnsError, match="advertiser_name"):
        load(spark, tmp_path, OFFERS)


def test_latest_export_has_highest_number(spark, tmp_path):
    for name in [
        "log.csv",
        "other (99).csv",
        "log (011).csv",
        "log (12).csv.part",
        "log (x).csv",
    ]:
        (tmp_path / name).touch()
    with pytest.raises(NoExportError):
        ExportReader(spark, tmp_path, prefix="log").newest()
    for name in ["log (2).csv", "log (9).csv", "log (10).csv"]:
        (tmp_path / name).touch()
    assert ExportReader(spark, tmp_path, prefix="log").newest() == "log (10).csv"


def test_csv_export_is_read_by_header_and_invalid_rows_are_quarantined(
    spark, tmp_path, output
):
    message = ' Größe, "quoted"\nand a \\ on a second line '
    # The malformed values are synthetic test data.
    rows = [
        send(message=message, offer_id="12.0", send_ts="2023-07-01"),
        send(message="", send_ts="2023-02-30", clicks="1e5"),
        send(message="", revenue=""),
    ]
    reordered = [{"": "unnamed", **dict(reversed(row.items()))} for row in rows]
    write_csv(tmp_path / "send_log (3).csv", reordered)
    log_df = jobs.latest_export_load(spark, tmp_path, output)

    assert collect_rows(
        log_df, "line_id", "send_ts", "offer_id", "message", "revenue"
    ) == [
        (1, datetime(2023, 7, 1), 12, message, Decimal(50)),
        (3, rows[2]["send_ts"], 1, None, None),
    ]
    quarantine_df = spark.read.parquet(f"{output}/send_log_quarantine")
    expected = [(2, "1e5", ["send_ts", "clicks"])]
    assert (
        collect_rows(quarantine_df, "line_id", "clicks", "failing_columns") == expected
    )
    failures_df = jobs.export_validation(spark, tmp_path).filter("bad_cells > 0")
    assert collect_rows(failures_df, "column_name", "first_bad_line") == [
        ("clicks", 2),
        ("send_ts", 2),
    ]


@pytest.fixture
def in_small_blocks(configured):
    """Split every export into blocks smaller than some of its fields."""
    with configured({"spark.sql.files.maxPartitionBytes": "500"}):
        yield


@pytest.mark.parametrize(
    ("line_end", "encoding"), [("\r\n", "utf-8-sig"), ("\n", "utf-8")]
)
def test_large_export_is_read_in_blocks(
    spark, in_small_blocks, tmp_path, line_end, encoding
):
    rng = random.Random(1)
    tokens = ['"', ",", "\n", "\n\n", " ", "é🌱", "\\", "word"]
    lengths = rng.choices([0, 1, 5, 400], k=120)
    messages = ["".join(rng.choices(tokens, k=length)) for length in lengths]
    with (tmp_path / "send_log (1).csv").open(
        "w", newline="", encoding=encoding
    ) as file:
        writer = csv.writer(file, lineterminator=line_end)
        writer.writerow([*send(), "Text. (as `typed`)"])
        for message in messages:
            writer.writerow([*send().values(), message])
            file.write(rng.choice(["", "", line_end]))

    source = Folder(
        str(tmp_path), headers={"send_exports": {"Text. (as `typed`)": "message"}}
    )
    lines_df = ExportReader(spark, source).lines("send_log (1).csv")
    assert not any(path.endswith(".csv") for path in lines_df.inputFiles())
    expected = [
        (line_id, "10", text or None) for line_id, text in enumerate(messages, start=1)
    ]
    assert collect_rows(lines_df, "line_id", "opportunity_cost", "message") == expected


def test_unescaped_quote_in_large_export_drops_no_rows(
    spark, in_small_blocks, tmp_path
):
    messages = ['a 5" screen', "plain", 'a 7" screen']
    rows = [
        [*send(), "message"],
        *([*send().values(), message] for message in messages),
    ]
    text = "\n".join(",".join(map(str, row)) for row in rows)
    (tmp_path / "send_log (1).csv").write_text(text)
    log_df = jobs.latest_export_load(spark, tmp_path)
    assert collect_rows(log_df, "line_id", "message") == list(
        enumerate(messages, start=1)
    )


def test_export_with_missing_column_raises(spark, tmp_path):
    write_csv(tmp_path / "send_log (1).csv", [send()])
    with pytest.raises(MissingColumnsError, match="message"):
        jobs.latest_export_load(spark, tmp_path)


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    materialized_df = materialize(spark.range(3))
    assert materialized_df.count() == 3
    assert all(checkpoint_dir in path for path in materialized_df.inputFiles())


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_cli_runs_job_with_options(spark, tables, output, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    source = tables(
        sends=[make_losing_send()],
        accounts=[make_account()],
        planned_sends=[make_plan()],
    )
    rules = json.dumps({"cost_limits": {"7": -100}})
    options = ["--output", output, "--output-format", "csv", "--as-of", "2023-08-01"]
    cli.main(["offer_review_publish", source, *options, "--rules", rules])

    report_dir = "review_offer_2023-07-31/a"
    for table in (
        f"{report_dir}/flagged_7_days",
        f"{report_dir}/upcoming",
        "results/offer_review_publish",
    ):
        assert spark.read.csv(f"{output}/{table}", header=True).count() == 1

    cli.main(
        ["latest_reports", output, "--sheet", "flagged_7_days", "--output", output]
    )
    reports_df = spark.read.parquet(f"{output}/results/latest_reports")
    assert collect_rows(reports_df, "recency", "offer_id", "revenue") == [
        (1, 1, "$5.00")
    ]


def test_stored_catalog_preserves_extra_columns(spark, tmp_path, output):
    row = dict.fromkeys(CONTENT_CATALOG.columns, "12345678") | {"Writer (No. 1)": "Ann"}
    pq.write_table(pa.Table.from_pylist([row]), tmp_path / "content_catalog.parquet")
    result_df = jobs.content_catalog_clean(spark, tmp_path, output)
    assert result_df.columns == [*CONTENT_CATALOG.columns, "content_pitch"]
    stored_df = spark.read.parquet(f"{output}/content_catalog_clean")
    assert stored_df.columns == [*row, "content_pitch"]


def test_job_as_of_defaults_to_current_time(spark, tables, monkeypatch):
    monkeypatch.delenv(AS_OF_ENV_VAR)
    past_ts, future_ts = (datetime.now() + timedelta(hours=hours) for hours in (-1, 1))
    source = tables(
        planned_sends=[
            make_plan(scheduled_ts=past_ts),
            make_plan(scheduled_ts=future_ts),
        ]
    )
    assert collect_rows(
        jobs.upcoming_creative_regex_match(spark, source), "scheduled_ts"
    ) == [(future_ts,)]


def test_cli_as_of_defaults_to_current_time(monkeypatch):
    monkeypatch.delenv(AS_OF_ENV_VAR)
    args = cli.build_parser().parse_args(["schedule_audit", "folder"])
    assert abs((datetime.now() - args.as_of).total_seconds()) < 60


@pytest.mark.parametrize(
    ("job", "option", "values", "expected"),
    [
        (
            "stream_offer_flags",
            "pace",
            ['{"every": "5 minutes"}'],
            Pace(every="5 minutes"),
        ),
        ("affiliate_health_report", "overrides", ['{"S_7": "b"}'], {"S_7": "b"}),
        (
            "affiliate_health_report",
            "rules",
            ['{"since": "2021-02-01"}'],
            TrendRules(since=date(2021, 2, 1)),
        ),
        ("loss_limit_backtest", "cost_limits", ["-100", "-2.5"], [-100, -2.5]),
        ("offer_loss_early_warning", "live", [], True),
    ],
)
def test_cli_parses_each_option_type(job, option, values, expected):
    argv = [job, "folder", "--output", "out", "--" + option.replace("_", "-"), *values]
    assert getattr(cli.build_parser().parse_args(argv), option) == expected


@pytest.mark.parametrize("job", [[], *([name] for name in cli.COMMANDS)], ids=str)
def test_cli_prints_help(job, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main([*job, "--help"])
    assert "usage: mailyield" in capsys.readouterr().out
