"""Helpers for building small input tables. All values are synthetic test data."""

from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from mailyield.sources import schemas

TABLES = {table.name: table for table in schemas.TABLES}
LATEST_SEND_TS = datetime(2023, 7, 31, 18)
NOW = datetime(2023, 8, 1, 9)
TOMORROW = datetime(2023, 8, 2, 10)


def ago(days: float = 0, **more: float) -> datetime:
    """Return the latest send timestamp minus the given interval."""
    return LATEST_SEND_TS - timedelta(days, **more)


def send(**changes) -> dict:
    """Build a high-revenue send record."""
    defaults = dict(
        send_ts=LATEST_SEND_TS,
        affiliate_id="a",
        dp_pub="S_7",
        offer_id=1,
        creative_type="CC1",
        vertical="Pets",
        revenue=50,
        delivered=10_000,
        opens=1_000,
        clicks=100,
        opportunity_cost=10,
    )
    return defaults | changes


def make_losing_send(**changes) -> dict:
    """Build a send record that alone gets its offer and creative flagged in both windows."""
    return send(revenue=5, opportunity_cost=-3000) | changes


def make_offer(**changes) -> dict:
    """Build a live, non-exempt offer record."""
    defaults = dict(
        offer_id=1,
        offer_name="One",
        account_rep="rep",
        payout_type="CPA",
        vertical="Pets",
        operational_status="Live",
    )
    return defaults | changes


def make_account(**changes) -> dict:
    """Build the primary account record for the default mailing list."""
    defaults = dict(
        revenue_pub_id="7.0",
        source_code="S",
        dp_pub="S_7",
        status="PRIMARY",
        analyst="analyst",
        emailer="emailer",
    )
    return defaults | changes


def make_plan(**changes) -> dict:
    """Build an upcoming mailing record for the default creative and mailing list."""
    defaults = dict(
        scheduled_ts=TOMORROW,
        dataset="7_S",
        drop_slot="Drop 1",
        send_strategy="Test",
        campaign_id="1-x",
        offer_id=1,
        creative_type="CC1",
        content_type="Advertiser",
    )
    return defaults | changes


def make_export_lines(sends_by_file: dict[str, list[dict]]) -> list[dict]:
    """Build ``send_exports`` rows from a mapping of file names to send records."""
    file_rows = [
        (file_name, row) for file_name, sends in sends_by_file.items() for row in sends
    ]
    return [
        {key: str(value) for key, value in row.items() if value is not None}
        | {"line_id": line_id, "file_name": file_name}
        for line_id, (file_name, row) in enumerate(file_rows, start=1)
    ]


def write_rows(path: Path, table_name: str, rows: list[dict]) -> None:
    """Write rows to one Parquet file using the table's schema; missing columns are null."""
    schema = TABLES[table_name].schema
    money_columns = [field.name for field in schema if field.dataType == schemas.MONEY]
    decimal_rows = [
        row
        | {
            name: Decimal(str(row[name]))
            for name in money_columns
            if row.get(name) is not None
        }
        for row in rows
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(decimal_rows, to_arrow_schema(schema)), path)


def write_tables(base_dir: Path, **rows: list[dict]) -> str:
    """Write each input table as a directory with one part file, so tests can append more."""
    for name in TABLES:
        write_rows(
            base_dir / f"{name}.parquet" / "part-0.parquet", name, rows.get(name, [])
        )
    return str(base_dir)
