"""Input table schemas. Sources enforce no constraints, so nulls and duplicates may occur anywhere."""

from dataclasses import dataclass

from pyspark.sql.types import (
    DataType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
LONG = LongType()
TIMESTAMP = TimestampNTZType()
# Use decimals for money so that sums do not depend on how the rows are partitioned.
MONEY = DecimalType(18, 4)


@dataclass(frozen=True)
class Table:
    """An input table's name, declared schema and optional date partition columns."""

    name: str
    schema: StructType
    date_partitions: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        """The column names in schema order."""
        return self.schema.fieldNames()


def _define_table(name: str, /, *date_partitions: str, **columns: DataType) -> Table:
    schema = StructType([StructField(*column) for column in columns.items()])
    return Table(name, schema, date_partitions)


# One row per past mailing (a "drop"). ``dp_pub`` identifies the mailing list. A large log should
# be partitioned by ``send_date`` (the date of ``send_ts``) or ``send_month`` (the first day of
# its month), so that trailing windows benefit from partition pruning.
SENDS = _define_table(
    "sends",
    "send_date",
    "send_month",
    send_ts=TIMESTAMP,
    affiliate_id=TEXT,
    dp_pub=TEXT,
    offer_id=LONG,
    creative_type=TEXT,
    vertical=TEXT,
    message=TEXT,
    revenue=MONEY,
    delivered=LONG,
    opens=LONG,
    clicks=LONG,
    opportunity_cost=MONEY,
)

# One row per line of a downloaded send log export, with every cell as a string.
SEND_EXPORTS = _define_table(
    "send_exports", line_id=LONG, file_name=TEXT, **dict.fromkeys(SENDS.columns, TEXT)
)

# The schedule: one row per planned mailing. ``dataset`` identifies the mailing list.
PLANNED_SENDS = _define_table(
    "planned_sends",
    scheduled_ts=TIMESTAMP,
    dataset=TEXT,
    drop_slot=TEXT,
    send_strategy=TEXT,
    campaign_id=TEXT,
    offer_id=LONG,
    creative_type=TEXT,
    content_type=TEXT,
)

# The business key of a planned mailing. It is not unique.
PLAN_KEYS = ("scheduled_ts", "dataset", "drop_slot", "campaign_id")

# Normally one row per offer.
OFFERS = _define_table(
    "offers",
    offer_id=LONG,
    offer_name=TEXT,
    account_rep=TEXT,
    payout_type=TEXT,
    vertical=TEXT,
    advertiser_name=TEXT,
    delayed_reporting=TEXT,
    operational_status=TEXT,
)

# One row per list and mailing account.
ACCOUNTS = _define_table(
    "accounts",
    revenue_pub_id=TEXT,
    source_code=TEXT,
    dp_pub=TEXT,
    status=TEXT,
    analyst=TEXT,
    emailer=TEXT,
)

# Normally one row per custom content item.
CONTENT_CATALOG = _define_table(
    "content_catalog",
    reporting_content_id=TEXT,
    type_pitch=TEXT,
    pitch_resolution=TEXT,
    offer_ids=TEXT,
)

# Configuration table: one row per list that is reported under its own affiliate id.
AFFILIATE_OVERRIDES = _define_table(
    "affiliate_overrides", dp_pub=TEXT, affiliate_id=TEXT
)

TABLES = (
    SENDS,
    SEND_EXPORTS,
    PLANNED_SENDS,
    OFFERS,
    ACCOUNTS,
    CONTENT_CATALOG,
    AFFILIATE_OVERRIDES,
)
