"""Data quality audit for send log rows that reports silently drop, double-count or cannot match."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailyield.functions.dates import month_of
from mailyield.functions.text import digest
from mailyield.operators.joins import join_lookup
from mailyield.operators.lookups import get_offer_status
from mailyield.sources.readers import Source, load_tables
from mailyield.sources.schemas import OFFERS, SENDS

# Failure conditions for row-level checks and for referential checks against the offers table.
_ROW_CHECKS = {
    "no_affiliate": "affiliate_id IS NULL",
    "no_offer": "offer_id IS NULL",
    "no_creative": "creative_type IS NULL",
    "undelivered": "delivered IS NULL OR delivered <= 0",
    "negative_revenue": "revenue < 0",
}
_OFFER_CHECKS = {
    "unknown_offer": "offer_id IS NOT NULL AND is_canceled IS NULL",
    "canceled_offer": "is_canceled",
    "other_vertical": "vertical IS NOT NULL AND is_canceled IS NOT NULL AND is_listed IS NULL",
}
_COUNT_COLUMNS = """
    drops repeated_rows no_affiliate no_offer no_creative
    unknown_offer canceled_offer other_vertical undelivered negative_revenue
""".split()


def audit_sends(sends: DataFrame, offers: DataFrame) -> DataFrame:
    """Count the sends that fail each data quality check, by month.

    The log is scanned once, and duplicates are detected by row hash to avoid shuffling message
    text. Sends are aggregated by month, offer and vertical before joining to the offers, so
    high-volume offers do not skew the joins.
    """
    json_options = {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}
    row_counts = sends.groupBy(
        digest(F.to_json(F.struct(*SENDS.columns), json_options)),
        month_of("send_ts").alias("month"),
        "offer_id",
        "vertical",
        *(F.expr(condition).alias(name) for name, condition in _ROW_CHECKS.items()),
    ).agg(F.count("*").alias("copies"))
    check_counts = row_counts.groupBy("month", "offer_id", "vertical").agg(
        F.sum("copies").alias("drops"),
        F.sum(F.col("copies") - 1).alias("repeated_rows"),
        *(
            F.sum(F.when(F.col(name), F.col("copies"))).alias(name)
            for name in _ROW_CHECKS
        ),
    )
    verticals = offers.select(
        "offer_id", "vertical", F.lit(True).alias("is_listed")
    ).distinct()
    check_counts = join_lookup(check_counts, get_offer_status(offers), ["offer_id"])
    check_counts = join_lookup(
        check_counts, verticals, ["offer_id", "vertical"]
    ).withColumns(
        {
            name: F.when(F.expr(condition), F.col("drops"))
            for name, condition in _OFFER_CHECKS.items()
        }
    )
    send_month = F.coalesce(F.date_format("month", "yyyy-MM"), F.lit("undated"))
    return check_counts.groupBy(send_month.alias("send_month")).agg(
        *(F.zeroifnull(F.sum(name)).alias(name) for name in _COUNT_COLUMNS)
    )


def send_log_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Count the sends per month that reports drop, double-count or cannot match to an offer."""
    return audit_sends(*load_tables(spark, source, SENDS, OFFERS))
