"""Streaming alerts for bookings that use a loss-making creative."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from mailyield.operators.flags import CREATIVE_KEYS, compute_flags, get_flagged_keys
from mailyield.operators.trailing import get_latest_send_ts, filter_upcoming
from mailyield.plans.reviews.upcoming import match_creatives
from mailyield.settings import REVIEW_RULES, LossRules
from mailyield.sources import files
from mailyield.sources.readers import Source, load_tables, load_stream
from mailyield.sources.schemas import OFFERS, PLAN_KEYS, PLANNED_SENDS, SENDS
from mailyield.sources.scratch import materialize, resolve_output_folder
from mailyield.sources.writers import read_table, write_table
from mailyield.streaming.runner import AVAILABLE_NOW, Pace, run_streams

ALERTS_SCHEMA = """
    scheduled_ts timestamp_ntz, dataset string, drop_slot string, campaign_id string,
    creative_type string, matched_creative string, match_count int
"""


def stream_schedule_alerts(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    as_of: datetime | None = None,
    rules: LossRules = REVIEW_RULES,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Emit an alert for each new booking that matches a loss-making creative.

    Flagged creatives are computed once at job start. Each micro-batch's alerts are written as a
    partition of ``<output>/schedule_alerts``. Returns that table.
    """
    output = resolve_output_folder(spark, output)
    path = files.join(output, "schedule_alerts")
    sends, offers = load_tables(spark, source, SENDS, OFFERS)
    flags = compute_flags(
        sends, offers, CREATIVE_KEYS, get_latest_send_ts(sends), rules
    )
    flagged_creatives = materialize(get_flagged_keys(flags, "creative_type"))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        write_table(
            match_creatives(batch_df, flagged_creatives),
            files.join(path, f"batch={batch_id}"),
        )

    bookings = load_stream(spark, source, PLANNED_SENDS, pace.files_per_batch)
    input_df = filter_upcoming(bookings, as_of).select(*PLAN_KEYS, "creative_type")
    run_streams(
        {"schedule_alerts": input_df.writeStream.foreachBatch(process_batch)},
        output,
        pace,
    )
    return read_table(spark, path, ALERTS_SCHEMA).drop("batch")
