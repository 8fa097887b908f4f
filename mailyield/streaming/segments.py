"""eCPM and CTR of DKIM and production mail per payout type, over two-week sliding windows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailyield.functions.dates import day_of
from mailyield.functions.rates import ctr, ecpm
from mailyield.functions.text import is_dkim
from mailyield.operators.joins import join_stream_lookup
from mailyield.operators.lookups import get_active_offers
from mailyield.operators.totals import (
    RATE_MEASURES,
    filter_not_null,
    sum_measures,
    add_drop_count,
)
from mailyield.settings import NONE_LABEL
from mailyield.sources import files
from mailyield.sources.keyed import KeyedTable
from mailyield.sources.readers import Source, load, load_stream
from mailyield.sources.schemas import OFFERS, SENDS
from mailyield.sources.scratch import resolve_output_folder
from mailyield.streaming.runner import AVAILABLE_NOW, Pace, run_streams

WINDOW_KEYS = ("window_start", "payout_type", "is_dkim")
WINDOWS_SCHEMA = """
    window_start date, payout_type string, is_dkim boolean,
    drops bigint, revenue decimal(28,4), delivered bigint, ecpm double, ctr double
"""


def aggregate_segment_windows(sends: DataFrame, offers: DataFrame) -> DataFrame:
    """Compute totals and rates per payout type and segment in 14-day windows starting each Monday.

    When streaming, state grows by only one row per week, payout type and segment.
    """
    payout_types = (
        get_active_offers(offers)
        .groupBy("offer_id")
        .agg(F.min("payout_type").alias("payout_type"))
    )
    flagged_sends = add_drop_count(filter_not_null(sends, "send_ts")).withColumn(
        "is_dkim", is_dkim()
    )
    # Spark aligns windows to 1 January 1970, so a four-day offset starts them on Mondays.
    sliding_window = F.window(
        "send_ts", "14 days", slideDuration="7 days", startTime="4 days"
    )
    return (
        join_stream_lookup(flagged_sends, payout_types, ["offer_id"])
        .fillna({"payout_type": NONE_LABEL})
        .groupBy(sliding_window, "payout_type", "is_dkim")
        .agg(*sum_measures(RATE_MEASURES))
        .withColumns(
            {"window_start": day_of("window.start"), "ecpm": ecpm(), "ctr": ctr()}
        )
    )


def stream_payout_segment_windows(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    pace: Pace = AVAILABLE_NOW
) -> DataFrame:
    """Monitor eCPM and CTR of DKIM and production mail per payout type as sends arrive.

    Upserts the windows updated by each micro-batch into ``<output>/live_segment_windows``
    and returns that table.
    """
    output = resolve_output_folder(spark, output)
    path = files.join(output, "live_segment_windows")
    table = KeyedTable(spark, path, WINDOWS_SCHEMA, WINDOW_KEYS)
    sends = load_stream(spark, source, SENDS, pace.files_per_batch)
    writer = aggregate_segment_windows(
        sends, load(spark, source, OFFERS)
    ).writeStream.outputMode("update")
    run_streams(
        {"live_segment_windows": writer.foreachBatch(table.upsert)}, output, pace
    )
    return table.read()
