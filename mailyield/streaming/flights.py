"""Sessionize sends into flights: periods in which a creative is in continuous use.

Spark's session windows finalize a session once the watermark passes it. Here an arbitrarily late
send may bridge two flights, so flights are stored as intervals and re-merged as sends arrive.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mailyield.functions.dates import day_of
from mailyield.functions.series import preceding_window, consecutive_run_id
from mailyield.operators.flags import CREATIVE_KEYS
from mailyield.operators.joins import union_all
from mailyield.operators.totals import (
    LOSS_MEASURES,
    LOSS_SCHEMA,
    filter_not_null,
    sum_measures,
    add_drop_count,
)
from mailyield.sources import files
from mailyield.sources.keyed import KeyedTable
from mailyield.sources.readers import Source, load_stream
from mailyield.sources.schemas import SENDS
from mailyield.sources.scratch import cached, resolve_output_folder
from mailyield.streaming.runner import AVAILABLE_NOW, Pace, run_streams

FLIGHTS_SCHEMA = f"""
    offer_id bigint, creative_type string,
    first_send_ts timestamp_ntz, last_send_ts timestamp_ntz, {LOSS_SCHEMA}
"""


def _aggregate_intervals(
    df: DataFrame, group_col: str, start_col: str, end_col: str
) -> DataFrame:
    bounds = [
        F.min(start_col).alias("first_send_ts"),
        F.max(end_col).alias("last_send_ts"),
    ]
    return (
        df.groupBy(*CREATIVE_KEYS, group_col)
        .agg(*bounds, *sum_measures(LOSS_MEASURES))
        .drop(group_col)
    )


def build_partial_flights(sends: DataFrame, gap_days: int) -> DataFrame:
    """Pre-aggregate sends into one interval per creative and time bucket of ``gap_days`` days.

    A bucket is too short to contain a gap that ends a flight. The number of intervals to merge is
    bounded by the date range, regardless of how often a creative is mailed.
    """
    bucket = F.floor(F.unix_date(day_of("send_ts")) / gap_days)
    bucketed_df = add_drop_count(
        filter_not_null(sends, "send_ts", *CREATIVE_KEYS)
    ).withColumn("stretch", bucket)
    return _aggregate_intervals(bucketed_df, "stretch", "send_ts", "send_ts")


def merge_flights(intervals: DataFrame, gap_days: int) -> DataFrame:
    """Merge each creative's intervals that overlap or are at most ``gap_days`` apart."""
    window = Window.partitionBy(*CREATIVE_KEYS).orderBy("first_send_ts")
    cutoff_ts = F.max("last_send_ts").over(preceding_window(window)) + timedelta(
        days=gap_days
    )
    sessionized_df = intervals.withColumn(
        "flight", consecutive_run_id(F.col("first_send_ts") <= cutoff_ts, window)
    )
    return _aggregate_intervals(
        sessionized_df, "flight", "first_send_ts", "last_send_ts"
    )


def stream_creative_flights(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    gap_days: int = 14,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Update each creative's flights and their totals as sends arrive.

    A gap longer than ``gap_days`` ends a flight. Each micro-batch replaces the affected creatives'
    flights in ``<output>/live_creative_flights``. Returns that table.
    """
    output = resolve_output_folder(spark, output)
    path = files.join(output, "live_creative_flights")
    flights = KeyedTable(spark, path, FLIGHTS_SCHEMA, CREATIVE_KEYS)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(build_partial_flights(batch_df, gap_days)) as new_flights:
            existing_flights = flights.read(before=batch_id).join(
                new_flights, list(CREATIVE_KEYS), "left_semi"
            )
            flights.upsert(
                merge_flights(union_all([existing_flights, new_flights]), gap_days),
                batch_id,
            )

    sends = load_stream(spark, source, SENDS, pace.files_per_batch)
    input_df = sends.select(
        "send_ts", *CREATIVE_KEYS, "revenue", "delivered", "opportunity_cost"
    )
    run_streams(
        {"live_creative_flights": input_df.writeStream.foreachBatch(process_batch)},
        output,
        pace,
    )
    return flights.read()
