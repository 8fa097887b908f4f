"""Incrementally update the flags for loss-making offers as the trailing windows advance.

Windows end at the latest send timestamp seen, so they can start partway through a day. Full days
are read from daily totals, and only a window's start date is read from per-timestamp totals. A
micro-batch therefore never rescans a whole window of sends.
"""

from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailyield.functions.dates import calendar_day
from mailyield.functions.rates import ecpm
from mailyield.operators.flags import OFFER_KEYS, compute_flags
from mailyield.operators.joins import union_all
from mailyield.operators.totals import (
    LOSS_MEASURES,
    LOSS_SCHEMA,
    sum_measures,
    aggregate_measures,
)
from mailyield.operators.trailing import (
    get_latest_send_ts,
    filter_trailing_window,
    add_send_date,
)
from mailyield.settings import REVIEW_RULES, LossRules
from mailyield.sources import files
from mailyield.sources.keyed import KeyedTable
from mailyield.sources.readers import Source, load, load_stream
from mailyield.sources.schemas import OFFERS, SENDS
from mailyield.sources.scratch import cached, resolve_output_folder
from mailyield.sources.writers import (
    overwrite_partitions,
    read_table,
    count_rows_by_date,
)
from mailyield.streaming.runner import AVAILABLE_NOW, Pace, run_streams

TIMESTAMP_TOTALS_SCHEMA = f"offer_id bigint, send_ts timestamp_ntz, {LOSS_SCHEMA}"
# In daily totals, ``send_ts`` is the offer's latest send timestamp on that day.
DAILY_TOTALS_SCHEMA = f"{TIMESTAMP_TOTALS_SCHEMA}, send_date date"
FLAGS_SCHEMA = f"window_days int, offer_id bigint, {LOSS_SCHEMA}, ecpm double"


@dataclass(frozen=True)
class _FlagStateManager:
    offers: DataFrame
    rules: LossRules
    moments_path: str
    moment_folders: files.ManagedFolders
    days: KeyedTable
    flags: KeyedTable

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        previous_totals = self.days.read(before=batch_id)
        window_end = get_latest_send_ts(
            union_all([batch_df.select("send_ts"), previous_totals.select("send_ts")])
        )
        if window_end is not None:
            self._store_totals(batch_df, previous_totals, window_end, batch_id)
            self.flags.replace(self._current_flags(window_end), batch_id)

    def _store_totals(
        self,
        batch_df: DataFrame,
        previous_totals: DataFrame,
        window_end: datetime,
        batch_id: int,
    ) -> None:
        """Store totals for the longest window only, since ``window_end`` never moves backwards.

        Sends with a null offer id are retained, since one of them may determine ``window_end``.
        """
        max_window_days = max(self.rules.windows)
        recent_sends = filter_trailing_window(batch_df, window_end, max_window_days)
        timestamp_totals = aggregate_measures(
            recent_sends, [*OFFER_KEYS, "send_ts"], LOSS_MEASURES, keep_null_keys=True
        )
        with cached(add_send_date(timestamp_totals)) as batch_totals:
            output_df = batch_totals.hint("rebalance", "send_date").withColumn(
                "batch", F.lit(batch_id)
            )
            for day in count_rows_by_date(batch_totals, "send_date"):
                self.moment_folders.claim(self._folder_of(day), day)
            overwrite_partitions(output_df, self.moments_path, "send_date", "batch")
            daily_totals = (
                union_all(
                    [
                        filter_trailing_window(
                            previous_totals, window_end, max_window_days
                        ),
                        batch_totals,
                    ]
                )
                .groupBy(*OFFER_KEYS, "send_date")
                .agg(F.max("send_ts").alias("send_ts"), *sum_measures(LOSS_MEASURES))
            )
            self.days.replace(daily_totals, batch_id)
        self.moment_folders.remove_before(
            (window_end - timedelta(days=max_window_days)).date()
        )

    def _current_flags(self, window_end: datetime) -> DataFrame:
        start_dates = [
            (window_end - timedelta(days=days)).date() for days in self.rules.windows
        ]
        daily_totals = self.days.read().filter(
            ~F.col("send_date").isin(*map(calendar_day, start_dates))
        )
        totals = union_all([daily_totals, *map(self._moments_on, start_dates)])
        return compute_flags(
            totals, self.offers, OFFER_KEYS, window_end, self.rules
        ).withColumn("ecpm", ecpm())

    def _moments_on(self, day: date) -> DataFrame:
        timestamp_totals = read_table(
            self.days.spark, self._folder_of(day), TIMESTAMP_TOTALS_SCHEMA
        )
        return add_send_date(timestamp_totals.drop("batch"))

    def _folder_of(self, day: date) -> str:
        return files.join(self.moments_path, f"send_date={day}")


def stream_offer_flags(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    rules: LossRules = REVIEW_RULES,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Update the flags for loss-making offers as sends arrive.

    After each micro-batch, ``<output>/live_offer_flags`` contains only the active flags.
    Returns that table.
    """
    output = resolve_output_folder(spark, output)
    daily_totals_path = files.join(output, "live_offer_days")
    flags_path = files.join(output, "live_offer_flags")
    state_manager = _FlagStateManager(
        offers=load(spark, source, OFFERS),
        rules=rules,
        moments_path=files.join(output, "live_offer_moments"),
        moment_folders=files.ManagedFolders(spark),
        days=KeyedTable(
            spark, daily_totals_path, DAILY_TOTALS_SCHEMA, [*OFFER_KEYS, "send_date"]
        ),
        flags=KeyedTable(spark, flags_path, FLAGS_SCHEMA, ["window_days", *OFFER_KEYS]),
    )
    sends = load_stream(spark, source, SENDS, pace.files_per_batch)
    input_df = sends.select(
        "send_ts", *OFFER_KEYS, "revenue", "delivered", "opportunity_cost"
    )
    run_streams(
        {"live_offer_flags": input_df.writeStream.foreachBatch(state_manager.update)},
        output,
        pace,
    )
    return state_manager.flags.read()
