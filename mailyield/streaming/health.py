"""Incrementally update affiliate health labels as sends arrive."""

from pyspark.sql import DataFrame, SparkSession

from mailyield.plans.affiliates.health import (
    AFFILIATE_MONTH_KEYS,
    add_rolling_means,
    compute_monthly_totals,
    score_health,
)
from mailyield.settings import TREND_RULES, TrendRules
from mailyield.sources import files
from mailyield.sources.keyed import KeyedTable
from mailyield.sources.readers import Source, load, load_stream
from mailyield.sources.schemas import AFFILIATE_OVERRIDES, SENDS
from mailyield.sources.scratch import cached, resolve_output_folder
from mailyield.streaming.runner import AVAILABLE_NOW, Pace, upsert_totals, run_streams

_MONTH_BASE_SCHEMA = (
    "affiliate_id string, year int, month int, revenue decimal(28,4), delivered bigint"
)
TOTALS_SCHEMA = f"{_MONTH_BASE_SCHEMA}, clicks bigint, opens bigint"
LABELS_SCHEMA = f"{_MONTH_BASE_SCHEMA}, severity_total double, health_label string"


def stream_affiliate_health(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    rules: TrendRules = TREND_RULES,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Update monthly affiliate health labels as sends arrive.

    Each micro-batch is added to ``<output>/live_affiliate_totals``. A late send also affects the
    rolling means and changes of later months, so affected affiliates are rescored from their stored
    monthly totals and upserted into ``<output>/live_affiliate_health``. Returns that table.
    """
    output = resolve_output_folder(spark, output)
    overrides = load(spark, source, AFFILIATE_OVERRIDES)
    monthly_totals = KeyedTable(
        spark,
        files.join(output, "live_affiliate_totals"),
        TOTALS_SCHEMA,
        AFFILIATE_MONTH_KEYS,
    )
    labels = KeyedTable(
        spark,
        files.join(output, "live_affiliate_health"),
        LABELS_SCHEMA,
        AFFILIATE_MONTH_KEYS,
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(
            compute_monthly_totals(batch_df, overrides, rules.since)
        ) as batch_totals:
            upsert_totals(monthly_totals, batch_totals, batch_id)
            affected_df = monthly_totals.read().join(
                batch_totals, "affiliate_id", "left_semi"
            )
            labels.upsert(
                score_health(add_rolling_means(affected_df, rules.rolling_months)),
                batch_id,
            )

    sends = load_stream(spark, source, SENDS, pace.files_per_batch)
    input_df = sends.drop(
        "offer_id", "creative_type", "vertical", "message", "opportunity_cost"
    )
    run_streams(
        {"live_affiliate_health": input_df.writeStream.foreachBatch(process_batch)},
        output,
        pace,
    )
    return labels.read()
