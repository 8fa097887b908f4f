"""A persistent register of flagged creatives, updated incrementally by each weekly review."""

from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailyield.functions.dates import timestamp_ntz_lit
from mailyield.operators.flags import CREATIVE_KEYS, flag_losses
from mailyield.operators.totals import LOSS_MEASURES, aggregate_measures
from mailyield.operators.trailing import (
    get_latest_send_ts,
    filter_trailing_window,
    within,
)
from mailyield.settings import REVIEW_RULES, LossRules
from mailyield.sources import files
from mailyield.sources.keyed import KeyedTable
from mailyield.sources.readers import Source, load_tables
from mailyield.sources.schemas import OFFERS, SENDS
from mailyield.sources.scratch import materialize, resolve_output_folder

REGISTER_SCHEMA = """
    offer_id bigint, creative_type string, first_flagged date, last_flagged date,
    times_flagged int, opportunity_cost decimal(28,4), status string
"""


def open_register(spark: SparkSession, output: str) -> KeyedTable:
    """Open the register table under ``output``. Its step IDs are the dates of applied reviews."""
    return KeyedTable(
        spark, files.join(output, "creative_register"), REGISTER_SCHEMA, CREATIVE_KEYS
    )


def _step(review_date: date) -> int:
    return int(f"{review_date:%Y%m%d}")


def compute_flags_at_cutoffs(
    sends: DataFrame, offers: DataFrame, cutoffs: Sequence[datetime], rules: LossRules
) -> DataFrame:
    """Return the creatives flagged in the shortest window at each cutoff, by ``review_date``."""
    days = min(rules.windows)
    review_date_exprs = [
        F.when(
            within(cutoff, days) & (F.col("send_ts") <= timestamp_ntz_lit(cutoff)),
            cutoff.date(),
        )
        for cutoff in cutoffs
    ]
    windowed = filter_trailing_window(sends, min(cutoffs), days).withColumn(
        "review_date", F.explode(F.array(*review_date_exprs))
    )
    totals = aggregate_measures(
        windowed, ["review_date", *CREATIVE_KEYS], LOSS_MEASURES
    )
    return flag_losses(totals.withColumn("window_days", F.lit(days)), offers, rules)


def apply_review(register: KeyedTable, flags: DataFrame, review_date: date) -> None:
    """Upsert one review's flagged creatives and mark those no longer flagged as cleared.

    Idempotent, because changes are computed from the register's state before ``review_date``.
    """
    step = _step(review_date)
    current_flags = flags.select(
        *CREATIVE_KEYS,
        F.lit(review_date).alias("flagged_on"),
        F.col("opportunity_cost").alias("cost_now"),
    )
    is_flagged = F.isnotnull("flagged_on")
    was_flagged = F.col("status") != "cleared"
    status = (
        F.when(~is_flagged, "cleared").when(was_flagged, "ongoing").otherwise("new")
    )
    changes = (
        register.read(before=step)
        .join(current_flags, list(CREATIVE_KEYS), "full")
        .filter(is_flagged | was_flagged)
        .select(
            *CREATIVE_KEYS,
            F.coalesce("first_flagged", "flagged_on").alias("first_flagged"),
            F.coalesce("flagged_on", "last_flagged").alias("last_flagged"),
            (F.zeroifnull("times_flagged") + is_flagged.cast("int")).alias(
                "times_flagged"
            ),
            F.coalesce("cost_now", "opportunity_cost").alias("opportunity_cost"),
            status.alias("status"),
        )
    )
    register.upsert(changes, step)


def creative_flag_register(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    weeks: int = 4,
    rules: LossRules = REVIEW_RULES,
) -> DataFrame:
    """Maintain a register that tracks flagged creatives as new, ongoing or cleared.

    Covers one review for each of the last ``weeks``, ending at the latest send. Pending reviews are
    applied to ``<output>/creative_register`` in chronological order, so an interrupted run resumes
    after the last applied review. Returns the stored register.
    """
    sends, offers = load_tables(spark, source, SENDS, OFFERS)
    register = open_register(spark, resolve_output_folder(spark, output))
    anchor = get_latest_send_ts(sends)
    last_applied_step = register.last_step() or 0
    cutoffs = (
        [anchor - timedelta(weeks=offset) for offset in range(weeks)] if anchor else []
    )
    pending = sorted(cutoff for cutoff in cutoffs if _step(cutoff) > last_applied_step)
    if pending:
        flags = materialize(compute_flags_at_cutoffs(sends, offers, pending, rules))
        for review_date in (cutoff.date() for cutoff in pending):
            apply_review(
                register, flags.filter(F.col("review_date") == review_date), review_date
            )
    return register.read()
