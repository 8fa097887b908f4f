"""Reports comparing planned sends with each list's send history."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailyield.functions.dates import day_of, timestamp_ntz_lit
from mailyield.operators.asof import latest_before
from mailyield.operators.baselines import get_list_history
from mailyield.operators.flags import OFFER_KEYS
from mailyield.operators.joins import join_lookup, filter_by_keys, union_all
from mailyield.operators.lookups import join_accounts, join_list
from mailyield.operators.totals import filter_not_null, aggregate_measures
from mailyield.operators.trailing import (
    get_latest_send_ts,
    filter_sends_since,
    filter_upcoming,
)
from mailyield.plans.reviews.publishing import format_upcoming
from mailyield.settings import OFFER_HISTORY_DAYS
from mailyield.sources.readers import Source, load_tables
from mailyield.sources.schemas import ACCOUNTS, PLAN_KEYS, PLANNED_SENDS, SENDS
from mailyield.sources.scratch import materialize

_LIST_OFFER_KEYS = ["dp_pub", "offer_id"]
# At 40 bytes each, this many (list, offer) keys fit within Spark's default broadcast threshold.
_SHORT_SCHEDULE_ROWS = 250_000


def reconcile_plans(
    planned_sends: DataFrame, accounts: DataFrame, sends: DataFrame
) -> DataFrame:
    """Count the as-planned, missed and unplanned sends for each list.

    Planned and actual sends are matched by count within each list, date and offer, from the first
    scheduled date through the date of the latest send.
    """
    start_date = planned_sends.agg(day_of(F.min("scheduled_ts"))).first()[0]
    end_date = day_of(timestamp_ntz_lit(get_latest_send_ts(sends)))
    plans = join_list(
        planned_sends.filter(day_of("scheduled_ts") <= end_date), accounts
    ).select(
        *_LIST_OFFER_KEYS,
        day_of("scheduled_ts").alias("day"),
        F.lit(True).alias("is_plan"),
    )
    actual_sends = filter_sends_since(sends, timestamp_ntz_lit(start_date)).select(
        *_LIST_OFFER_KEYS, day_of("send_ts").alias("day"), F.lit(False).alias("is_plan")
    )
    return (
        filter_not_null(union_all([plans, actual_sends]), *_LIST_OFFER_KEYS)
        .groupBy(*_LIST_OFFER_KEYS, "day")
        .agg(
            F.count_if("is_plan").alias("planned"),
            F.count_if(~F.col("is_plan")).alias("sent"),
        )
        .groupBy("dp_pub")
        .agg(
            F.sum("planned").alias("planned"),
            F.sum("sent").alias("sent"),
            F.sum(F.least("planned", "sent")).alias("as_planned"),
        )
        .selectExpr(
            "*", "planned - as_planned AS missed", "sent - as_planned AS unplanned"
        )
    )


def _filter_sends_for_plans(plans: DataFrame, sends: DataFrame) -> DataFrame:
    """Keep sends with a timestamp whose list and offer appear in the materialized ``plans``."""
    if plans.count() > _SHORT_SCHEDULE_ROWS:
        # Each task holds only its partition of the distinct keys, not the sends of a skewed key.
        plans = plans.hint("shuffle_hash")
    return filter_by_keys(
        filter_not_null(sends, *_LIST_OFFER_KEYS, "send_ts"), plans, _LIST_OFFER_KEYS
    )


def add_last_drop(
    planned_sends: DataFrame, accounts: DataFrame, sends: DataFrame
) -> DataFrame:
    """As-of join each planned send to the latest prior drop for the same list and offer.

    Sends with the same timestamp are summed. The send log is scanned once and filtered to the
    planned lists and offers before the join.
    """
    drop_keys = [*_LIST_OFFER_KEYS, "send_ts"]
    measures = ["revenue", "delivered"]
    plans = materialize(
        join_list(planned_sends.select(*PLAN_KEYS, *OFFER_KEYS), accounts)
    )
    history = materialize(
        _filter_sends_for_plans(plans, sends).select(*drop_keys, *measures)
    )
    asof_matches = latest_before(
        plans, history, _LIST_OFFER_KEYS, "scheduled_ts", "send_ts"
    )
    matched_keys = materialize(filter_not_null(asof_matches, "send_ts"))

    drop_totals = aggregate_measures(
        filter_by_keys(history, matched_keys, drop_keys), drop_keys, measures
    )
    last_drops = join_lookup(matched_keys, drop_totals, drop_keys)
    return join_lookup(plans, last_drops, [*_LIST_OFFER_KEYS, "scheduled_ts"]).select(
        *plans.columns,
        *(
            F.col(name).alias(f"last_{name}")
            for name in ("send_ts", "revenue", "delivered")
        ),
        F.date_diff("scheduled_ts", "send_ts").alias("rest_days"),
    )


def format_history_sheet(
    plans: DataFrame, accounts: DataFrame, sends: DataFrame, days: int
) -> DataFrame:
    """Join planned sends to their list's history for the offer and format all columns as text."""
    history = get_list_history(sends, OFFER_KEYS, get_latest_send_ts(sends), days)
    sheet = join_lookup(
        join_accounts(plans, accounts), history, _LIST_OFFER_KEYS
    ).select(*PLAN_KEYS, "revenue", "ecpm", "delivered", "opportunity_cost", "analyst")
    return format_upcoming(sheet, days)


def planned_vs_actual(spark: SparkSession, source: Source) -> DataFrame:
    """Count each list's sends that went out as planned, were missed or were unplanned."""
    return reconcile_plans(*load_tables(spark, source, PLANNED_SENDS, ACCOUNTS, SENDS))


def planned_send_last_drop(spark: SparkSession, source: Source) -> DataFrame:
    """For each planned send, find when its list last received the offer and what that earned."""
    return add_last_drop(*load_tables(spark, source, PLANNED_SENDS, ACCOUNTS, SENDS))


def upcoming_history_sheet(
    spark: SparkSession,
    source: Source,
    *,
    as_of: datetime | None = None,
    days: int = OFFER_HISTORY_DAYS,
) -> DataFrame:
    """Format the full upcoming schedule with each list's recent history for the offer.

    Nulls are replaced with a message saying that there were no drops in the last ``days`` days.
    """
    planned_sends, accounts, sends = load_tables(
        spark, source, PLANNED_SENDS, ACCOUNTS, SENDS
    )
    return format_history_sheet(
        filter_upcoming(planned_sends, as_of), accounts, sends, days
    )
