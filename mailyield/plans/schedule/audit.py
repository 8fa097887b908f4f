"""Data quality checks that catch errors in the manually maintained schedule before send time."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailyield.functions.dates import day_of
from mailyield.functions.text import campaign_prefix, id_to_text
from mailyield.operators.joins import join_lookup
from mailyield.operators.lookups import get_offer_status, get_primary_accounts
from mailyield.operators.totals import filter_not_null
from mailyield.operators.trailing import filter_upcoming
from mailyield.sources.readers import Source, load_tables
from mailyield.sources.schemas import ACCOUNTS, OFFERS, PLAN_KEYS, PLANNED_SENDS


def audit_plans(plans: DataFrame, accounts: DataFrame, offers: DataFrame) -> DataFrame:
    """Return one row per planned send and failed check, with the check name in ``problem``."""
    slot_keys = ["dataset", "drop_slot", "day"]
    plans = plans.withColumn("day", day_of("scheduled_ts"))
    overbooked_slots = (
        plans.groupBy(*slot_keys)
        .agg(F.count("*").alias("bookings"))
        .filter("bookings > 1")
    )
    account_counts = (
        get_primary_accounts(accounts)
        .groupBy("dataset")
        .agg(F.count("*").alias("accounts"))
    )

    plans = join_lookup(plans, account_counts, ["dataset"], nulls_match=True)
    plans = join_lookup(plans, get_offer_status(offers), ["offer_id"])
    plans = join_lookup(plans, overbooked_slots, slot_keys)
    campaign_matches_offer = campaign_prefix().eqNullSafe(id_to_text("offer_id"))
    checks = {
        "no_account": F.isnull("accounts"),
        "several_accounts": F.col("accounts") > 1,
        "unknown_offer": F.isnull("is_canceled"),
        "canceled_offer": F.col("is_canceled"),
        "campaign_mismatch": F.isnotnull("offer_id") & ~campaign_matches_offer,
        "double_booked": F.isnotnull("bookings"),
    }
    problem = F.explode(
        F.array(*(F.when(condition, name) for name, condition in checks.items()))
    )
    return filter_not_null(
        plans.select(*PLAN_KEYS, "offer_id", problem.alias("problem")), "problem"
    )


def schedule_audit(
    spark: SparkSession, source: Source, *, as_of: datetime | None = None
) -> DataFrame:
    """Check upcoming sends for account and offer errors, campaign mismatches and double booking."""
    planned_sends, accounts, offers = load_tables(
        spark, source, PLANNED_SENDS, ACCOUNTS, OFFERS
    )
    return audit_plans(filter_upcoming(planned_sends, as_of), accounts, offers)
