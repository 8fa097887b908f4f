"""Offer, account and affiliate lookups, and the joins that enrich reports with them.

The lookup tables are maintained manually and may contain duplicate keys. Attribute joins then
deliberately duplicate the report row, so that conflicts are visible rather than silently resolved.
"""

from collections.abc import Sequence
from datetime import date
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailyield.functions.dates import timestamp_ntz_lit
from mailyield.functions.text import campaign_prefix, dataset_key, id_to_text
from mailyield.operators.joins import join_lookup
from mailyield.operators.totals import filter_not_null
from mailyield.operators.trailing import filter_sends_since
from mailyield.sources.schemas import OFFERS

# Status values, which must match exactly.
LIVE = "Live"
CANCELED = "Canceled"
PRIMARY = "PRIMARY"

OFFER_ATTRIBUTES = tuple(name for name in OFFERS.columns if name != "offer_id")
MAX_INLINE_OVERRIDES = 16


def is_active() -> Column:
    """Check whether an offer record is not canceled. A null status counts as active."""
    return ~F.col("operational_status").eqNullSafe(CANCELED)


def get_active_offers(offers: DataFrame) -> DataFrame:
    """Return the offer records that are not canceled."""
    return offers.filter(is_active())


def get_offer_status(offers: DataFrame) -> DataFrame:
    """Return one row per offer, with ``is_canceled`` true if none of its records is active."""
    return offers.groupBy("offer_id").agg(
        (~F.bool_or(is_active())).alias("is_canceled")
    )


def get_primary_accounts(accounts: DataFrame) -> DataFrame:
    """Return the primary accounts with ``dataset``, the join key used by the schedule."""
    return accounts.filter(F.col("status") == PRIMARY).withColumn(
        "dataset", dataset_key()
    )


def join_offer_attributes(
    df: DataFrame, offers: DataFrame, attributes: Sequence[str] = OFFER_ATTRIBUTES
) -> DataFrame:
    """Add the attributes of active offers; they are null for canceled and unknown offers."""
    return join_lookup(
        df, get_active_offers(offers).select("offer_id", *attributes), ["offer_id"]
    )


def join_accounts(planned_sends: DataFrame, accounts: DataFrame) -> DataFrame:
    """Add ``dp_pub``, ``analyst`` and ``emailer``, and drop planned sends with no primary account.

    The join is null-safe: a planned send with a null dataset matches accounts with no source.
    """
    primary_accounts = get_primary_accounts(accounts).select(
        "dataset", "dp_pub", "analyst", "emailer"
    )
    return join_lookup(
        planned_sends, primary_accounts, ["dataset"], "inner", nulls_match=True
    )


def join_list(planned_sends: DataFrame, accounts: DataFrame) -> DataFrame:
    """Add the minimum ``dp_pub`` among each planned send's primary accounts, or null if none."""
    mailing_lists = (
        get_primary_accounts(accounts)
        .groupBy("dataset")
        .agg(F.min("dp_pub").alias("dp_pub"))
    )
    return join_lookup(planned_sends, mailing_lists, ["dataset"])


def join_campaign_rep(planned_sends: DataFrame, offers: DataFrame) -> DataFrame:
    """Add the ``account_rep`` of the active offer whose ID matches the campaign ID prefix.

    IDs are compared as strings, so campaign ``012-a`` does not match offer 12.
    """
    reps = get_active_offers(offers).select(
        id_to_text("offer_id").alias("prefix"), "account_rep"
    )
    with_prefix = planned_sends.withColumn("prefix", campaign_prefix())
    return join_lookup(with_prefix, reps, ["prefix"]).drop("prefix")


def apply_affiliate_overrides(sends: DataFrame, overrides: DataFrame) -> DataFrame:
    """Replace ``affiliate_id`` for the mailing lists in ``overrides``.

    Each list may appear at most once. There are usually only a few overrides, in which case they
    are inlined as a map literal to avoid joining the entire send log.
    """
    override_ids = filter_not_null(overrides, "dp_pub").select(
        "dp_pub", F.col("affiliate_id").alias("own_id")
    )
    override_rows = override_ids.take(MAX_INLINE_OVERRIDES + 1)
    if not override_rows:
        return sends
    if len(override_rows) <= MAX_INLINE_OVERRIDES:
        override_map = F.create_map(*map(F.lit, chain(*override_rows)))
        sends = sends.withColumn("own_id", F.try_element_at(override_map, "dp_pub"))
    else:
        sends = join_lookup(sends, override_ids, ["dp_pub"])
    return sends.withColumn("affiliate_id", F.coalesce("own_id", "affiliate_id")).drop(
        "own_id"
    )


def get_affiliate_sends(
    sends: DataFrame, overrides: DataFrame, since: date
) -> DataFrame:
    """Return sends on or after ``since`` that have an affiliate after applying overrides."""
    filtered_sends = filter_sends_since(sends, timestamp_ntz_lit(since))
    return filter_not_null(
        apply_affiliate_overrides(filtered_sends, overrides), "affiliate_id"
    )
