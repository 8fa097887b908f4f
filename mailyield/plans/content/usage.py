"""Reports joining the content catalog to the send log, whose ``creative_type`` holds content ids."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailyield.functions.dates import days_before
from mailyield.functions.rates import ctr, ecpm
from mailyield.functions.text import content_id, content_pitch, parse_id_list
from mailyield.operators.flags import CREATIVE_KEYS, OFFER_KEYS
from mailyield.operators.joins import join_lookup
from mailyield.operators.lookups import get_active_offers
from mailyield.operators.totals import (
    RATE_MEASURES,
    filter_not_null,
    sum_measures,
    aggregate_measures,
)
from mailyield.operators.trailing import get_latest_send_ts
from mailyield.settings import CREATIVE_HISTORY_DAYS
from mailyield.sources.readers import Source, load_tables
from mailyield.sources.schemas import CONTENT_CATALOG, OFFERS, SENDS


def aggregate_by_pitch(sends: DataFrame, content: DataFrame) -> DataFrame:
    """Compute totals and rates by vertical and pitch. Content with two pitches counts under both."""
    pitches = content.select(
        content_id().alias("creative_type"), content_pitch().alias("content_pitch")
    )
    content_totals = aggregate_measures(
        sends, ["vertical", "creative_type"], RATE_MEASURES
    )
    return (
        join_lookup(
            content_totals,
            filter_not_null(pitches, "content_pitch").distinct(),
            ["creative_type"],
            "inner",
        )
        .groupBy("vertical", "content_pitch")
        .agg(F.count("*").alias("pieces"), *sum_measures(RATE_MEASURES))
        .withColumns({"ecpm": ecpm(), "ctr": ctr()})
        .drop("clicks")
    )


def find_unused_content(
    content: DataFrame, offers: DataFrame, sends: DataFrame, days: int
) -> DataFrame:
    """Return the catalog's (active offer, content) pairs with no sends in the last ``days`` days."""
    offer_content = content.select(
        F.explode(parse_id_list("offer_ids")).alias("offer_id"),
        content_id().alias("creative_type"),
    )
    active_offers = get_active_offers(offers).select(*OFFER_KEYS).distinct()
    available_content = join_lookup(
        filter_not_null(offer_content, *CREATIVE_KEYS).distinct(),
        active_offers,
        OFFER_KEYS,
        "left_semi",
    )
    last_sends = sends.groupBy(*CREATIVE_KEYS).agg(
        F.max("send_ts").alias("last_send_ts")
    )
    last_send_ts = F.col("last_send_ts")
    return (
        join_lookup(available_content, last_sends, CREATIVE_KEYS)
        .filter(
            last_send_ts.isNull()
            | (last_send_ts < days_before(get_latest_send_ts(sends), days))
        )
        .withColumnRenamed("creative_type", "content_id")
    )


def content_pitch_performance(spark: SparkSession, source: Source) -> DataFrame:
    """Report the performance of each content pitch by vertical."""
    return aggregate_by_pitch(*load_tables(spark, source, SENDS, CONTENT_CATALOG))


def unused_content(
    spark: SparkSession, source: Source, *, days: int = CREATIVE_HISTORY_DAYS
) -> DataFrame:
    """List custom content that belongs to an active offer but has no recent sends."""
    return find_unused_content(
        *load_tables(spark, source, CONTENT_CATALOG, OFFERS, SENDS), days
    )
