"""Offer performance metrics by time window, segment, vertical and advertiser."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mailyield.functions.dates import month_of
from mailyield.functions.rates import ecpm, per_hundred
from mailyield.operators.baselines import (
    SEGMENTS,
    segment_rates,
    segment_rollup_exprs,
    segment_totals,
    vertical_ctr,
    vertical_totals,
)
from mailyield.operators.flags import CREATIVE_KEYS, OFFER_KEYS
from mailyield.operators.joins import join_lookup
from mailyield.operators.lookups import get_active_offers
from mailyield.operators.ranking import rank_in_group
from mailyield.operators.totals import (
    LOSS_MEASURES,
    RATE_MEASURES,
    filter_not_null,
    sum_measures,
    aggregate_measures,
    add_drop_count,
)
from mailyield.operators.trailing import (
    get_latest_send_ts,
    get_recent_sends,
    filter_trailing_window,
    within,
)
from mailyield.settings import NONE_LABEL, OFFER_HISTORY_DAYS
from mailyield.sources.readers import Source, load, load_tables
from mailyield.sources.schemas import OFFERS, SENDS
from mailyield.sources.scratch import materialize

ALL_LABEL = "(all)"


def compute_rates_by_window(sends: DataFrame, windows: Sequence[int]) -> DataFrame:
    """Compute ``drops_N``, ``ecpm_N`` and ``ctr_N`` per offer for each N-day window in one pass."""
    anchor = get_latest_send_ts(sends)
    agg_exprs, metric_cols = [], []
    for days in windows:
        agg_exprs += sum_measures(RATE_MEASURES, f"within_{days}", f"{{}}_{days}")
        metric_cols += [
            f"drops_{days}",
            ecpm(f"revenue_{days}", f"delivered_{days}").alias(f"ecpm_{days}"),
            per_hundred(f"clicks_{days}", f"delivered_{days}").alias(f"ctr_{days}"),
        ]
    return (
        add_drop_count(
            filter_not_null(
                filter_trailing_window(sends, anchor, max(windows)), *OFFER_KEYS
            )
        )
        .withColumns({f"within_{days}": within(anchor, days) for days in windows})
        .groupBy(*OFFER_KEYS)
        .agg(*agg_exprs)
        .select(*OFFER_KEYS, *metric_cols)
    )


def compare_segments(sends: DataFrame) -> DataFrame:
    """Compute drops and rates for both segments at the offer and creative grains."""
    totals_by_grain = (
        segment_totals(filter_not_null(sends, *OFFER_KEYS), CREATIVE_KEYS, measures=[])
        .withColumnRenamed("creative_type", "logged")
        .selectExpr(
            "*", "stack(2, 'offer', '', 'creative', logged) AS (grain, creative_type)"
        )
    )
    return (
        filter_not_null(totals_by_grain, "creative_type")
        .groupBy("grain", *CREATIVE_KEYS)
        .agg(*segment_rollup_exprs())
        .select(
            "grain",
            *CREATIVE_KEYS,
            *(f"{segment}_drops" for segment in SEGMENTS),
            *segment_rates(),
        )
    )


def rank_within_verticals(sends: DataFrame, offers: DataFrame, days: int) -> DataFrame:
    """Rank active offers with recent deliveries by CTR within each of their listed verticals."""
    metrics = aggregate_measures(
        get_recent_sends(sends, days), OFFER_KEYS, ["delivered", "clicks"]
    )
    metrics = metrics.filter("delivered > 0").select(
        *OFFER_KEYS, "delivered", per_hundred("clicks", "delivered").alias("offer_ctr")
    )
    offer_verticals = (
        filter_not_null(get_active_offers(offers), "vertical")
        .select(*OFFER_KEYS, "vertical")
        .distinct()
    )
    active_metrics = materialize(
        join_lookup(offer_verticals, metrics, OFFER_KEYS, "inner")
    )
    ranked = rank_in_group(active_metrics, ["vertical"], "offer_ctr")
    benchmarks = vertical_ctr(vertical_totals(sends), per_hundred)
    return join_lookup(ranked, benchmarks, ["vertical"]).select(
        *active_metrics.columns,
        "vertical_ctr",
        F.col("rank").alias("ctr_rank"),
        F.col("group_size").alias("vertical_offers"),
    )


def roll_up_advertisers(sends: DataFrame, offers: DataFrame) -> DataFrame:
    """Aggregate by month, vertical and advertiser, with vertical subtotals and monthly totals.

    An offer with several advertisers is attributed to the first by name, so subtotals add up.
    """
    dated_sends = filter_not_null(sends, "send_ts").withColumn(
        "month_start", month_of("send_ts")
    )
    offer_totals = aggregate_measures(
        dated_sends,
        ["month_start", "vertical", *OFFER_KEYS],
        LOSS_MEASURES,
        keep_null_keys=True,
    )
    advertisers = offers.groupBy(*OFFER_KEYS).agg(
        F.min("advertiser_name").alias("advertiser_name")
    )
    with_advertiser = join_lookup(offer_totals, advertisers, OFFER_KEYS).fillna(
        NONE_LABEL
    )

    keys = ["month_start", "vertical", "advertiser_name"]
    rollup = with_advertiser.groupingSets([keys, keys[:2], keys[:1]], *keys).agg(
        F.count_distinct("offer_id").alias("offer_count"), *sum_measures(LOSS_MEASURES)
    )
    return rollup.select(
        "month_start",
        _rollup_level().alias("grain"),
        "vertical",
        "advertiser_name",
        "drops",
        "offer_count",
        "revenue",
        "delivered",
        "opportunity_cost",
        ecpm().alias("ecpm"),
    ).fillna(ALL_LABEL)


def _rollup_level() -> Column:
    return (
        F.when(F.isnull("vertical"), "total")
        .when(F.isnull("advertiser_name"), "vertical")
        .otherwise("advertiser")
    )


def offer_window_baselines(
    spark: SparkSession, source: Source, *, windows: Sequence[int] = (14, 30, 120, 365)
) -> DataFrame:
    """Compare each offer's eCPM and CTR across short and long trailing windows."""
    return compute_rates_by_window(load(spark, source, SENDS), windows)


def dkim_segment_comparison(
    spark: SparkSession, source: Source, *, days: int = OFFER_HISTORY_DAYS
) -> DataFrame:
    """Compare recent DKIM and production sends for every offer and each of its creatives."""
    return compare_segments(get_recent_sends(load(spark, source, SENDS), days))


def offer_vertical_benchmark(
    spark: SparkSession, source: Source, *, days: int = OFFER_HISTORY_DAYS
) -> DataFrame:
    """Rank active offers by recent CTR per vertical, with the vertical's CTR as a benchmark."""
    return rank_within_verticals(*load_tables(spark, source, SENDS, OFFERS), days)


def advertiser_monthly_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Report monthly performance by vertical and advertiser, with subtotals."""
    return roll_up_advertisers(*load_tables(spark, source, SENDS, OFFERS))
