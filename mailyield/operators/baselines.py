"""Baseline metrics for comparing results by vertical, segment, trailing year and mailing list."""

from collections.abc import Callable, Sequence
from datetime import datetime
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailyield.functions.rates import cto, ctr, ecpm, per_hundred
from mailyield.functions.text import is_dkim
from mailyield.operators.totals import (
    AMOUNT_MEASURES,
    RATE_MEASURES,
    sum_measures,
    aggregate_measures,
    add_drop_count,
)
from mailyield.operators.trailing import filter_trailing_window
from mailyield.settings import YEAR_DAYS

SEGMENTS = {"dkim": "is_dkim", "non_dkim": "NOT is_dkim"}


def vertical_totals(sends: DataFrame) -> DataFrame:
    """Sum clicks and deliveries by logged vertical over all sends, including undated ones."""
    return aggregate_measures(sends, ["vertical"], ["clicks", "delivered"])


def vertical_ctr(
    verticals: DataFrame, rate_fn: Callable[[str, str], Column] = ctr
) -> DataFrame:
    """Compute ``vertical_ctr`` from ``vertical_totals``.

    ``rate_fn`` should use the same formula as the rates being compared with this baseline.
    """
    return verticals.select(
        "vertical", rate_fn("clicks", "delivered").alias("vertical_ctr")
    )


def offer_year_baseline(
    sends: DataFrame, anchor: datetime | None, days: int = YEAR_DAYS
) -> DataFrame:
    """Compute ``year_offer_ecpm`` and ``year_offer_ctr`` for each offer."""
    return aggregate_measures(
        filter_trailing_window(sends, anchor, days), ["offer_id"], RATE_MEASURES
    ).select(
        "offer_id",
        ecpm().alias("year_offer_ecpm"),
        per_hundred("clicks", "delivered").alias("year_offer_ctr"),
    )


def segment_totals(
    sends: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Aggregate ``measures`` by key, with per-segment subtotals of ``RATE_MEASURES``.

    Null keys are kept. Totals and subtotals are computed in a single pass.
    """
    segmented = add_drop_count(sends).withColumn("is_dkim", is_dkim())
    segment_aggs = [
        sum_measures(RATE_MEASURES, condition, segment + "_{}")
        for segment, condition in SEGMENTS.items()
    ]
    return segmented.groupBy(*keys).agg(*sum_measures(measures), *chain(*segment_aggs))


def segment_rollup_exprs() -> list[Column]:
    """Return expressions that roll up the subtotals from ``segment_totals`` to a coarser grain."""
    segment_cols = [
        f"{segment}_{measure}" for segment in SEGMENTS for measure in RATE_MEASURES
    ]
    return [F.sum(name).alias(name) for name in segment_cols]


def segment_rates(name_template: str = "{segment}_{rate}") -> list[Column]:
    """Return per-segment eCPM columns followed by CTR columns, based on ``segment_totals``.

    Rates are null for a segment with no sends.
    """
    return [
        rate_fn(f"{segment}_{numerator}", f"{segment}_delivered").alias(
            name_template.format(segment=segment, rate=rate_name)
        )
        for rate_name, rate_fn, numerator in [
            ("ecpm", ecpm, "revenue"),
            ("ctr", ctr, "clicks"),
        ]
        for segment in SEGMENTS
    ]


def get_list_history(
    sends: DataFrame, keys: Sequence[str], anchor: datetime | None, days: int
) -> DataFrame:
    """Return recent totals, ``ecpm`` and ``cto`` per mailing list and offer or creative."""
    history = aggregate_measures(
        filter_trailing_window(sends, anchor, days), ["dp_pub", *keys], AMOUNT_MEASURES
    )
    return history.withColumns({"ecpm": ecpm(), "cto": cto()})
