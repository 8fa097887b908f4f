"""Send revenue prediction using a factor model of revenue per delivered e-mail.

Offers fatigue and lists change, so send weights decay exponentially with a one-month half-life.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailyield.functions.dates import timestamp_ntz_lit
from mailyield.models.factors import Dimensions, FactorModel, fit_factors
from mailyield.models.holdout import HOLDOUT_DAYS, get_holdout_cutoff
from mailyield.operators.flags import CREATIVE_KEYS, OFFER_KEYS
from mailyield.operators.joins import join_lookup
from mailyield.operators.lookups import join_list
from mailyield.operators.totals import filter_not_null, add_drop_count
from mailyield.operators.trailing import get_latest_send_ts, filter_upcoming
from mailyield.sources.readers import Source, load, load_tables
from mailyield.sources.schemas import ACCOUNTS, OFFERS, PLAN_KEYS, PLANNED_SENDS, SENDS
from mailyield.sources.scratch import materialize

HALF_LIFE_DAYS = 30
# Strength of each key's smoothing prior, as an equivalent number of average sends.
PRIOR_SENDS = 0.3
REVENUE_DIMENSIONS = {
    "offer": OFFER_KEYS,
    "list": ["dp_pub"],
    "creative": CREATIVE_KEYS,
}


def filter_valid_sends(sends: DataFrame) -> DataFrame:
    """Keep sends with a non-null timestamp, non-null revenue and at least one delivery."""
    return filter_not_null(sends, "send_ts", "revenue").filter("delivered > 0")


def aggregate_weighted_totals(
    sends: DataFrame, reference_ts: datetime | None
) -> DataFrame:
    """Aggregate raw and ``weighted_`` totals per list and creative, decayed to ``reference_ts``."""
    weight = F.pow(
        0.5, F.date_diff(timestamp_ntz_lit(reference_ts), "send_ts") / HALF_LIFE_DAYS
    )
    measures = {
        name: F.col(name).cast("double") for name in ("drops", "revenue", "delivered")
    }
    return materialize(
        add_drop_count(sends)
        .groupBy("dp_pub", *CREATIVE_KEYS)
        .agg(
            *(F.sum(value).alias(name) for name, value in measures.items()),
            *(
                F.sum(value * weight).alias(f"weighted_{name}")
                for name, value in measures.items()
            ),
        )
    )


def fit_weighted_factors(
    totals: DataFrame, dimensions: Dimensions, amount_col: str, volume_col: str
) -> FactorModel:
    """Fit a factor model to the ratio of two time-decayed totals."""
    amount_col, volume_col = f"weighted_{amount_col}", f"weighted_{volume_col}"
    means = [
        F.try_divide(F.sum(amount_col), F.sum(denominator))
        for denominator in (volume_col, "weighted_drops")
    ]
    base_rate, mean_per_send = (
        max(mean or 0.0, 0.0) for mean in totals.agg(*means).first()
    )
    prior = PRIOR_SENDS * mean_per_send or 1.0
    return fit_factors(
        totals, dimensions, amount_col, volume_col, base=base_rate, prior=prior
    )


def backtest_revenue(sends: DataFrame, holdout_days: int) -> DataFrame:
    """Score holdout sends with the model and a flat-rate baseline, both fitted on earlier sends."""
    cutoff = get_holdout_cutoff(sends, holdout_days)
    is_train = F.col("send_ts") < timestamp_ntz_lit(cutoff)
    train_totals = aggregate_weighted_totals(
        filter_valid_sends(sends).filter(is_train), cutoff
    )
    model = fit_weighted_factors(
        train_totals, REVENUE_DIMENSIONS, "revenue", "delivered"
    )
    baseline_rate = (
        train_totals.agg(F.sum("revenue") / F.sum("delivered")).first()[0] or 0.0
    )
    return model.predict(filter_valid_sends(sends).filter(~is_train), "rate").select(
        "send_ts",
        "dp_pub",
        *CREATIVE_KEYS,
        "delivered",
        "revenue",
        (F.col("delivered") * baseline_rate).alias("baseline_revenue"),
        (F.col("delivered") * F.col("rate")).alias("predicted_revenue"),
    )


def forecast_plans(
    planned_sends: DataFrame, sends: DataFrame, offers: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Predict volume, eCPM and revenue for each planned send, training on the full send log."""
    totals = aggregate_weighted_totals(
        filter_valid_sends(sends), get_latest_send_ts(sends)
    )
    verticals = offers.groupBy(*OFFER_KEYS).agg(F.min("vertical").alias("vertical"))
    dimensions = {"vertical": ["vertical"], **REVENUE_DIMENSIONS}
    revenue_model = fit_weighted_factors(
        join_lookup(totals, verticals, OFFER_KEYS), dimensions, "revenue", "delivered"
    )
    volume_model = fit_weighted_factors(
        totals, {"size": ["dp_pub"]}, "delivered", "drops"
    )

    planned_sends = join_lookup(
        join_list(planned_sends, accounts), verticals, OFFER_KEYS
    )
    return volume_model.predict(
        revenue_model.predict(planned_sends, "rate"), "predicted_delivered"
    ).select(
        *PLAN_KEYS,
        *CREATIVE_KEYS,
        "dp_pub",
        "predicted_delivered",
        (F.col("rate") * 1000).alias("predicted_ecpm"),
        (F.col("rate") * F.col("predicted_delivered")).alias("predicted_revenue"),
        *(
            F.isnotnull(f"{name}_factor").alias(f"known_{name}")
            for name in REVENUE_DIMENSIONS
        ),
    )


def send_revenue_model(
    spark: SparkSession, source: Source, *, holdout_days: int = HOLDOUT_DAYS
) -> DataFrame:
    """Train and backtest a model of send revenue based on list, offer, creative and volume.

    Returns the sends from the last ``holdout_days``, which are excluded from training, with
    ``predicted_revenue`` and a flat-rate ``baseline_revenue`` for comparison.
    """
    return backtest_revenue(load(spark, source, SENDS), holdout_days)


def planned_send_revenue_forecast(
    spark: SparkSession, source: Source, *, as_of: datetime | None = None
) -> DataFrame:
    """Predict the volume, eCPM and revenue of every upcoming send.

    List, offer and creative have separate factors, so a list needs no history with the offer. A new
    offer falls back to its vertical, and an unseen list to the average list. The ``known_`` columns
    indicate which of the three appeared in the training data.
    """
    planned_sends, *other_tables = load_tables(
        spark, source, PLANNED_SENDS, SENDS, OFFERS, ACCOUNTS
    )
    return forecast_plans(filter_upcoming(planned_sends, as_of), *other_tables)
