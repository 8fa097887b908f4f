"""Learn weights for the monthly changes that the health score weights manually."""

from collections.abc import Sequence
from itertools import product

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mailyield.functions.dates import timestamp_ntz_lit, month_of
from mailyield.operators.totals import filter_not_null
from mailyield.operators.trailing import get_latest_send_ts
from mailyield.plans.affiliates.health import (
    add_changes,
    add_rolling_rates,
    affiliate_month_window,
    compute_monthly_trend,
    skip_first_month,
)
from mailyield.settings import TREND_RULES, TrendRules
from mailyield.sources.literals import create_literal_df
from mailyield.sources.readers import Source, load_tables
from mailyield.sources.schemas import AFFILIATE_OVERRIDES, SENDS
from mailyield.sources.scratch import materialize

TERMS = ("revenue", "ecpm", "cto", "delivered")
_TOLERANCE = 1e-6


def build_health_examples(
    sends: DataFrame, overrides: DataFrame, rules: TrendRules
) -> DataFrame:
    """Build training examples per affiliate and month.

    The features are the four relative changes, clipped to [-1, 1]. The label ``held`` is true if
    revenue in the next calendar month is at least as high. The latest month in the send log is
    incomplete, so a month is only included if its following month precedes the latest one.
    """
    window = affiliate_month_window()
    month = F.make_date("year", "month", F.lit(1))
    has_next_month = F.lead(month).over(window) == F.add_months(month, 1)
    next_revenue = F.when(has_next_month, F.lead("revenue").over(window)).otherwise(0)
    change_cols = {term: f"{term}_pct_change" for term in TERMS}
    trend = add_rolling_rates(
        skip_first_month(compute_monthly_trend(sends, overrides, rules))
    )
    labeled = add_changes(trend, TERMS).withColumn(
        "held", next_revenue >= F.col("revenue")
    )
    eligible = labeled.filter(
        F.add_months(month, 2) <= month_of(timestamp_ntz_lit(get_latest_send_ts(sends)))
    )
    feature_exprs = (
        f"greatest(-1, least(1, {name} / 100)) AS {term}"
        for term, name in change_cols.items()
    )
    return filter_not_null(eligible, *change_cols.values()).selectExpr(
        *feature_exprs, "held"
    )


def fit_logistic(
    examples: DataFrame, features: Sequence[Column], label: Column
) -> np.ndarray:
    """Fit an L2-regularized logistic regression and return its weights.

    The objective is the total log loss plus half the sum of squared weights. Each iteration of
    Newton's method runs one aggregation over all examples, and a backtracking line search halves
    the step until the loss decreases.
    """
    num_features = len(features)
    target = label.cast("double")

    def compute_loss_and_step(weights: np.ndarray) -> tuple[float, np.ndarray]:
        """Return the regularized loss and the Newton step at the given weights."""
        margin = sum(
            feature * weight for feature, weight in zip(features, weights.tolist())
        )
        scored = examples.withColumns({"margin": margin, "p": 1 / (1 + F.exp(-margin))})
        loss = F.expr(
            "greatest(margin, 0) + log1p(exp(-abs(margin)))"
        ) - target * F.col("margin")
        gradient_terms = [(F.col("p") - target) * feature for feature in features]
        hessian_terms = [
            F.expr("p * (1 - p)") * a * b for a, b in product(features, repeat=2)
        ]
        agg_exprs = (
            F.zeroifnull(F.sum(term))
            for term in [loss, *gradient_terms, *hessian_terms]
        )
        total_loss, gradient, hessian = np.split(
            np.array(scored.agg(*agg_exprs).first()), [1, 1 + num_features]
        )
        step = np.linalg.solve(
            hessian.reshape(num_features, num_features) + np.eye(num_features),
            gradient + weights,
        )
        return total_loss[0] + weights @ weights / 2, step

    weights = np.zeros(num_features)
    loss, step = compute_loss_and_step(weights)
    while np.abs(step).max() > _TOLERANCE:
        next_loss, next_step = compute_loss_and_step(weights - step)
        if next_loss < loss:
            weights, loss, step = weights - step, next_loss, next_step
        else:
            step = step / 2
    return weights


def health_score_weights(
    spark: SparkSession, source: Source, *, rules: TrendRules = TREND_RULES
) -> DataFrame:
    """Learn how monthly changes predict whether an affiliate maintains its revenue next month.

    Returns the logistic regression ``weight`` for the changes in revenue, eCPM, clicks per open and
    volume, and for the intercept. All five weights are 0 if there are no training ``examples``.
    """
    sends, overrides = load_tables(spark, source, SENDS, AFFILIATE_OVERRIDES)
    examples = materialize(build_health_examples(sends, overrides, rules))
    weights = fit_logistic(examples, [*map(F.col, TERMS), F.lit(1.0)], F.col("held"))
    term_weights = zip([*TERMS, "intercept"], weights.tolist(), strict=True)
    example_count = F.lit(examples.count()).cast("long")
    return create_literal_df(
        spark, term_weights, "term string, weight double"
    ).withColumn("examples", example_count)
