"""Early warning model for offers at risk of reaching the loss thresholds.

The full send log is evaluated at historical snapshots spaced one review window apart. Each offer
and snapshot gives one training example for a logistic regression: the features describe activity
before the snapshot, and the label is whether the offer lost money in the following window.
"""

import math
from datetime import datetime, time, timedelta
from itertools import chain

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mailyield.functions.dates import timestamp_ntz_lit
from mailyield.functions.rates import signed_log
from mailyield.models.holdout import get_holdout_cutoff
from mailyield.operators.flags import is_underperforming
from mailyield.operators.totals import LOSS_MEASURES, sum_measures, aggregate_measures
from mailyield.settings import REVIEW_RULES, LossRules
from mailyield.sources.readers import Source, load
from mailyield.sources.schemas import SENDS
from mailyield.sources.scratch import materialize

# Feature lookback windows, in days. An offer is active if it has a send in the longest window.
LOOKBACK_DAYS = (7, 14, 30)
RUNNING_DAYS = max(LOOKBACK_DAYS)


def build_offer_examples(
    sends: DataFrame, cutoff: datetime | None, rules: LossRules
) -> DataFrame:
    """Build ``features`` and the ``lost`` label for each active offer and snapshot.

    ``windows_back`` is 0 at the cutoff. All earlier snapshots' label windows end by the cutoff.
    """
    window_days = min(rules.windows)
    time_of_day = cutoff - datetime.combine(cutoff, time.min) if cutoff else timedelta()
    days_from_cutoff = F.date_diff(
        F.col("send_ts") - time_of_day, timestamp_ntz_lit(cutoff)
    )
    daily_totals = aggregate_measures(
        sends.withColumn("day", days_from_cutoff), ["offer_id", "day"], LOSS_MEASURES
    )

    # Each day contributes to the label of one snapshot and to the features of the next few.
    label_snapshot = F.greatest(F.ceil(-F.col("day") / window_days), F.lit(0))
    snapshot_indices = F.sequence(
        label_snapshot - math.ceil(RUNNING_DAYS / window_days), label_snapshot
    )
    snapshot_rows = (
        daily_totals.repartition("offer_id")
        .withColumn("windows_back", F.explode(snapshot_indices))
        .withColumn("day", F.col("day") + F.col("windows_back") * window_days)
        .filter(f"day >= -{RUNNING_DAYS} AND windows_back >= 0")
    )
    lookback_aggs = [
        sum_measures(LOSS_MEASURES, f"day BETWEEN -{n} AND -1", f"{{}}_{n}")
        for n in LOOKBACK_DAYS
    ]
    prior_drops = F.col(f"drops_{RUNNING_DAYS}")
    return (
        snapshot_rows.groupBy("offer_id", "windows_back")
        .agg(*sum_measures(LOSS_MEASURES, "day >= 0"), *chain(*lookback_aggs))
        .filter(prior_drops > 0)
        .withColumn("window_days", F.lit(window_days))
        .select(
            "offer_id",
            "windows_back",
            prior_drops.alias("prior_drops"),
            F.array(
                *(
                    feature
                    for days in LOOKBACK_DAYS
                    for feature in _build_lookback_features(days)
                )
            ).alias("features"),
            is_underperforming(rules).eqNullSafe(True).alias("lost"),
        )
    )


def _build_lookback_features(days: int) -> list[Column]:
    """Build send count, volume, cost and eCPM lookback features, log-scaled to dampen outliers."""
    ecpm_cols = [
        F.try_divide(f"revenue_{n}", f"delivered_{n}") * 1000
        for n in (days, RUNNING_DAYS)
    ]
    features = [
        F.col(f"drops_{days}"),
        F.col(f"delivered_{days}"),
        F.col(f"opportunity_cost_{days}") / 1000,
        F.coalesce(*ecpm_cols, F.lit(1)),
    ]
    return [signed_log(feature) for feature in features]


def score_risk(examples: DataFrame) -> DataFrame:
    """Train on earlier snapshots and predict ``risk`` for the offers active at the cutoff.

    If the training data has fewer than two classes, every offer gets the smoothed loss rate.
    """
    examples = materialize(examples).withColumns(
        {
            "features": array_to_vector(F.col("features")),
            "label": F.col("lost").cast("double"),
        }
    )
    train_df = examples.filter("windows_back > 0")
    scoring_df = examples.filter("windows_back = 0")
    train_count, loss_count = train_df.agg(F.count("*"), F.count_if("lost")).first()
    if 0 < loss_count < train_count:
        scoring_df = (
            LogisticRegression(regParam=0.01, tol=1e-4)
            .fit(train_df)
            .transform(scoring_df)
        )
        risk = vector_to_array(F.col("probability"))[1]
    else:
        risk = F.lit((loss_count + 1) / (train_count + 2))
    return scoring_df.select("offer_id", "prior_drops", risk.alias("risk"), "lost")


def offer_loss_early_warning(
    spark: SparkSession,
    source: Source,
    *,
    rules: LossRules = REVIEW_RULES,
    live: bool = False,
) -> DataFrame:
    """Predict which active offers will reach the 14-day loss thresholds in two weeks.

    By default this backtests as of one window before the latest send, using only earlier sends, so
    ``lost`` gives the actual outcome for each ``risk``. With ``live``, it uses the full send log
    and omits ``lost``, which is not yet known. Payout types are ignored.
    """
    sends = load(spark, source, SENDS)
    cutoff = get_holdout_cutoff(sends, 0 if live else min(rules.windows))
    risk_scores = score_risk(build_offer_examples(sends, cutoff, rules))
    return risk_scores.drop("lost") if live else risk_scores
