"""Multiplicative rate models: a base rate times one factor per dimension.

A simple average confounds an offer's performance with that of the lists it was mailed to. Instead,
each key's factor is the ratio of its observed amount to the amount expected from the other
dimensions' factors, refitted one dimension at a time.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailyield.operators.joins import join_lookup, union_all
from mailyield.operators.totals import aggregate_measures
from mailyield.operators.trailing import get_recent_sends
from mailyield.settings import YEAR_DAYS
from mailyield.sources.readers import Source, load
from mailyield.sources.schemas import SENDS
from mailyield.sources.scratch import materialize

Dimensions = Mapping[str, Sequence[str]]


@dataclass(frozen=True)
class FactorModel:
    """A base rate and one lookup table per dimension, mapping keys to ``<dimension>_factor``."""

    base: float
    dimensions: Dimensions
    factors: Mapping[str, DataFrame]

    def predict(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add each dimension's factor, and the predicted rate as ``output_col``.

        Unseen keys get a null factor, which is treated as 1 in the prediction.
        """
        rate = F.lit(self.base)
        for dimension, factor_df in self.factors.items():
            df = join_lookup(df, factor_df, self.dimensions[dimension])
            rate = rate * F.coalesce(f"{dimension}_factor", F.lit(1.0))
        return df.withColumn(output_col, rate)


def fit_factors(
    totals: DataFrame,
    dimensions: Dimensions,
    amount_col: str,
    volume_col: str,
    *,
    base: float,
    prior: float,
    passes: int = 1,
) -> FactorModel:
    """Fit the rate ``amount_col / volume_col`` on pre-aggregated ``totals``, read once per step.

    ``prior`` is added to both the observed and the expected amount. This shrinks the factors of
    low-volume keys toward 1 and keeps all factors positive.
    """
    factors = {}
    for _ in range(passes):
        for dimension, keys in dimensions.items():
            other_factors = {
                name: factor_df
                for name, factor_df in factors.items()
                if name != dimension
            }
            predictions = FactorModel(base, dimensions, other_factors).predict(
                totals, "rate"
            )
            observed = F.greatest(F.sum(amount_col), F.lit(0))
            expected = F.sum(F.col(volume_col) * F.col("rate"))
            factor = ((observed + prior) / (expected + prior)).alias(
                f"{dimension}_factor"
            )
            factors[dimension] = materialize(predictions.groupBy(*keys).agg(factor))
    return FactorModel(base, dimensions, factors)


def fit_click_factors(sends: DataFrame, passes: int) -> DataFrame:
    """Return the fitted click rate factor and the send count for each offer and each list."""
    dimensions = {"offer": ["offer_id"], "list": ["dp_pub"]}
    valid_sends = sends.filter("delivered > 0 AND clicks >= 0")
    totals = materialize(
        aggregate_measures(
            valid_sends, ["dp_pub", "offer_id"], ["drops", "delivered", "clicks"]
        )
    )
    base_rate = totals.agg(F.sum("clicks") / F.sum("delivered")).first()[0] or 0.0
    model = fit_factors(
        totals,
        dimensions,
        "clicks",
        "delivered",
        base=base_rate,
        prior=1,
        passes=passes,
    )
    return union_all(
        aggregate_measures(totals, keys, ["drops"])
        .join(model.factors[dimension], keys)
        .select(
            F.lit(dimension).alias("kind"),
            F.col(*keys).cast("string").alias("entity_key"),
            "drops",
            F.col(f"{dimension}_factor").alias("factor"),
        )
        for dimension, keys in dimensions.items()
    )


def list_offer_click_factors(
    spark: SparkSession, source: Source, *, days: int = YEAR_DAYS, passes: int = 10
) -> DataFrame:
    """Separate offer effects from list effects by modelling click rate as their product.

    A factor of 0.8 means 20% fewer clicks than expected for otherwise comparable sends.
    """
    return fit_click_factors(get_recent_sends(load(spark, source, SENDS), days), passes)
