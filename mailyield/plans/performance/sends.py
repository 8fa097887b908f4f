"""Row-level metrics for individual sends."""

from pyspark.sql import DataFrame, SparkSession

from mailyield.functions.rates import ecpm, per_mille
from mailyield.sources.readers import Source, load
from mailyield.sources.schemas import SENDS


def add_row_metrics(sends: DataFrame) -> DataFrame:
    """Add ``ecpm`` and ``clicks_per_mille``; a null input produces a null rate."""
    return sends.withColumns(
        {"ecpm": ecpm(), "clicks_per_mille": per_mille("clicks", "delivered")}
    )


def send_row_metrics(spark: SparkSession, source: Source) -> DataFrame:
    """Compute eCPM and clicks per 1,000 delivered for each send."""
    columns = [
        "send_ts",
        "dp_pub",
        "offer_id",
        "creative_type",
        "revenue",
        "delivered",
        "clicks",
    ]
    return add_row_metrics(load(spark, source, SENDS).select(*columns))
