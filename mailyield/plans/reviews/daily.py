"""Daily pipeline that ingests the latest export and publishes the offer and creative reviews."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailyield.functions.dates import day_of, timestamp_ntz_lit
from mailyield.operators.joins import union_all
from mailyield.operators.totals import sum_measure
from mailyield.plans.content.catalog import store_clean_catalog
from mailyield.plans.ingest.exports import store_export
from mailyield.plans.reviews.publishing import BUNDLE_PREFIX, Publisher, Review
from mailyield.plans.reviews.underperformers import compute_review_totals
from mailyield.plans.reviews.upcoming import ReviewInputs
from mailyield.session import run_concurrently
from mailyield.settings import REVIEW_RULES, LossRules
from mailyield.sources import files
from mailyield.sources.bundles import get_latest_bundles
from mailyield.sources.exports import EXPORT_PREFIX, ExportReader
from mailyield.sources.literals import create_literal_df
from mailyield.sources.readers import Source, load, load_tables
from mailyield.sources.schemas import ACCOUNTS, CONTENT_CATALOG, OFFERS, PLANNED_SENDS
from mailyield.sources.scratch import resolve_output_folder
from mailyield.sources.writers import write_table


def summarize_review(review_type: str, review: Review) -> DataFrame:
    """Count flagged offers or creatives and sum their opportunity cost for each window."""
    spark = review.flags.sparkSession
    windows = create_literal_df(
        spark, [(days,) for days in review.windows], "window_days int"
    )
    distinct_flags = review.flags.select(
        "window_days", *review.keys, "opportunity_cost"
    ).distinct()
    return (
        union_all([distinct_flags, windows], pad=True)
        .groupBy(F.lit(review_type).alias("review"), "window_days")
        .agg(
            F.count("offer_id").alias("flagged"),
            sum_measure("opportunity_cost").alias("opportunity_cost"),
        )
    )


def list_for_delivery(
    spark: SparkSession, output: str, output_format: str
) -> DataFrame:
    """Write a manifest of the last two bundles written to ``<output>/delivery`` for a mailer."""
    bundles = get_latest_bundles(spark, output, BUNDLE_PREFIX)
    rows = [
        (recency, bundle.report_date, bundle.path)
        for recency, bundle in enumerate(bundles, start=1)
    ]
    manifest = create_literal_df(
        spark, rows, "recency int, report_date date, path string"
    )
    return write_table(manifest, files.join(output, "delivery"), output_format)


def daily_review_run(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    as_of: datetime | None = None,
    rules: LossRules = REVIEW_RULES,
    regex: bool = False,
    prefix: str = EXPORT_PREFIX,
    output_format: str = "parquet",
) -> DataFrame:
    """Ingest the latest raw export, publish both reviews and return a run summary.

    All inputs are validated before anything is written. The run writes the typed ``send_log``, its
    quarantined rows, the cleaned catalog, both bundles and the ``delivery`` manifest, but sends no
    email. Each step overwrites its own output, so an interrupted run can safely be retried.
    """
    reader = ExportReader(spark, source, prefix)
    file_name = reader.newest()
    lines = reader.lines(file_name)
    offers, accounts, planned_sends = load_tables(
        spark, source, OFFERS, ACCOUNTS, PLANNED_SENDS
    )
    catalog = load(spark, source, CONTENT_CATALOG, extra_columns=True)

    output = resolve_output_folder(spark, output)
    sends, _ = run_concurrently(
        spark,
        partial(store_export, lines, output),
        partial(store_clean_catalog, catalog, output, output_format),
    )
    inputs = ReviewInputs(sends, offers, accounts, planned_sends)
    report_date = day_of(timestamp_ntz_lit(inputs.anchor))
    publisher = Publisher(inputs, output, as_of, rules, output_format)
    totals = compute_review_totals(sends, inputs.anchor, rules)
    content = catalog.select(*CONTENT_CATALOG.columns)
    creative_review, offer_review = run_concurrently(
        spark,
        partial(publisher.creative_review, totals, content, regex),
        partial(publisher.offer_review, totals),
    )
    list_for_delivery(spark, output, output_format)

    summary = union_all(
        [
            summarize_review("creative", creative_review),
            summarize_review("offer", offer_review),
        ]
    )
    return summary.select(
        "review",
        "window_days",
        F.lit(file_name).alias("file_name"),
        report_date.alias("report_date"),
        "flagged",
        "opportunity_cost",
    )
