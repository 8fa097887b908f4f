"""Publish reviews as dated bundles of formatted, sorted sheets.

A bundle has one sheet of flags per window (``flagged_14_days``, ``flagged_30_days``) and an
``upcoming`` sheet.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailyield.functions.dates import format_report_date
from mailyield.functions.display import (
    format_currency,
    fill_no_history,
    percent,
    round_metric,
)
from mailyield.operators.flags import CREATIVE_KEYS, OFFER_KEYS
from mailyield.operators.joins import union_all
from mailyield.operators.trailing import explode_trailing_windows
from mailyield.plans.reviews.underperformers import (
    CreativeTotals,
    build_creative_report,
    build_offer_report,
    compute_review_totals,
)
from mailyield.plans.reviews.upcoming import (
    PLAN_COLUMNS,
    ReviewInputs,
    build_upcoming_creative_report,
    build_upcoming_offer_report,
)
from mailyield.session import run_concurrently
from mailyield.settings import (
    CREATIVE_HISTORY_DAYS,
    OFFER_HISTORY_DAYS,
    REVIEW_RULES,
    LossRules,
    get_default_as_of,
)
from mailyield.sources.bundles import Bundle, get_latest_bundles, publish_bundle
from mailyield.sources.readers import Source, as_source_config, load
from mailyield.sources.schemas import CONTENT_CATALOG
from mailyield.sources.scratch import materialize, resolve_output_folder

BUNDLE_PREFIX = "review_"
FLAG_SHEET = "flagged_{}_days"
UPCOMING_SHEET = "upcoming"

# Name suffixes that identify currency and CTR columns.
_MONEY_COLUMNS = ("revenue", "ecpm", "ecpm_diff", "opportunity_cost")
_CLICK_RATE_COLUMNS = ("ctr", "ctr_diff")


def format_money(report: DataFrame) -> DataFrame:
    """Format the report's monetary columns as currency strings."""
    money_cols = [name for name in report.columns if name.endswith(_MONEY_COLUMNS)]
    return report.withColumns({name: format_currency(name) for name in money_cols})


def format_creative_report(report: DataFrame) -> DataFrame:
    """Format currency and CTR columns, first rounding all of them except revenue."""
    rate_cols = [name for name in report.columns if name.endswith(_CLICK_RATE_COLUMNS)]
    money_cols = [name for name in report.columns if name.endswith(_MONEY_COLUMNS)]
    rounded = {
        name: round_metric(name)
        for name in rate_cols + money_cols
        if not name.endswith("revenue")
    }
    return format_money(report.withColumns(rounded)).withColumns(
        {name: percent(name) for name in rate_cols}
    )


def format_upcoming(report: DataFrame, history_days: int) -> DataFrame:
    """Format the currency columns of planned sends and fill nulls with a no-history message.

    Nulls in ``scheduled_ts`` and ``account_rep`` are preserved.
    """
    fill_cols = [
        name for name in report.columns if name not in ("scheduled_ts", "account_rep")
    ]
    return format_money(report).withColumns(fill_no_history(fill_cols, history_days))


@dataclass(frozen=True)
class Review:
    """A published review with its bundle, grouping keys and unformatted flags."""

    bundle: Bundle
    keys: Sequence[str]
    windows: Sequence[int]
    flags: DataFrame

    def read_flag_sheets(self) -> DataFrame:
        """Read and union the stored flag sheets, adding ``report_label`` and ``window_days``."""
        label = format_report_date(F.lit(self.bundle.report_date)).alias("report_label")
        return union_all(
            self.bundle.read(self.flags.sparkSession, FLAG_SHEET.format(days)).select(
                label, F.lit(days).alias("window_days"), "*"
            )
            for days in self.windows
        )


@dataclass(frozen=True)
class Publisher:
    """Publishes the reviews for one set of inputs under ``root``.

    Bundle names use the latest send date, falling back to ``as_of`` if no send has a timestamp.
    """

    inputs: ReviewInputs
    root: str
    as_of: datetime | None
    rules: LossRules = REVIEW_RULES
    output_format: str = "parquet"

    def offer_review(self, windowed: DataFrame) -> Review:
        """Publish ``review_offer_<date>`` from the same input that ``build_offer_report`` takes."""
        flags = materialize(
            build_offer_report(windowed, self.inputs.offers, self.rules)
        )
        upcoming = build_upcoming_offer_report(self.inputs, flags, self.as_of)
        formatted_upcoming = format_upcoming(upcoming, OFFER_HISTORY_DAYS)
        return self._publish(
            "offer", OFFER_KEYS, flags, format_money(flags), formatted_upcoming
        )

    def creative_review(
        self, totals: DataFrame, content: DataFrame, regex: bool
    ) -> Review:
        """Publish ``review_creative_<date>`` from the output of ``compute_review_totals``."""
        inputs = self.inputs
        sends = self.inputs.sends
        offers = self.inputs.offers
        creative_totals = CreativeTotals.of(totals, sends, offers, self.rules)

        def build_flags() -> DataFrame:
            report = build_creative_report(
                creative_totals, sends, offers, content, inputs.anchor, self.rules
            )
            return materialize(report)

        def build_upcoming() -> DataFrame:
            flagged = creative_totals.losing
            verticals = creative_totals.verticals
            return build_upcoming_creative_report(
                inputs, flagged, verticals, self.as_of, regex=regex
            )

        flags, upcoming = run_concurrently(
            sends.sparkSession, build_flags, build_upcoming
        )
        formatted_upcoming = format_upcoming(upcoming, CREATIVE_HISTORY_DAYS)
        formatted_flags = format_creative_report(flags)
        return self._publish(
            "creative", CREATIVE_KEYS, flags, formatted_flags, formatted_upcoming
        )

    def _publish(
        self,
        review_type: str,
        keys: Sequence[str],
        flags: DataFrame,
        formatted_flags: DataFrame,
        formatted_upcoming: DataFrame,
    ) -> Review:
        sheets = {
            FLAG_SHEET.format(days): formatted_flags.filter(
                F.col("window_days") == days
            )
            .drop("window_days")
            .orderBy(*keys)
            for days in self.rules.windows
        }
        sheets[UPCOMING_SHEET] = formatted_upcoming.orderBy(*PLAN_COLUMNS)
        report_date = (self.inputs.anchor or self.as_of or get_default_as_of()).date()
        prefix = f"{BUNDLE_PREFIX}{review_type}_"
        bundle = publish_bundle(
            flags.sparkSession,
            self.root,
            prefix,
            report_date,
            sheets,
            self.output_format,
        )
        return Review(bundle, keys, self.rules.windows, flags)


def offer_review_publish(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    as_of: datetime | None = None,
    rules: LossRules = REVIEW_RULES,
    output_format: str = "parquet",
) -> DataFrame:
    """Publish the offer review as a dated bundle, and return its flag sheets as stored.

    Writes ``<output>/review_offer_<date>``. A rerun overwrites only that date's bundle.
    """
    inputs = ReviewInputs.load(spark, source)
    publisher = Publisher(
        inputs, resolve_output_folder(spark, output), as_of, rules, output_format
    )
    windowed = explode_trailing_windows(inputs.sends, inputs.anchor, rules.windows)
    return publisher.offer_review(windowed).read_flag_sheets()


def creative_review_publish(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    as_of: datetime | None = None,
    rules: LossRules = REVIEW_RULES,
    regex: bool = False,
    output_format: str = "parquet",
) -> DataFrame:
    """Publish the creative review as a dated bundle, and return each flagged creative as stored.

    Writes ``<output>/review_creative_<date>``. A rerun overwrites only that date's bundle.
    ``regex`` enables regex matching of planned creatives, as in ``upcoming_creative_regex_match``.
    """
    inputs = ReviewInputs.load(spark, source)
    content = load(spark, source, CONTENT_CATALOG)
    publisher = Publisher(
        inputs, resolve_output_folder(spark, output), as_of, rules, output_format
    )
    totals = compute_review_totals(inputs.sends, inputs.anchor, rules)
    stored_flags = publisher.creative_review(totals, content, regex).read_flag_sheets()
    metric_cols = [
        "creative_revenue",
        "creative_ecpm",
        "creative_ctr",
        "opportunity_cost",
    ]
    return stored_flags.select(
        "report_label", "window_days", *CREATIVE_KEYS, *metric_cols
    ).distinct()


def read_latest_reports(
    spark: SparkSession,
    root: str,
    sheet: str,
    prefix: str = BUNDLE_PREFIX,
    count: int = 2,
) -> DataFrame:
    """Read one sheet from the most recently written bundles matching ``prefix``, for delivery.

    Adds ``recency`` (1 for the latest write) and ``report_date``. Columns missing from a bundle
    are filled with nulls.
    """
    bundles = get_latest_bundles(spark, root, prefix, count)
    if not bundles:
        raise FileNotFoundError(f"no published bundle '{prefix}*' in {root}")
    sheets = [
        bundle.read(spark, sheet).select(
            F.lit(recency).alias("recency"),
            F.lit(bundle.report_date).alias("report_date"),
            "*",
        )
        for recency, bundle in enumerate(bundles, start=1)
    ]
    return union_all(sheets, pad=True)


def latest_reports(
    spark: SparkSession,
    source: Source,
    *,
    sheet: str = UPCOMING_SHEET,
    prefix: str = BUNDLE_PREFIX,
    count: int = 2,
) -> DataFrame:
    """Read one sheet from the most recently published bundles in a report folder."""
    return read_latest_reports(
        spark, as_source_config(source).path, sheet, prefix, count
    )
