"""Loading the manually maintained lookup tables and validating their join keys."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailyield.functions.text import content_id
from mailyield.operators.joins import union_all
from mailyield.operators.lookups import get_active_offers, get_primary_accounts
from mailyield.session import run_concurrently
from mailyield.sources import files
from mailyield.sources.readers import Source, load_tables
from mailyield.sources.schemas import ACCOUNTS, CONTENT_CATALOG, OFFERS
from mailyield.sources.scratch import resolve_output_folder
from mailyield.sources.writers import write_table


def find_invalid_keys(lookup: DataFrame, key: str) -> DataFrame:
    """Find null keys, which never match in a join, and duplicate keys, which cause join fan-out.

    ``distinct_rows`` is 1 for exact duplicates and greater than 1 for conflicting rows.
    """
    row_counts = lookup.groupBy(*lookup.columns).agg(F.count("*").alias("copies"))
    key_counts = row_counts.groupBy(key).agg(
        F.sum("copies").alias("row_count"), F.count("*").alias("distinct_rows")
    )
    return key_counts.filter(F.isnull(key) | (F.col("row_count") > 1)).select(
        F.when(F.isnull(key), "null_key").otherwise("repeated_key").alias("problem"),
        F.coalesce(F.col(key).cast("string"), F.lit("")).alias("key_value"),
        "row_count",
        "distinct_rows",
    )


def lookup_tables_load(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    output_format: str = "parquet",
) -> DataFrame:
    """Write the prepared lookup tables and report keys that would drop or duplicate report rows.

    Overwrites the active ``offers``, the primary ``accounts`` with their ``dataset`` and the
    ``content_catalog`` with its ``content_id`` under ``<output>/lookups``. Invalid rows are kept.
    """
    offers, accounts, content = load_tables(
        spark, source, OFFERS, ACCOUNTS, CONTENT_CATALOG
    )
    folder = files.join(resolve_output_folder(spark, output), "lookups")

    def write_and_validate(table_name: str, lookup: DataFrame, key: str) -> DataFrame:
        stored = write_table(lookup, files.join(folder, table_name), output_format)
        return find_invalid_keys(stored, key).select(
            F.lit(table_name).alias("table_name"), "*"
        )

    lookup_specs = [
        (OFFERS.name, get_active_offers(offers), "offer_id"),
        (ACCOUNTS.name, get_primary_accounts(accounts), "dataset"),
        (
            CONTENT_CATALOG.name,
            content.withColumn("content_id", content_id()),
            "content_id",
        ),
    ]
    return union_all(
        run_concurrently(
            spark, *(partial(write_and_validate, *spec) for spec in lookup_specs)
        )
    )
