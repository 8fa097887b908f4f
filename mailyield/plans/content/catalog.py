"""Content catalog cleaning and per-offer inventory counts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailyield.functions.text import content_id, content_pitch, digest, parse_id_list
from mailyield.operators.components import add_connected_components
from mailyield.operators.inventory import (
    count_content_by_id_list,
    count_inventory_by_offer,
)
from mailyield.operators.joins import join_lookup
from mailyield.operators.totals import filter_not_null
from mailyield.sources import files
from mailyield.sources.readers import Source, load, load_tables
from mailyield.sources.schemas import CONTENT_CATALOG, OFFERS
from mailyield.sources.scratch import materialize, resolve_output_folder
from mailyield.sources.writers import write_table


def clean_catalog(content: DataFrame) -> DataFrame:
    """Shorten content ids to the send log's format and add ``content_pitch``, keeping all rows."""
    return content.withColumns(
        {"reporting_content_id": content_id(), "content_pitch": content_pitch()}
    )


def store_clean_catalog(
    content: DataFrame, output: str, output_format: str
) -> DataFrame:
    """Overwrite ``<output>/content_catalog_clean``, and return it."""
    path = files.join(output, "content_catalog_clean")
    return write_table(clean_catalog(content), path, output_format)


def group_offers_by_content(content: DataFrame, offers: DataFrame) -> DataFrame:
    """Assign each offer to a family: a connected component of offers linked by shared content.

    To avoid pairwise edges, each offer in an id list is linked only to the list's lowest offer id.
    """
    known_offers = filter_not_null(offers, "offer_id").select("offer_id").distinct()
    offer_refs = count_content_by_id_list(content).select(
        digest("offer_ids").alias("list_key"),
        "pieces",
        parse_id_list("offer_ids").alias("ids"),
    )
    offer_refs = offer_refs.select(
        "list_key", "pieces", F.explode("ids").alias("offer_id")
    )
    offer_refs = materialize(
        join_lookup(offer_refs, known_offers, ["offer_id"], "left_semi")
    )
    id_lists = offer_refs.groupBy("list_key", "pieces").agg(
        F.min("offer_id").alias("first_offer")
    )
    edges = join_lookup(offer_refs, id_lists.drop("pieces"), ["list_key"])

    # Attribute each id list's content to its lowest offer id so it is counted once per family.
    content_counts = id_lists.groupBy(F.col("first_offer").alias("offer_id")).agg(
        F.sum("pieces").alias("pieces")
    )
    members = join_lookup(known_offers, content_counts, ["offer_id"])
    members = materialize(
        add_connected_components(
            members, "offer_id", edges.select("offer_id", "first_offer"), "family_id"
        )
    )
    family_totals = members.groupBy("family_id").agg(
        F.count("*").alias("family_size"),
        F.zeroifnull(F.sum("pieces")).alias("family_pieces"),
    )
    return join_lookup(members.drop("pieces"), family_totals, ["family_id"])


def content_catalog_clean(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    output_format: str = "parquet",
) -> DataFrame:
    """Write the content catalog with shortened ids and each item's pitch resolved.

    Overwrites ``<output>/content_catalog_clean``. Duplicate rows and ids are kept. Columns outside
    the declared schema are written but not returned.
    """
    content = load(spark, source, CONTENT_CATALOG, extra_columns=True)
    cleaned = store_clean_catalog(
        content, resolve_output_folder(spark, output), output_format
    )
    return cleaned.select(*CONTENT_CATALOG.columns, "content_pitch")


def offer_content_inventory(spark: SparkSession, source: Source) -> DataFrame:
    """Count the custom content available for each offer, across all id lists that reference it."""
    return count_inventory_by_offer(load(spark, source, CONTENT_CATALOG))


def offer_content_families(spark: SparkSession, source: Source) -> DataFrame:
    """Group offers that share custom content, to assess the impact of retiring a content item."""
    return group_offers_by_content(*load_tables(spark, source, CONTENT_CATALOG, OFFERS))
