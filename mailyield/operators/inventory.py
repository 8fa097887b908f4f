"""Custom content inventory counts per offer."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailyield.functions.text import parse_id_list
from mailyield.operators.joins import join_lookup
from mailyield.operators.repeats import repeat_rows
from mailyield.operators.totals import filter_not_null


def count_content_by_id_list(content: DataFrame) -> DataFrame:
    """Count content ``pieces`` per distinct, manually entered ``offer_ids`` string."""
    return (
        filter_not_null(content, "offer_ids")
        .groupBy("offer_ids")
        .agg(F.count("*").alias("pieces"))
    )


def count_inventory_by_id_list(content: DataFrame) -> DataFrame:
    """Return ``content_inventory`` per offer and ID list, as shown in the creative review.

    An offer gets one row per occurrence in each distinct list. IDs are parsed without trimming.
    """
    return count_content_by_id_list(content).select(
        F.explode(parse_id_list("offer_ids", trim=False)).alias("offer_id"),
        F.col("pieces").alias("content_inventory"),
    )


def count_inventory_by_offer(content: DataFrame) -> DataFrame:
    """Return each offer's total ``content_inventory`` and the number of ``id_lists`` it is in."""
    occurrences = (
        count_content_by_id_list(content)
        .select("pieces", F.sort_array(parse_id_list("offer_ids")).alias("ids"))
        .select("*", F.posexplode("ids").alias("position", "offer_id"))
    )
    is_duplicate = F.get("ids", F.col("position") - 1).eqNullSafe(F.col("offer_id"))
    return occurrences.groupBy("offer_id").agg(
        F.sum("pieces").alias("content_inventory"),
        F.count_if(~is_duplicate).alias("id_lists"),
    )


def join_inventory(
    df: DataFrame, content: DataFrame, *, merged: bool = False
) -> DataFrame:
    """Add ``content_inventory``, repeating each row per ID list of its offer unless ``merged``.

    Fanning out in the join would send all rows for a frequently listed offer to a single task. To
    avoid this skew, the join only adds a repeat count and the rows are expanded afterwards.
    """
    if merged:
        return join_lookup(
            df, count_inventory_by_offer(content).drop("id_lists"), ["offer_id"]
        )
    repeat_counts = (
        count_inventory_by_id_list(content)
        .groupBy("offer_id", "content_inventory")
        .count()
    )
    joined = join_lookup(df, repeat_counts, ["offer_id"])
    return repeat_rows(joined, F.coalesce("count", F.lit(1)), "repeat").drop(
        "count", "repeat"
    )
