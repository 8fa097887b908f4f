"""Affiliate identity resolution: an id can cover several lists, and a list can change its id."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailyield.operators.components import add_connected_components
from mailyield.operators.joins import join_lookup
from mailyield.operators.lookups import apply_affiliate_overrides
from mailyield.operators.totals import filter_not_null, sum_measure, aggregate_measures
from mailyield.sources.readers import Source, load, load_tables
from mailyield.sources.schemas import AFFILIATE_OVERRIDES, SENDS
from mailyield.sources.scratch import materialize


def find_shared_ids(sends: DataFrame, overrides: DataFrame) -> DataFrame:
    """Return one row per shared affiliate id and list, with the list's share of the id's sends."""
    affiliate_lists = (
        filter_not_null(
            apply_affiliate_overrides(sends, overrides), "affiliate_id", "dp_pub"
        )
        .groupBy("affiliate_id", "dp_pub")
        .agg(
            F.count("*").alias("drops"),
            sum_measure("revenue").alias("revenue"),
            F.min("send_ts").alias("first_send_ts"),
            F.max("send_ts").alias("last_send_ts"),
        )
    )
    affiliate_lists = materialize(affiliate_lists)
    shared_ids = (
        affiliate_lists.groupBy("affiliate_id")
        .agg(F.count("*").alias("list_count"), F.sum("drops").alias("affiliate_drops"))
        .filter("list_count > 1")
    )
    return join_lookup(affiliate_lists, shared_ids, ["affiliate_id"], "inner").select(
        "affiliate_id",
        "dp_pub",
        "list_count",
        "drops",
        "revenue",
        "first_send_ts",
        "last_send_ts",
        (F.col("drops") / F.col("affiliate_drops")).alias("drop_share"),
    )


def group_lists_by_identity(sends: DataFrame) -> DataFrame:
    """Assign each list to a connected component of lists linked by logged affiliate ids.

    To avoid pairwise edges, each list is linked only to the first list of each of its ids.
    """
    keys = ["dp_pub", "affiliate_id"]
    affiliate_lists = materialize(
        aggregate_measures(
            filter_not_null(sends, "dp_pub"), keys, ["revenue"], keep_null_keys=True
        )
    )
    first_lists = affiliate_lists.groupBy("affiliate_id").agg(
        F.min("dp_pub").alias("first_list")
    )
    with_first_list = join_lookup(affiliate_lists, first_lists, ["affiliate_id"])

    # Attribute each id to its first list so that it is counted exactly once per group.
    vertices = with_first_list.groupBy("dp_pub").agg(
        F.count_if(F.col("dp_pub") == F.col("first_list")).alias("affiliates"),
        sum_measure("revenue").alias("revenue"),
    )
    edges = with_first_list.select("dp_pub", "first_list")
    members = materialize(
        add_connected_components(vertices, "dp_pub", edges, "group_id")
    )
    group_totals = members.groupBy("group_id").agg(
        F.count("*").alias("group_lists"),
        F.sum("affiliates").alias("group_affiliates"),
        sum_measure("revenue").alias("group_revenue"),
    )
    return join_lookup(members.select("dp_pub", "group_id"), group_totals, ["group_id"])


def shared_affiliate_ids(spark: SparkSession, source: Source) -> DataFrame:
    """Find affiliate ids that still cover several lists after overrides are applied.

    Their health scores mix different lists, so they are candidates for further overrides.
    """
    return find_shared_ids(*load_tables(spark, source, SENDS, AFFILIATE_OVERRIDES))


def affiliate_identity_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Group lists by publisher, as inferred from shared or changed affiliate ids."""
    return group_lists_by_identity(load(spark, source, SENDS))
