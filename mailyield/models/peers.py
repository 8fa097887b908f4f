"""Peer groups: lists clustered by the mix of verticals that they mail."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from mailyield.operators.joins import join_lookup
from mailyield.operators.running import add_exclusive_running_total
from mailyield.operators.totals import aggregate_measures
from mailyield.sources.literals import create_literal_df
from mailyield.sources.readers import Source, load
from mailyield.sources.schemas import SENDS
from mailyield.sources.scratch import materialize

SEED = 1


def compute_vertical_shares(sends: DataFrame) -> DataFrame:
    """Compute ``drops`` per list and vertical, and their ``share`` of the list's sends."""
    counts = aggregate_measures(sends, ["dp_pub", "vertical"], ["drops"])
    list_totals = counts.groupBy("dp_pub").agg(F.sum("drops").alias("list_drops"))
    return join_lookup(counts, list_totals, ["dp_pub"]).selectExpr(
        *counts.columns, "drops / list_drops AS share"
    )


def build_list_features(shares: DataFrame) -> DataFrame:
    """Encode each list's shares as a sparse ``features`` vector with one dimension per vertical."""
    verticals = shares.select("vertical", F.lit(1).alias("one")).distinct()
    vertical_indices = add_exclusive_running_total(
        verticals, ["vertical"], "one", "coordinate"
    )
    entries = F.sort_array(F.collect_list(F.struct("coordinate", "share")))
    sparse_struct = F.struct(
        F.lit(0).alias("type"),
        F.lit(vertical_indices.count()).alias("size"),
        entries["coordinate"].alias("indices"),
        entries["share"].alias("values"),
    )
    # Spark has no built-in function to create a sparse vector, so round-trip its fields via JSON.
    schema = StructType([StructField("features", VectorUDT())])
    vector = F.from_json(F.to_json(F.struct(sparse_struct.alias("features"))), schema)[
        "features"
    ]
    indexed_shares = join_lookup(shares, vertical_indices, ["vertical"])
    return indexed_shares.groupBy("dp_pub").agg(vector.alias("features"))


def cluster_lists(shares: DataFrame, groups: int) -> DataFrame:
    """Assign each list a ``peer_group`` using k-means on its shares.

    The number of clusters is capped at the number of distinct feature vectors.
    """
    features = materialize(build_list_features(shares)).withColumn(
        "key", F.xxhash64("features")
    )
    distinct_keys = sorted(
        key for (key,) in features.select("key").distinct().take(groups + 1)
    )
    if len(distinct_keys) <= groups:
        cluster_ids = create_literal_df(
            shares.sparkSession, enumerate(distinct_keys), "peer_group int, key long"
        )
        assignments = features.join(cluster_ids, "key")
    else:
        kmeans = KMeans(
            k=groups, seed=SEED, maxIter=40, tol=1e-3, predictionCol="peer_group"
        )
        assignments = kmeans.fit(features).transform(features)
    return assignments.select("dp_pub", "peer_group")


def compute_centroid_distances(shares: DataFrame, assignments: DataFrame) -> DataFrame:
    """Return each list with its peer group and Euclidean ``distance`` to the group's centroid.

    A list has rows only for the verticals it mails. The missing verticals' contribution to the
    squared distance is the centroid's squared norm minus its squared components for those rows.
    """
    assigned_shares = join_lookup(shares, assignments, ["dp_pub"], "inner")
    cluster_sizes = assignments.groupBy("peer_group").count()
    share_totals = assigned_shares.groupBy("peer_group", "vertical").agg(
        F.sum("share").alias("summed")
    )
    centroids = materialize(
        join_lookup(share_totals, cluster_sizes, ["peer_group"]).selectExpr(
            "peer_group", "vertical", "summed / count AS mean"
        )
    )
    mean = F.col("mean")
    deviation = F.col("share") - F.col("mean")
    squared_norms = centroids.groupBy("peer_group").agg(
        F.sum(mean * mean).alias("squared_length")
    )
    list_stats = (
        join_lookup(assigned_shares, centroids, ["peer_group", "vertical"])
        .groupBy("dp_pub", "peer_group")
        .agg(
            F.sum("drops").alias("drops"),
            F.min(F.struct(-F.col("drops"), "vertical"))["vertical"].alias(
                "top_vertical"
            ),
            F.sum(deviation * deviation - mean * mean).alias("own_part"),
        )
    )
    distance = F.sqrt(
        F.greatest(F.col("own_part") + F.col("squared_length"), F.lit(0.0))
    )
    return join_lookup(list_stats, squared_norms, ["peer_group"]).select(
        "dp_pub", "drops", "top_vertical", "peer_group", distance.alias("distance")
    )


def list_peer_groups(
    spark: SparkSession, source: Source, *, groups: int = 6
) -> DataFrame:
    """Cluster lists by the mix of verticals they mail, forming peer groups for benchmarking."""
    shares = materialize(compute_vertical_shares(load(spark, source, SENDS)))
    return compute_centroid_distances(shares, cluster_lists(shares, groups))
