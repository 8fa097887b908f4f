"""Skew-tolerant joins to lookup tables."""

from collections.abc import Iterable, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailyield.operators.totals import filter_not_null


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    nulls_match: bool = False,
) -> DataFrame:
    """Equi-join to a lookup table, keeping tasks balanced when the join keys are skewed.

    All lookup tables grow with the business, so there is no broadcast hint: Spark broadcasts those
    under its size threshold. For larger ones, adaptive query execution (AQE) splits skewed
    partitions across tasks. That requires both sides to come directly from a shuffle, which is not
    the case for a lookup already grouped by the join keys. Null-safe equality gives the join its
    own shuffle keys, so skew join optimization can still apply.
    """
    if not nulls_match:
        lookup = filter_not_null(lookup, *keys)
    aliases = {key: f"_lookup_{key}" for key in keys}
    condition = F.expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in aliases.items())
    )
    return df.join(lookup.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def filter_by_keys(df: DataFrame, keys_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Semi-join to ``keys_df`` to avoid aggregating rows that would be dropped later.

    If ``keys_df`` is materialized and small, Spark applies this as a filter right after the scan.
    """
    return join_lookup(df, keys_df.select(*keys).distinct(), keys, "left_semi")


def join_stream_lookup(
    stream: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    *,
    broadcast_bytes: int = 64 * 2**20,
    salts: int = 64,
) -> DataFrame:
    """Left-join a lookup table in a stateful stream, where AQE cannot split skewed partitions.

    The lookup is broadcast if its estimated size is at most ``broadcast_bytes``. Otherwise it is
    replicated ``salts`` times and the stream is salted by partition ID.
    """
    row_bytes = F.octet_length(F.to_json(F.struct(*lookup.columns)))
    if (lookup.agg(F.sum(row_bytes)).first()[0] or 0) <= broadcast_bytes:
        return stream.join(F.broadcast(lookup), list(keys), "left")
    salted_stream = stream.withColumn("_salt", F.spark_partition_id() % salts)
    salted_lookup = lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1)))
    )
    return salted_stream.join(salted_lookup, [*keys, "_salt"], "left").drop("_salt")


def union_all(dfs: Iterable[DataFrame], *, pad: bool = False) -> DataFrame:
    """Union DataFrames by name, keeping duplicates. ``pad`` fills missing columns with null."""
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=pad), dfs)
