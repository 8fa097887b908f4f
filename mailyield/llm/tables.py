"""Document table helpers shared by several operators."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mailyield.sources import files
from mailyield.sources.scratch import materialize

# Broadcast thresholds: a row count for tables of a few numeric columns, bytes for wider ones.
BROADCAST_ROWS = 1_000_000
BROADCAST_BYTES = 2**24
_NARROW_ROW_BYTES = 64


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read the named Parquet table from the folder."""
    return spark.read.parquet(files.join(folder, f"{table}.parquet"))


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's shuffle partition count, before adaptive execution coalesces any."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def broadcast_if_few_rows(narrow_df: DataFrame) -> DataFrame:
    """Count the rows and add a broadcast hint if within ``BROADCAST_ROWS``, to avoid a shuffle."""
    return F.broadcast(narrow_df) if narrow_df.count() <= BROADCAST_ROWS else narrow_df


def broadcast_if_small_payload(df: DataFrame, payload_column: str) -> DataFrame:
    """Like ``broadcast_if_few_rows``, but by byte size, for rows with one text or binary column."""
    (estimated_bytes,) = df.agg(
        F.sum(F.octet_length(payload_column) + _NARROW_ROW_BYTES)
    ).first()
    return F.broadcast(df) if (estimated_bytes or 0) <= BROADCAST_BYTES else df


def only(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the documents whose ``doc_id`` is in ``ids``."""
    included_ids = broadcast_if_few_rows(ids.select("doc_id"))
    return docs.join(included_ids, "doc_id", "left_semi").to(docs.schema)


def exclude_doc_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the documents whose ``doc_id`` is not in ``ids``."""
    excluded_ids = broadcast_if_few_rows(ids.select("doc_id"))
    return docs.join(excluded_ids, "doc_id", "left_anti").to(docs.schema)


def deduplicate_by_doc_id(docs: DataFrame) -> DataFrame:
    """Return one row per ``doc_id``, for operators whose results refer to documents by id.

    Rows with a null id are dropped. Among duplicates, the row whose text sorts last is kept. Only
    duplicate rows are shuffled in full; detecting them reads just the id column.
    """
    valid_docs = docs.filter(F.col("doc_id").isNotNull())
    duplicate_ids = valid_docs.groupBy("doc_id").count().filter("count > 1")
    if duplicate_ids.count() == 0:
        return valid_docs
    duplicate_ids = materialize(duplicate_ids)
    dedup_window = Window.partitionBy("row.doc_id").orderBy(
        F.desc("row.text"), F.to_json("row")
    )
    duplicates = only(valid_docs, duplicate_ids).select(F.struct("*").alias("row"))
    deduplicated = duplicates.withColumn(
        "rank", F.row_number().over(dedup_window)
    ).filter("rank = 1")
    return exclude_doc_ids(valid_docs, duplicate_ids).union(
        deduplicated.select("row.*")
    )
