"""Idempotent table writers: rerunning a job produces the same stored result."""

import re
from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from mailyield.sources import files
from mailyield.sources.literals import create_empty_df

# Spreadsheet-style CSV: a header row, doubled quotes and multiline cells. Spreadsheets do not
# distinguish empty strings from nulls, so an empty cell is null whether or not it is quoted.
CSV_DIALECT = {"header": "true", "escape": '"', "multiLine": "true"}
# Options that preserve whitespace, null columns and microsecond precision in text formats.
_TIMESTAMP_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}
_FORMAT_OPTIONS = {
    "csv": {
        **CSV_DIALECT,
        **_TIMESTAMP_OPTIONS,
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    },
    "json": {**_TIMESTAMP_OPTIONS, "ignoreNullFields": "false"},
}
# Up to this total row count, one task may write whole dates; larger writes are rebalanced by size.
_SMALL_DATE_ROWS = 1_000_000


def write_table(rows: DataFrame, path: str, format: str = "parquet") -> DataFrame:
    """Overwrite the table at ``path`` and read it back."""
    rows.write.save(path, format, mode="overwrite", **_FORMAT_OPTIONS.get(format, {}))
    return read_table(rows.sparkSession, path, rows.schema, format)


def write_partitioned(rows: DataFrame, path: str, column: str) -> DataFrame:
    """Overwrite the whole Parquet table at ``path``, partitioned by ``column``, and read it back."""
    writer = rows.write.partitionBy(column).option("partitionOverwriteMode", "static")
    writer.parquet(path, mode="overwrite")
    return read_table(rows.sparkSession, path, rows.schema)


def read_table(
    spark: SparkSession, path: str, schema: StructType | str, format: str = "parquet"
) -> DataFrame:
    """Read a table written by this library, or return an empty DataFrame if it does not exist."""
    if not files.exists(spark, path):
        return create_empty_df(spark, schema)
    reader = spark.read.options(**_FORMAT_OPTIONS.get(format, {}))
    if format == "csv":
        # By default a quoted empty string would be read as null, like an empty cell.
        reader = reader.option("nullValue", "\0")
    return reader.load(path, format, schema)


def overwrite_partitions(rows: DataFrame, path: str, *columns: str) -> None:
    """Overwrite only the partitions present in ``rows`` (dynamic partition overwrite)."""
    writer = rows.write.partitionBy(*columns).option(
        "partitionOverwriteMode", "dynamic"
    )
    writer.parquet(path, mode="overwrite")


def count_rows_by_date(rows: DataFrame, column: str) -> dict[date, int]:
    """Collect the row count per date. The result size is bounded by the number of dates."""
    return dict(rows.groupBy(column).count().collect())


def list_partition_dates(spark: SparkSession, path: str, column: str) -> list[date]:
    """List the partition dates of a date-partitioned table."""
    pattern = re.compile(rf"{column}=(\d{{4}}-\d\d-\d\d)")
    matches = map(pattern.fullmatch, files.list_names(spark, path))
    return [date.fromisoformat(match[1]) for match in matches if match]


def by_date(rows: DataFrame, column: str, row_counts: Mapping[date, int]) -> DataFrame:
    """Repartition so that each date is written as a few files of bounded size.

    Task count scales with the table while task size stays bounded, regardless of date skew.
    """
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    if sum(row_counts.values()) > _SMALL_DATE_ROWS:
        # Each split of a shuffle partition writes one file per date, so keep dates per partition low.
        return rows.hint("rebalance", max(len(row_counts), parallelism), column)
    # Rebalancing would make a single task write hundreds of small files.
    return rows.repartition(parallelism, column)


def replace_dates(
    rows: DataFrame, path: str, column: str, row_counts: Mapping[date, int]
) -> None:
    """Replace the given date partitions of a table with ``rows``.

    ``row_counts`` maps each date to replace to its row count. Existing partitions with a count of 0
    are emptied explicitly, since dynamic partition overwrite would skip them.
    """
    overwrite_partitions(by_date(rows, column, row_counts), path, column)
    for day in list_partition_dates(rows.sparkSession, path, column):
        if row_counts.get(day) == 0:
            write_table(rows.drop(column).limit(0), files.join(path, f"{column}={day}"))
