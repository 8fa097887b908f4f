"""Loading and validating the downloaded exports of the send log."""

from collections.abc import Sequence
from functools import partial, reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailyield.functions.cells import is_empty
from mailyield.functions.dates import month_of
from mailyield.session import run_concurrently
from mailyield.sources import files
from mailyield.sources.csv_records import UNPARSED
from mailyield.sources.exports import (
    EXPORT_PREFIX,
    ExportReader,
    bad_cells,
    parse_valid_lines,
    get_rejected_lines,
)
from mailyield.sources.literals import create_literal_df
from mailyield.sources.readers import Source
from mailyield.sources.scratch import resolve_output_folder
from mailyield.sources.writers import write_partitioned, write_table


def store_export(lines: DataFrame, output: str) -> DataFrame:
    """Overwrite ``send_log`` with the good lines, and ``send_log_quarantine`` with the others.

    The log is partitioned by ``send_month``. That lets the review windows skip most of the year,
    and is coarse enough to be written without a shuffle.
    """
    sends = parse_valid_lines(lines).withColumn("send_month", month_of("send_ts"))
    send_log, _ = run_concurrently(
        lines.sparkSession,
        partial(write_partitioned, sends, files.join(output, "send_log"), "send_month"),
        partial(
            write_table,
            get_rejected_lines(lines),
            files.join(output, "send_log_quarantine"),
        ),
    )
    return send_log


def validate_lines(lines: DataFrame, file_names: Sequence[str]) -> DataFrame:
    """Count empty and invalid cells per file and checked column, and report the first invalid cell.

    Only lines with an empty or invalid cell are exploded into one row per cell.
    """
    checks = bad_cells()
    cells = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.coalesce(name, UNPARSED).alias("cell"),
            is_invalid.alias("bad"),
        )
        for name, is_invalid in checks.items()
    ]
    issue_counts = (
        lines.filter(
            reduce(
                or_,
                (is_empty(name) | is_invalid for name, is_invalid in checks.items()),
            )
        )
        .select("file_name", "line_id", F.inline(F.array(*cells)))
        .filter(F.col("bad") | is_empty("cell"))
        .groupBy("file_name", "column_name")
        .agg(
            F.count_if(~F.col("bad")).alias("empty_cells"),
            F.count_if("bad").alias("bad_cells"),
            F.min(F.when(F.col("bad"), F.struct("line_id", "cell"))).alias("first_bad"),
        )
    )
    column_name = F.explode(F.lit(list(checks))).alias("column_name")
    file_names_df = create_literal_df(
        lines.sparkSession, zip(file_names), "file_name string"
    )
    line_counts = file_names_df.join(
        lines.groupBy("file_name").count(), "file_name", "left"
    )
    file_columns = line_counts.select("*", column_name)
    return file_columns.join(issue_counts, ["file_name", "column_name"], "left").select(
        "file_name",
        "column_name",
        F.zeroifnull("count").alias("line_count"),
        F.zeroifnull("empty_cells").alias("empty_cells"),
        F.zeroifnull("bad_cells").alias("bad_cells"),
        F.col("first_bad.line_id").alias("first_bad_line"),
        F.col("first_bad.cell").alias("first_bad_value"),
    )


def latest_export_load(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    prefix: str = EXPORT_PREFIX
) -> DataFrame:
    """Parse the latest numbered export into the typed send log and quarantine its invalid lines.

    ``source`` holds the ``send_exports`` table or the raw CSV downloads. Overwrites
    ``<output>/send_log`` and ``<output>/send_log_quarantine``, and returns the former. Fails if
    there is no numbered export or a column is missing.
    """
    reader = ExportReader(spark, source, prefix)
    send_log = store_export(
        reader.lines(reader.newest()), resolve_output_folder(spark, output)
    )
    return send_log.drop("send_month")


def export_validation(
    spark: SparkSession, source: Source, *, prefix: str = EXPORT_PREFIX
) -> DataFrame:
    """Count the empty and invalid cells in each column of every downloaded file.

    A malformed line (unclosed quote or wrong number of cells) counts as invalid in every column.
    A column missing from a file counts as empty in every line.
    """
    reader = ExportReader(spark, source, prefix)
    return validate_lines(reader.all_lines(), reader.file_names)
