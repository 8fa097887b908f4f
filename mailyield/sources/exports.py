"""Read downloaded exports of the send log.

Each download is a full export of the past year, saved as ``<prefix> (n).csv`` with an increasing
sequence number. Downloads are either landed as strings in the ``send_exports`` table or stored
directly in the input folder, each as a CSV file or a folder of CSV part files.
"""

import re
from dataclasses import replace
from functools import cached_property, partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from mailyield.functions.cells import parse_cell, is_malformed, is_empty
from mailyield.operators.joins import union_all
from mailyield.session import run_concurrently
from mailyield.sources import files
from mailyield.sources.csv_records import RECORD_NUMBER, UNPARSED, read_records
from mailyield.sources.readers import Source, as_source_config, conform_to_schema, load
from mailyield.sources.schemas import SEND_EXPORTS, SENDS, TABLES, TEXT, Table

EXPORT_PREFIX = "send_log"

_LINES_TABLE = Table(
    SEND_EXPORTS.name, StructType([*SEND_EXPORTS.schema, StructField(UNPARSED, TEXT)])
)


class NoExportError(FileNotFoundError):
    """Raised when the source contains no export to read."""


class ExportReader:
    """Read a source's downloaded files as raw lines with the ``send_exports`` columns."""

    def __init__(
        self, spark: SparkSession, source: Source, prefix: str = EXPORT_PREFIX
    ) -> None:
        self._spark = spark
        self._folder = as_source_config(source)
        self._prefix = prefix
        has_landing_table = files.exists(spark, self._folder.path_of(SEND_EXPORTS))
        self._landed = None
        if has_landing_table:
            null_string = F.lit(None).cast(TEXT)
            self._landed = load(spark, source, SEND_EXPORTS).withColumn(
                UNPARSED, null_string
            )

    @cached_property
    def file_names(self) -> list[str]:
        """All download names, numbered or not. In a folder, every CSV except the input tables."""
        if self._landed is not None:
            return [
                name
                for (name,) in self._landed.select("file_name").distinct().collect()
            ]
        config = replace(self._folder, format="csv")
        table_paths = {config.path_of(table) for table in TABLES}
        names = (
            name
            for name in files.list_names(self._spark, config.path)
            if name[0] not in "._"
        )
        return [
            name
            for name in names
            if name.lower().endswith(".csv")
            and files.join(config.path, name) not in table_paths
        ]

    def numbered(self) -> dict[int, str]:
        """Map export numbers to file names, in descending numeric order: (10) before (9)."""
        pattern = re.compile(re.escape(self._prefix) + r" \((0|[1-9][0-9]*)\)\.csv")
        matches = filter(None, map(pattern.fullmatch, self.file_names))
        return dict(
            sorted(((int(match[1]), match[0]) for match in matches), reverse=True)
        )

    def newest(self) -> str:
        """Return the file name of the highest-numbered export."""
        if names := list(self.numbered().values()):
            return names[0]
        raise NoExportError(f"no '{self._prefix} (n).csv' in {self._folder.path}")

    def lines(self, file_name: str) -> DataFrame:
        """Read one file's lines, keeping the raw text of malformed lines in ``UNPARSED``."""
        if self._landed is not None:
            return self._landed.filter(F.col("file_name") == file_name)
        return conform_to_schema(self._records(file_name), _LINES_TABLE, self._folder)

    def all_lines(self) -> DataFrame:
        """Read all files' lines. Some may not be exports, so missing columns are null-filled."""
        if self._landed is not None:
            return self._landed
        if not self.file_names:
            raise NoExportError(f"no download in {self._folder.path}")
        dfs = run_concurrently(
            self._spark, *(partial(self._records, n) for n in self.file_names)
        )
        return union_all(
            conform_to_schema(df, _LINES_TABLE, self._folder, pad=True) for df in dfs
        )

    def _records(self, file_name: str) -> DataFrame:
        path = files.join(self._folder.path, file_name)
        metadata_columns = {
            "line_id": F.col(RECORD_NUMBER),
            "file_name": F.lit(file_name),
        }
        return read_records(self._spark, path, self._folder.options).withColumns(
            metadata_columns
        )


def bad_cells() -> dict[str, Column]:
    """Map each non-string column to a condition matching malformed values or unparsed lines."""
    typed_fields = [field for field in SENDS.schema if field.dataType != TEXT]
    return {
        f.name: is_malformed(f.name, f.dataType) | F.isnotnull(UNPARSED)
        for f in typed_fields
    }


def parse_valid_lines(lines: DataFrame) -> DataFrame:
    """Parse lines with no invalid cells into ``line_id`` and the typed ``sends`` columns."""
    typed_columns = [parse_cell(f.name, f.dataType).alias(f.name) for f in SENDS.schema]
    return lines.filter(~reduce(or_, bad_cells().values())).select(
        "line_id", *typed_columns
    )


def get_rejected_lines(lines: DataFrame, *, undated_too: bool = False) -> DataFrame:
    """Return the raw lines that fail validation, along with their ``failing_columns``."""
    failures = bad_cells()
    if undated_too:
        failures["send_ts"] |= is_empty("send_ts")
    names = F.array_compact(
        F.array(*(F.when(failed, name) for name, failed in failures.items()))
    )
    return lines.filter(reduce(or_, failures.values())).withColumn(
        "failing_columns", names
    )
