"""Parallel CSV reader that supports multiline fields and preserves malformed records.

Spark's built-in reader either splits a file and breaks multiline fields, or reads it in a single
task where an unclosed quote consumes the rest of the file. This reader loads the file as text and
merges lines only if they form a well-formed record with the same field count as the header. Every
other line is treated as a single record, and is kept as unparsed text if it is malformed.
"""

import csv
import io
import re
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mailyield.operators.components import add_connected_components
from mailyield.operators.running import add_exclusive_running_total
from mailyield.sources import files
from mailyield.sources.literals import create_literal_df
from mailyield.sources.scratch import materialize

# Metadata columns appended to the source columns.
RECORD_NUMBER = "record_number"
UNPARSED = "unparsed_record"

_HEADER_BYTES = 2**20
_BLOCK_KEYS = ["file", "block"]
_LINE_END = r"\r?\n?\z"


@dataclass(frozen=True)
class _Dialect:
    sep: str
    quote: str
    escape: str
    encoding: str

    @classmethod
    def of(cls, options: Mapping[str, str]) -> "_Dialect":
        sep = options.get("sep", options.get("delimiter", ","))
        quote = options.get("quote", '"')
        encoding = options.get("encoding", "UTF-8")
        return cls(
            sep.replace(r"\t", "\t"), quote, options.get("escape", quote), encoding
        )

    def cells(self, *parts: Column, stray_quotes: bool = True) -> Column:
        """Count the fields in the concatenated ``parts``; null if the record is malformed."""
        sep, quote, escape = map(re.escape, (self.sep, self.quote, self.escape))
        escaped_char = quote if quote == escape else "(?s:.)"
        quoted_pattern = (
            f"{quote}(?:[^{quote}{escape}]++|{escape}{escaped_char})*+{quote}"
        )
        field_pattern = rf"{sep}(?:{quoted_pattern}|(?!{quote})[^{sep}\r\n{'' if stray_quotes else quote}]*+)"
        record = F.concat(F.lit(self.sep), *parts)
        is_well_formed = record.rlike(rf"\A(?:{field_pattern})++{_LINE_END}")
        return F.when(is_well_formed, F.regexp_count(record, F.lit(field_pattern)))


def read_records(
    spark: SparkSession, path: str, options: Mapping[str, str]
) -> DataFrame:
    """Read a CSV file, or a folder of part files with identical headers, as string columns.

    ``RECORD_NUMBER`` starts at 1 and skips blank lines. A malformed record has null fields and its
    raw text in ``UNPARSED``. ``options`` are Spark CSV reader options.
    """
    dialect = _Dialect.of(options)
    column_names, line_sep = _read_header(spark, path, dialect)
    lines = _read_lines(spark, path, line_sep, dialect)
    joined = lines.join(
        _find_multiline_records(lines, len(column_names), dialect), "line", "left"
    )
    sorted_lines = F.sort_array(F.collect_list(F.struct("line", *_BLOCK_KEYS, "text")))
    multiline_records = (
        joined.filter("first_line IS NOT NULL")
        .groupBy("first_line")
        .agg(
            sorted_lines[0]
            .withField("text", F.array_join(sorted_lines["text"], ""))
            .alias("record")
        )
        .select("record.*")
    )
    single_line_records = joined.filter(
        F.isnull("first_line") & ~F.col("text").rlike(rf"\A{_LINE_END}")
    )
    records = _number_records(
        multiline_records.unionByName(single_line_records.drop("first_line")), path
    )

    text = F.col("text")
    is_valid = dialect.cells(text).eqNullSafe(len(column_names))
    schema_ddl = ", ".join(f"cell_{index} string" for index in range(len(column_names)))
    parsed = F.from_csv(
        F.when(is_valid, text), schema_ddl, {**options, **vars(dialect)}
    )
    # The generator blocks predicate pushdown, so filters on a field do not re-parse the record.
    parse_result = F.inline(
        F.array(F.struct(parsed.alias("cells"), F.when(~is_valid, text).alias("raw")))
    )
    parsed_records = records.select("number", parse_result).select(
        "cells.*", "number", "raw"
    )
    return parsed_records.toDF(*column_names, RECORD_NUMBER, UNPARSED)


def _read_header(
    spark: SparkSession, path: str, dialect: _Dialect
) -> tuple[list[str], str]:
    """Return unique column names and the line separator from the first non-empty part file."""
    part_files = sorted(spark.read.text(path).inputFiles())
    file_heads = (
        files.read_head_bytes(spark, part_file, _HEADER_BYTES)
        for part_file in part_files
    )
    head_text = next(filter(None, file_heads), b"").decode(dialect.encoding, "replace")
    head_text = head_text.lstrip("\ufeff\r\n")
    stream = io.StringIO(head_text, newline="")
    headers = next(
        csv.reader(stream, delimiter=dialect.sep, quotechar=dialect.quote), [""]
    )
    column_names = []
    used_names = {"", RECORD_NUMBER, UNPARSED}
    for index, header in enumerate(headers):
        column_names.append(
            f"{header}_c{index}" if header.lower() in used_names else header
        )
        used_names.add(header.lower())
    return column_names, "\r" if head_text[: stream.tell()].endswith("\r") else "\n"


def _read_lines(
    spark: SparkSession, path: str, line_sep: str, dialect: _Dialect
) -> DataFrame:
    """Read each line with its line ending, global line number, source file and block offset."""
    value = F.make_valid_utf8("value")
    if dialect.encoding.upper() != "UTF-8":
        value = F.decode(F.col("value").cast("binary"), dialect.encoding)
    terminated_lines = F.regexp_extract_all(
        F.concat(value, F.lit(line_sep)), F.lit(r"[^\r\n]*+\r?\n?"), 0
    )
    lines = materialize(
        spark.read.text(path, lineSep=line_sep)
        .select(
            F.col("_metadata.file_path").alias("file"),
            F.col("_metadata.file_block_start").alias("block"),
            F.explode(F.array_remove(terminated_lines, "")).alias("text"),
        )
        .withColumn("position", F.monotonically_increasing_id())
    )
    block_stats = lines.groupBy(*_BLOCK_KEYS).agg(F.min("position"), F.count("*"))
    offsets = []
    total_lines = 0
    for file, block, min_position, count in sorted(block_stats.collect()):
        offsets.append((file, block, total_lines - min_position))
        total_lines += count
    with_offsets = lines.join(
        _create_block_table(spark, offsets, "shift long"), _BLOCK_KEYS
    )
    return with_offsets.select(
        (F.col("position") + F.col("shift")).alias("line"), *_BLOCK_KEYS, "text"
    )


def _find_multiline_records(
    lines: DataFrame, num_columns: int, dialect: _Dialect
) -> DataFrame:
    """Map each line of a multiline record to that record's ``first_line``.

    A line is a boundary (``pivot``) if a quoted field open at its start cannot be open at its end.
    A multiline record spans from one boundary to the next, so only lines with a quote are checked.
    """
    text, quote = F.col("text"), F.lit(dialect.quote)
    quoted_lines = lines.filter(text.contains(quote)).select(
        "line",
        "file",
        dialect.cells(text, quote).alias("opening"),
        dialect.cells(quote, text, quote, stray_quotes=False).alias("passing"),
        dialect.cells(quote, text).alias("closing"),
    )
    with_boundaries = quoted_lines.withColumn("pivot", F.isnull("passing").cast("int"))
    with_span_ids = add_exclusive_running_total(
        with_boundaries, ["line"], "pivot", "stretch"
    )
    start_lines = with_span_ids.filter("pivot = 1").selectExpr(
        "stretch + 1", "file", "line", "1", "opening"
    )
    continuation_lines = with_span_ids.selectExpr(
        "stretch", "file", "line", "pivot", "coalesce(passing, closing) - 1 AS cells"
    )
    is_record = (
        f"sum(pivot) = 2 AND count(cells) = count(*) AND sum(cells) = {num_columns}"
    )
    spans = materialize(
        continuation_lines.union(start_lines)
        .groupBy("stretch", "file")
        .agg(F.min("line"), F.max("line"), F.expr(is_record))
        .toDF("stretch", "file", "first_line", "last_line", "is_record")
        .filter("is_record")
    )
    line_numbers = F.explode(F.sequence("first_line", "last_line")).alias("line")
    return materialize(
        _drop_overlapping_spans(spans).select(line_numbers, "first_line")
    )


def _drop_overlapping_spans(spans: DataFrame) -> DataFrame:
    """Keep alternate spans of each overlapping chain, since a line cannot belong to two records."""
    candidate_edges = spans.selectExpr("stretch + 1", "stretch").toDF(
        "stretch", "prior"
    )
    edges = candidate_edges.join(spans, "stretch", "left_semi")
    if edges.isEmpty():
        return spans
    return add_connected_components(spans, "stretch", edges, "head").filter(
        "(stretch - head) % 2 = 0"
    )


def _number_records(records: DataFrame, path: str) -> DataFrame:
    """Return each record's ``number`` and ``text``, excluding file headers and line endings."""
    position = F.row_number().over(Window.partitionBy(*_BLOCK_KEYS).orderBy("line"))
    text = F.rtrim(F.col("text"), F.lit("\r\n"))
    records = materialize(records.withColumns({"position": position, "text": text}))
    offsets, total_records, seen_files = [], 0, set()
    for file, block, count in sorted(records.groupBy(*_BLOCK_KEYS).count().collect()):
        has_header = file not in seen_files
        offsets.append((file, block, total_records - has_header, has_header))
        total_records += count - has_header
        seen_files.add(file)
    blocks = _create_block_table(
        records.sparkSession, offsets, "shift long, has_header boolean"
    )
    with_offsets = records.join(blocks, _BLOCK_KEYS)
    is_header = F.expr("has_header AND position = 1")
    if (
        len(seen_files) > 1
        and with_offsets.filter(is_header).select("text").distinct().count() > 1
    ):
        raise ValueError(
            f"a header does not conform to that of the other parts of {path}"
        )
    return with_offsets.filter(~is_header).selectExpr(
        "shift + position AS number", "text"
    )


def _create_block_table(
    spark: SparkSession, rows: list[tuple], columns_ddl: str
) -> DataFrame:
    """Build a small broadcast table of block metadata, with one row per scan task or file."""
    return F.broadcast(
        create_literal_df(spark, rows, f"file string, block long, {columns_ddl}")
    )
