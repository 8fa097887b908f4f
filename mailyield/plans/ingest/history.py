"""Incremental merge of overlapping one-year exports into a single send history.

The history is partitioned by date, and each partition comes entirely from the highest-numbered
export that covers it. A merge is therefore a partition overwrite that reads no existing rows, so
it is idempotent and its cost does not grow with the size of the history.
"""

import json
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailyield.functions.dates import calendar_day
from mailyield.operators.totals import (
    LOSS_MEASURES,
    filter_not_null,
    aggregate_measures,
)
from mailyield.operators.trailing import add_send_date
from mailyield.session import run_concurrently
from mailyield.sources import files
from mailyield.sources.exports import (
    EXPORT_PREFIX,
    ExportReader,
    parse_valid_lines,
    get_rejected_lines,
)
from mailyield.sources.readers import Source
from mailyield.sources.schemas import SENDS
from mailyield.sources.scratch import resolve_output_folder
from mailyield.sources.writers import (
    read_table,
    replace_dates,
    count_rows_by_date,
    list_partition_dates,
    write_table,
)

DateRange = tuple[date, date]


@dataclass(frozen=True)
class SendHistory:
    """The tables ``send_history``, ``send_history_quarantine`` and ``applied_exports``."""

    spark: SparkSession
    root: str

    def read(self) -> DataFrame:
        """Read the stored sends, including ``line_id``, ``export_no`` and ``send_date``."""
        schema = (
            f"line_id bigint, {SENDS.schema.toDDL()}, export_no bigint, send_date date"
        )
        return read_table(self.spark, files.join(self.root, "send_history"), schema)

    def applied(self) -> dict[int, DateRange | None]:
        """Map each merged export to its date range, or to ``None`` if it had no valid lines."""
        folder = files.join(self.root, "applied_exports")
        marker_names = [
            name
            for name in files.list_names(self.spark, folder)
            if name.endswith(".json")
        ]
        marker_contents = (
            files.read_marker(self.spark, files.join(folder, name))
            for name in marker_names
        )
        return {
            record["export_no"]: record["span"]
            and tuple(map(date.fromisoformat, record["span"]))
            for record in map(json.loads, filter(None, marker_contents))
        }

    def merge(self, export_no: int, lines: DataFrame) -> None:
        """Merge an export's raw lines, marking it as applied only after all writes succeed."""
        sends = add_send_date(filter_not_null(parse_valid_lines(lines), "send_ts"))
        quarantine_path = files.join(
            self.root, "send_history_quarantine", f"export_no={export_no}"
        )
        date_range, _ = run_concurrently(
            self.spark,
            partial(self._store, export_no, sends),
            partial(
                write_table,
                get_rejected_lines(lines, undated_too=True),
                quarantine_path,
            ),
        )
        record = json.dumps(
            {"export_no": export_no, "span": date_range}, default=date.isoformat
        )
        marker_path = files.join(self.root, "applied_exports", f"{export_no}.json")
        files.write_marker(self.spark, marker_path, record)

    def _store(self, export_no: int, sends: DataFrame) -> DateRange | None:
        """Overwrite this export's partitions that no newer export covers, and return its date range."""
        row_counts = count_rows_by_date(sends, "send_date")
        if not row_counts:
            return None
        start_date = min(row_counts)
        end_date = max(row_counts)
        path = files.join(self.root, "send_history")
        existing_dates = list_partition_dates(self.spark, path, "send_date")
        target_partitions = {
            day: 0 for day in existing_dates if start_date <= day <= end_date
        } | row_counts
        sends = sends.withColumn("export_no", F.lit(export_no).cast("long"))
        for applied_no, date_range in self.applied().items():
            if date_range and applied_no > export_no:
                target_partitions = {
                    day: count
                    for day, count in target_partitions.items()
                    if not date_range[0] <= day <= date_range[1]
                }
                sends = sends.filter(
                    ~F.col("send_date").between(*map(calendar_day, date_range))
                )
        if target_partitions:
            replace_dates(sends, path, "send_date", target_partitions)
        return start_date, end_date


def export_history_merge(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    prefix: str = EXPORT_PREFIX,
) -> DataFrame:
    """Merge exports into the send history, with newer exports overwriting the dates they cover.

    Exports not yet applied to ``<output>/send_history`` are merged one at a time. The result is
    order-independent, but newest first writes each date only once. Returns the stored daily totals.
    """
    reader = ExportReader(spark, source, prefix)
    history = SendHistory(spark, resolve_output_folder(spark, output))
    applied_exports = history.applied()
    for export_no, file_name in reader.numbered().items():
        if export_no not in applied_exports:
            history.merge(export_no, reader.lines(file_name))
    return aggregate_measures(history.read(), ["send_date", "export_no"], LOSS_MEASURES)
