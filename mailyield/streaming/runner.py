"""Run streaming queries and merge their micro-batches into stored totals."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from mailyield.operators.joins import union_all
from mailyield.operators.totals import MEASURE_TYPES, aggregate_measures
from mailyield.sources import files
from mailyield.sources.keyed import KeyedTable


@dataclass(frozen=True)
class Pace:
    """Trigger and micro-batch size settings for a file stream.

    Attributes:
        files_per_batch: maximum files per micro-batch. By default a batch reads up to a terabyte.
        every: processing-time trigger interval, such as ``"5 minutes"``. By default the job
            processes all available files and then stops.
    """

    files_per_batch: int | None = None
    every: str | None = None


AVAILABLE_NOW = Pace()


def run_streams(
    writers: Mapping[str, DataStreamWriter], output: str, pace: Pace
) -> None:
    """Run named streaming queries until they terminate, checkpointing to ``<output>/checkpoints``.

    If one query fails, the others are stopped and its error is raised.
    """
    trigger = {"processingTime": pace.every} if pace.every else {"availableNow": True}
    active_queries = []
    try:
        for name, writer in writers.items():
            checkpoint_path = files.join(output, "checkpoints", name)
            active_queries.append(
                writer.trigger(**trigger).start(checkpointLocation=checkpoint_path)
            )
        while active_queries:
            active_queries = [
                query for query in active_queries if not query.awaitTermination(1)
            ]
    finally:
        for query in active_queries:
            query.stop()


def upsert_totals(table: KeyedTable, batch_df: DataFrame, batch_id: int) -> None:
    """Add a micro-batch's totals to those from earlier batches and upsert the changed rows."""
    measures = [name for name in batch_df.columns if name in MEASURE_TYPES]
    existing_df = table.read(before=batch_id).join(
        batch_df, list(table.keys), "left_semi"
    )
    table.upsert(
        aggregate_measures(union_all([existing_df, batch_df]), table.keys, measures),
        batch_id,
    )
