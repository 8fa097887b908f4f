"""Merge-on-read upserts on plain Parquet, for jobs that update a table in numbered steps.

Each step writes to its own folder without modifying earlier ones, so a partially failed step can be
retried safely. Most steps write only their changed rows. A full snapshot is written every
``SNAPSHOT_EVERY`` steps, which bounds how much a reader has to merge. Folders older than the
previous snapshot are never read again. A run deletes the obsolete folders it created, so a
long-running stream retains a bounded number. Folders from earlier runs are left to the storage
retention policy.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from mailyield.sources import files
from mailyield.sources.literals import create_empty_df
from mailyield.sources.writers import read_table

SNAPSHOT_EVERY = 10
_STEP_FOLDER = re.compile(r"(snapshot|changes)-([0-9]+)")


@dataclass(frozen=True)
class KeyedTable:
    """A stored table in which a later step's rows replace all earlier rows with the same keys."""

    spark: SparkSession
    path: str
    schema: str
    keys: Sequence[str]

    def last_step(self) -> int | None:
        """Return the number of the latest committed step, if any."""
        return max(self._live_folders(), default=None)

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current state, or the state before a step later than the previous snapshot."""
        return self._merge(self._stored_steps(before))

    def upsert(self, df: DataFrame, step: int) -> None:
        """Upsert new and changed rows. Rerunning a step overwrites its previous output."""
        df = self._own_columns(df)
        previous_steps = self._stored_steps(before=step)
        if 0 < len(previous_steps) < SNAPSHOT_EVERY:
            self._write(df, "changes", step)
        else:
            self.replace(self._merge({**previous_steps, step: df}), step)

    def replace(self, df: DataFrame, step: int) -> None:
        """Write ``df`` as a full snapshot of the table."""
        self._write(self._own_columns(df), "snapshot", step)
        self._written.remove_before(min(self._live_folders(before=step), default=step))

    @cached_property
    def _written(self) -> files.ManagedFolders:
        return files.ManagedFolders(self.spark)

    def _own_columns(self, df: DataFrame) -> DataFrame:
        return df.select(*StructType.fromDDL(self.schema).fieldNames())

    def _write(self, df: DataFrame, kind: str, step: int) -> None:
        folder = files.join(self.path, f"{kind}-{step}")
        self._written.claim(folder, step)
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.parquet(folder, mode="overwrite")

    def _live_folders(self, before: int | None = None) -> dict[int, str]:
        """Return the folders of the latest committed snapshot and the committed steps after it."""
        matches = filter(
            None, map(_STEP_FOLDER.fullmatch, files.list_names(self.spark, self.path))
        )
        active_folders = {}
        for match in sorted(matches, key=lambda m: int(m[2]), reverse=True):
            folder = files.join(self.path, match[0])
            kind = match[1]
            step = int(match[2])
            if before is not None and step >= before:
                continue
            if files.exists(self.spark, files.join(folder, "_SUCCESS")):
                active_folders[step] = folder
                if kind == "snapshot":
                    break
        return active_folders

    def _stored_steps(self, before: int | None) -> dict[int, DataFrame]:
        folders = self._live_folders(before)
        return {
            step: read_table(self.spark, folders[step], self.schema) for step in folders
        }

    def _merge(self, steps: dict[int, DataFrame]) -> DataFrame:
        if not steps:
            return create_empty_df(self.spark, self.schema)
        if len(steps) == 1:
            return next(iter(steps.values()))
        versioned_dfs = [
            df.withColumn("_step", F.lit(step)) for step, df in steps.items()
        ]
        window = Window.partitionBy(*self.keys).orderBy(F.desc("_step"))
        return (
            reduce(DataFrame.unionByName, versioned_dfs)
            .withColumn("_age", F.rank().over(window))
            .filter(F.col("_age") == 1)
            .drop("_step", "_age")
        )
