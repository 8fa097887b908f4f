"""Persist intermediate results to shared storage so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from mailyield.session import run_concurrently
from mailyield.sources import files
from mailyield.sources.writers import write_table


def shared_folder(spark: SparkSession) -> str:
    """This application's own part of the folder named in ``spark.checkpoint.dir``.

    Only a session on a single machine may leave that unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp())
        checkpoint_dir = sc.getCheckpointDir()
    return files.join(checkpoint_dir, f"mailyield-{sc.applicationId}")


def resolve_output_folder(spark: SparkSession, output: str | None = None) -> str:
    """Return ``output``, defaulting to a unique path under the shared folder."""
    return str(output or files.join(shared_folder(spark), uuid.uuid4().hex))


def materialize(rows: DataFrame) -> DataFrame:
    """Compute a DataFrame once and truncate its lineage, for results that are read repeatedly.

    The result is written as Parquet to the shared folder. Unlike a checkpoint, this gives Spark
    accurate size statistics, so it can broadcast a small result without first shuffling the other
    side of the join.
    """
    return write_table(rows, resolve_output_folder(rows.sparkSession))


def materialize_all(*dfs: DataFrame) -> list[DataFrame]:
    """Materialize several independent DataFrames concurrently."""
    return run_concurrently(
        dfs[0].sparkSession, *(partial(materialize, df) for df in dfs)
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame within a ``with`` block. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
