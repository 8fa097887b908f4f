"""Helpers for running this package's Python code in Spark tasks, on size-bounded chunks of text."""

import io
import threading
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import chain
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import mailyield
from mailyield.llm.arrays import split_by_weight
from mailyield.sources import files
from mailyield.sources.scratch import shared_folder

# Sized so that arrays built from a chunk fit in the CPU cache. A longer text gets its own chunk.
CHUNK_BYTES = 2**18
# Per-row overhead added to the text size, so that a chunk of empty texts is bounded too.
_ROW_BYTES = 256
_ARROW_BATCH_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 2**22
_LIBRARY_UPLOAD_LOCK = threading.Lock()
_APP_IDS_WITH_LIBRARY: set[str] = set()

# A chunk of output rows in columnar form, ordered as in the output schema.
Columns = Sequence[Sequence]


def text_or_empty(column: str = "text") -> Column:
    """Cast the column to valid UTF-8, replacing nulls with the empty string."""
    return F.coalesce(F.make_valid_utf8(F.col(column).cast("string")), F.lit("")).alias(
        column
    )


def map_stream(
    df: DataFrame,
    work: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply ``work`` to each partition's chunk iterator to produce columns of the given schema."""
    prepare_workers(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunks = (
            chunk for batch in batches for chunk in _split_batch(batch, chunk_bytes)
        )
        for columns in work(chunks):
            yield pa.record_batch(list(columns), schema=arrow_schema)
        # The worker outlives the task, and Arrow would otherwise retain memory the executor needs.
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, schema)


def map_chunks(
    df: DataFrame,
    work: Callable[[pa.RecordBatch], Columns],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Like ``map_stream``, but apply ``work`` to each chunk independently."""
    return map_stream(df, lambda chunks: map(work, chunks), schema, chunk_bytes)


def map_records(
    df: DataFrame, work: Callable[[Iterator[dict]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Like ``map_stream``, but pass ``work`` an iterator over the partition's rows."""

    def process_partition(chunks: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        return records_to_column_chunks(
            work(chain.from_iterable(chunk.to_pylist() for chunk in chunks))
        )

    return map_stream(df, process_partition, schema)


def records_to_column_chunks(records: Iterable[tuple]) -> Iterator[Columns]:
    """Group records into size-bounded chunks and transpose each into columns."""
    chunk, size = [], 0
    for record in records:
        chunk.append(record)
        size += _ROW_BYTES + sum(
            len(value) for value in record if isinstance(value, str | bytes)
        )
        if size >= CHUNK_BYTES:
            yield [*zip(*chunk, strict=True)]
            chunk, size = [], 0
    if chunk:
        yield [*zip(*chunk, strict=True)]


def apply_text_udf(
    spark: SparkSession,
    work: Callable[[list[str]], Columns],
    schema: str,
    column: str = "text",
) -> Column:
    """Apply ``work`` to a text column as an Arrow UDF that returns a struct of the given schema."""
    prepare_workers(spark)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_batch(texts: pa.Array) -> pa.Array:
        chunks = _split_batch(pa.record_batch([texts], [column]), CHUNK_BYTES)
        results = [
            pa.record_batch([*work(c[column].to_pylist())], schema=arrow_schema)
            for c in chunks
        ]
        return (
            pa.Table.from_batches(results, arrow_schema)
            .to_struct_array()
            .combine_chunks()
        )

    return F.arrow_udf(process_batch, schema)(text_or_empty(column))


def _split_batch(batch: pa.RecordBatch, chunk_bytes: int) -> Iterator[pa.RecordBatch]:
    row_sizes = pa.repeat(_ROW_BYTES, batch.num_rows)
    for column in batch.columns:
        if column.type in (pa.string(), pa.large_string()):
            row_sizes = pc.add(row_sizes, pc.binary_length(column).fill_null(0))
    return (
        batch[row_slice]
        for row_slice in split_by_weight(row_sizes.to_numpy(), chunk_bytes)
    )


def prepare_workers(spark: SparkSession) -> None:
    """Ship this library to Python workers and cap the Arrow batch size, unless already configured.

    A batch is buffered on both sides of each worker, outside the executor's heap. Spark's default
    allows 64 MB, but only one chunk is processed at a time.
    """
    if spark.conf.get(_ARROW_BATCH_CONFIG_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_CONFIG_KEY, _BATCH_BYTES)
    _distribute_library(spark)


def _distribute_library(spark: SparkSession) -> None:
    """Make the library importable on the executors, unless it was submitted as an archive."""
    package_dir = Path(mailyield.__file__).parent
    context = spark.sparkContext
    with _LIBRARY_UPLOAD_LOCK:
        if package_dir.is_dir() and context.applicationId not in _APP_IDS_WITH_LIBRARY:
            # Use a unique name because Spark rejects a second archive with the same one.
            path = files.join(shared_folder(spark), f"mailyield-{uuid.uuid4().hex}.zip")
            files.write_bytes(spark, path, _zip_package(package_dir))
            context.addPyFile(files.qualify_path(spark, path))
            _APP_IDS_WITH_LIBRARY.add(context.applicationId)


def _zip_package(package_dir: Path) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    return buffer.getvalue()
