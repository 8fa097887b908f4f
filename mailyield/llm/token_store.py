"""Storage for a tokenized corpus as seekable files (see ``seekable``), sorted by ``doc_id``.

A store is a folder with data files in ``frames`` and a Parquet table ``index`` that records each
document's file, frame, token count and global token offset. Every task attempt writes uniquely
named files, and the index, which is written last, references only those from successful attempts.
A lost executor therefore cannot corrupt a store.
"""

import uuid
from collections.abc import Iterator
from functools import partial
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from mailyield.llm.seekable import FrameReader, FrameWriter
from mailyield.llm.tables import deduplicate_by_doc_id, only
from mailyield.llm.tasks import (
    records_to_column_chunks,
    map_records,
    map_stream,
    text_or_empty,
)
from mailyield.llm.tokenizing import END_ID, TOKEN_CHUNK_BYTES, encoder_for
from mailyield.operators.running import add_exclusive_running_total
from mailyield.sources import files
from mailyield.sources.scratch import materialize

_INDEX_SCHEMA = "doc_id long, file string, frame int, n_tokens long"
_DOCUMENTS_SCHEMA = "doc_id long, start long, n_tokens long, token_ids binary"
_WRITE_BUFFER_BYTES = 2**20


def write_tokens(
    docs: DataFrame,
    tokenizer: str,
    folder: str,
    *,
    end_id: int = END_ID,
    file_bytes: int = 2**28,
    level: int = 3,
) -> None:
    """Tokenize every document, append ``end_id`` and write a new store; fail if one exists.

    A null or empty text is stored as just ``end_id``. Null and duplicate ids are handled by
    ``deduplicate_by_doc_id``. Other columns are ignored, and empty input produces an empty store.

    Each document is one frame regardless of length, and files roll over at ``file_bytes``. The
    folder must be on a file system accessible to both Spark and PyArrow, such as HDFS or S3.
    """
    spark = docs.sparkSession
    index_path = files.join(folder, "index")
    frames_path = _frames_folder(spark, folder)
    if files.exists(spark, index_path):
        raise FileExistsError(f"{folder} already holds a token store")

    def write_partition(chunks: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        encoder = encoder_for(tokenizer)
        id_bytes = (
            2 if max(encoder.tokenizer.get_vocab_size() - 1, end_id) < 2**16 else 4
        )
        encoded_docs = chain.from_iterable(
            zip(
                chunk["doc_id"].tolist(),
                encoder.encode_documents(chunk["text"], end_id),
            )
            for chunk in chunks
        )
        for first_doc in encoded_docs:
            file_name = f"{first_doc[0]:020d}-{uuid.uuid4().hex[:12]}.zst"
            with _open_output_stream(frames_path, file_name) as stream:
                writer = FrameWriter(stream, id_bytes, level)
                for frame_index, (doc_id, token_ids) in enumerate(
                    chain([first_doc], encoded_docs)
                ):
                    writer.append(doc_id, token_ids)
                    yield doc_id, file_name, frame_index, len(token_ids)
                    if writer.size >= file_bytes:
                        break
                writer.finish()

    texts = deduplicate_by_doc_id(docs.select("doc_id", text_or_empty()))
    sorted_texts = texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    entries = map_stream(
        sorted_texts,
        lambda chunks: records_to_column_chunks(write_partition(chunks)),
        _INDEX_SCHEMA,
        TOKEN_CHUNK_BYTES,
    )
    add_exclusive_running_total(
        materialize(entries), ["doc_id"], "n_tokens", "start"
    ).write.parquet(index_path)


def read_tokens(
    spark: SparkSession, folder: str, doc_ids: DataFrame | None = None
) -> DataFrame:
    """Read all documents in the store, or only those in ``doc_ids``, skipping all other frames.

    Returns doc_id, start, n_tokens and token_ids (little-endian unsigned 32-bit integers).
    Duplicate ids are returned once, and unknown ids are ignored. A checksum mismatch in a frame
    fails the job.
    """
    index = spark.read.parquet(files.join(folder, "index"))
    if doc_ids is not None:
        index = only(index, doc_ids)
    num_partitions = max(1, index.select("file").distinct().count())
    index_by_file = index.repartition(num_partitions, "file").sortWithinPartitions(
        "file", "frame"
    )
    return map_records(
        index_by_file,
        partial(_read_frames, _frames_folder(spark, folder)),
        _DOCUMENTS_SCHEMA,
    )


def _read_frames(frames: str, entries: Iterator[dict]) -> Iterator[tuple]:
    file_system, path = _resolve_file_system(frames)
    for file_name, file_entries in groupby(entries, itemgetter("file")):
        with file_system.open_input_file(files.join(path, file_name)) as stream:
            reader = FrameReader(stream)
            for frame_index, start in map(itemgetter("frame", "start"), file_entries):
                token_ids = reader.token_ids(frame_index)
                yield int(reader.doc_ids[frame_index]), start, len(
                    token_ids
                ), token_ids.astype("<u4").tobytes()


def _frames_folder(spark: SparkSession, folder: str) -> str:
    return files.qualify_path(spark, files.join(folder, "frames"))


def _resolve_file_system(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style URI to a PyArrow file system and path."""
    scheme, _, path = uri.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), path
    return fs.FileSystem.from_uri(f"s3:{path}" if scheme == "s3a" else uri)


def _open_output_stream(folder: str, file_name: str) -> pa.NativeFile:
    file_system, path = _resolve_file_system(folder)
    file_system.create_dir(path)
    return file_system.open_output_stream(
        files.join(path, file_name), None, _WRITE_BUFFER_BYTES
    )
