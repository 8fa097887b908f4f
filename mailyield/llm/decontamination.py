"""Detect and remove documents contaminated with evaluation benchmark items."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailyield.llm.containment import ContainmentConfig, ContainmentIndex
from mailyield.llm.tables import deduplicate_by_doc_id, exclude_doc_ids
from mailyield.llm.tasks import Columns, map_chunks, text_or_empty
from mailyield.operators.joins import union_all
from mailyield.operators.running import add_exclusive_running_total
from mailyield.sources.literals import create_empty_df
from mailyield.sources.scratch import materialize

DEFAULT_CONTAINMENT_CONFIG = ContainmentConfig()
INDEX_BYTES = 2**27

_LEAKS_SCHEMA = "doc_id long, item_id long, item_shingles long, shared_shingles long"
# Estimated memory per item when building an index: a fixed signature cost plus a per-byte cost.
_SIGNATURE_BYTES = 4096
_BYTES_PER_TEXT_BYTE = 16


def find_benchmark_leaks(
    docs: DataFrame,
    items: DataFrame,
    config: ContainmentConfig = DEFAULT_CONTAINMENT_CONFIG,
    index_bytes: int = INDEX_BYTES,
) -> DataFrame:
    """Return one row per document and benchmark item (item_id, text) that it contains.

    Documents are never shuffled. Items are indexed (see ``containment``) in blocks of about
    ``index_bytes``, roughly 15,000 short items by default, and the corpus is scanned once per
    block. Null texts and texts with no words never match. Identical item rows are deduplicated;
    every remaining row is an item, even if its id is null or reused. Null and duplicate document
    ids are handled by ``deduplicate_by_doc_id``. Texts are never truncated, other columns are
    ignored, and the result is empty if either input is empty.

    Returns doc_id, item_id, item_shingles, shared_shingles and their ratio, containment.
    """
    texts = deduplicate_by_doc_id(docs.select("doc_id", text_or_empty()))
    estimated_bytes = _SIGNATURE_BYTES + _BYTES_PER_TEXT_BYTE * F.octet_length(
        "text"
    ).cast("long")
    sized_items = (
        items.select("item_id", text_or_empty())
        .distinct()
        .withColumn("weight", estimated_bytes)
    )
    item_blocks = materialize(
        add_exclusive_running_total(
            sized_items, ["weight", "item_id", "text"], "weight", "before"
        ).select(
            "item_id", "text", F.floor(F.col("before") / index_bytes).alias("block")
        )
    )
    block_ids = sorted(
        row.block for row in item_blocks.select("block").distinct().collect()
    )
    block_leaks = [
        _find_leaks_in_block(
            texts, item_blocks.filter(F.col("block") == block_id), config
        )
        for block_id in block_ids
    ]
    leaks = union_all([create_empty_df(docs.sparkSession, _LEAKS_SCHEMA), *block_leaks])
    return leaks.withColumn(
        "containment", F.col("shared_shingles") / F.col("item_shingles")
    )


def drop_contaminated(
    docs: DataFrame,
    items: DataFrame,
    config: ContainmentConfig = DEFAULT_CONTAINMENT_CONFIG,
) -> DataFrame:
    """Return documents containing no benchmark item, deduplicated by id, with all columns."""
    return exclude_doc_ids(
        deduplicate_by_doc_id(docs), find_benchmark_leaks(docs, items, config)
    )


def _find_leaks_in_block(
    texts: DataFrame, block: DataFrame, config: ContainmentConfig
) -> DataFrame:
    items = block.toArrow()
    index = ContainmentIndex(items["text"].to_pylist(), config)
    broadcast_index = texts.sparkSession.sparkContext.broadcast(
        (items["item_id"].combine_chunks(), index)
    )

    def search_batch(batch: pa.RecordBatch) -> Columns:
        item_ids, index = broadcast_index.value
        matches = np.array(
            [*index.search(batch["text"].to_pylist())], np.int64
        ).reshape(-1, 4)
        doc_indices, item_indices, item_sizes, shared_counts = matches.T
        return (
            batch["doc_id"].take(doc_indices),
            item_ids.take(item_indices),
            item_sizes,
            shared_counts,
        )

    try:
        return materialize(map_chunks(texts, search_batch, _LEAKS_SCHEMA))
    finally:
        broadcast_index.destroy()
