"""Bin packing of documents into as few fixed-length training sequences as possible.

Only documents longer than a sequence are split, and full-length pieces skip packing. The remaining
pieces are sorted by length and sharded round-robin, so every shard has a similar length
distribution and packs nearly as tightly as the whole dataset would. An island-model genetic
algorithm (see ``genetic``) then optimizes each shard, with islands running as parallel tasks.
After every epoch, each island's best packing migrates to the next island in a ring topology.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from mailyield.llm.arrays import Ragged, sizes_to_offsets, concat_ranges
from mailyield.llm.genetic import Island
from mailyield.llm.tables import deduplicate_by_doc_id, get_shuffle_partitions
from mailyield.llm.tasks import Columns, map_chunks, prepare_workers, text_or_empty
from mailyield.llm.tokenizing import END_ID, TOKEN_CHUNK_BYTES, as_binary, encoder_for
from mailyield.operators.running import add_exclusive_running_total
from mailyield.sources.scratch import materialize

SEQUENCE_TOKENS = 1024

_PIECES_SCHEMA = "doc_id long, piece int, start long, length long, token_ids binary"
_POPULATION_SCHEMA = "shard long, island int, lengths array<int>, packing array<int>"
_PLACEMENTS_SCHEMA = "rank long, sequence_id long, offset long"


@dataclass(frozen=True)
class EvolutionConfig:
    """Settings for the genetic algorithm that optimizes the packing.

    Attributes:
        shard_pieces: maximum number of pieces per shard.
        islands: number of populations per shard.
        population: number of packings retained per island.
        epochs: number of evolution rounds, each followed by a migration.
        children: number of crossovers per island per epoch.
        seed: random seed, so that a retried task produces the same packing.
    """

    shard_pieces: int = 8192
    islands: int = 3
    population: int = 4
    epochs: int = 3
    children: int = 20
    seed: int = 0


DEFAULT_EVOLUTION_CONFIG = EvolutionConfig()


def tokenize_and_split(
    docs: DataFrame,
    tokenizer: str,
    capacity: int = SEQUENCE_TOKENS,
    end_id: int = END_ID,
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split it into pieces that fit a sequence.

    Only a document's first piece can be shorter than ``capacity``. Null or empty text produces one
    piece containing ``end_id``. Null and duplicate ids are handled by ``deduplicate_by_doc_id``.
    Other columns are ignored, and empty input returns no rows.

    Returns doc_id, piece, start, length and token_ids (little-endian unsigned 32-bit integers).
    """

    def tokenize_chunk(chunk: pa.RecordBatch) -> Columns:
        token_ids = encoder_for(tokenizer).encode_documents(chunk["text"], end_id)
        piece_counts = -(-token_ids.sizes // capacity)
        doc_indices = np.repeat(np.arange(len(token_ids)), piece_counts)
        piece_indices = concat_ranges(np.zeros_like(piece_counts), piece_counts)
        ends = (
            token_ids.sizes[doc_indices]
            - (piece_counts[doc_indices] - 1 - piece_indices) * capacity
        )
        starts = np.maximum(ends - capacity, 0)
        token_bytes = as_binary(
            Ragged(token_ids.values, sizes_to_offsets(ends - starts))
        )
        return (
            chunk["doc_id"].take(doc_indices),
            piece_indices,
            starts,
            ends - starts,
            token_bytes,
        )

    texts = deduplicate_by_doc_id(docs.select("doc_id", text_or_empty()))
    return map_chunks(texts, tokenize_chunk, _PIECES_SCHEMA, TOKEN_CHUNK_BYTES)


def pack_pieces(
    pieces: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    evolution: EvolutionConfig = DEFAULT_EVOLUTION_CONFIG,
) -> DataFrame:
    """Assign each piece from ``tokenize_and_split`` a ``sequence_id`` and an ``offset`` within it.

    The optimizer uses only doc_id, piece and length. Other columns pass through, and existing
    sequence_id and offset columns are overwritten. Ties on length are broken by doc_id and piece.
    Empty input returns no rows.
    """
    prepare_workers(pieces.sparkSession)
    row_struct = F.struct(*pieces.drop("sequence_id", "offset").columns).alias("row")
    materialized = materialize(
        pieces.select(row_struct, F.monotonically_increasing_id().alias("serial"))
    )
    sort_keys = ["length", "doc_id", "piece"]
    keyed_pieces = materialized.select("*", *(f"row.{name}" for name in sort_keys))
    short_pieces = keyed_pieces.filter(f"length < {capacity}")
    full_pieces = keyed_pieces.filter(f"length >= {capacity}")

    short_count = short_pieces.count()
    shards = max(1, -(-short_count // evolution.shard_pieces))
    ranked_pieces = add_exclusive_running_total(
        short_pieces.select(*sort_keys, F.lit(1).alias("one")), sort_keys, "one", "rank"
    )
    placements = _optimize_packing(ranked_pieces, shards, capacity, evolution).join(
        ranked_pieces, "rank"
    )

    packed_pieces = short_pieces.join(placements, sort_keys).select(
        "row.*", "sequence_id", "offset"
    )
    return packed_pieces.union(
        full_pieces.select("row.*", F.col("serial") + short_count, F.lit(0))
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return one row per sequence with its token_ids and its pieces' ordered doc_ids and lengths."""
    sorted_pieces = F.array_sort(
        F.collect_list(F.struct("offset", "doc_id", "length", "token_ids"))
    )
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("parts"))
        .select(
            "sequence_id",
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.length").alias("lengths"),
            F.reduce(
                "parts.token_ids", F.lit(b""), lambda acc, x: F.concat(acc, x)
            ).alias("token_ids"),
        )
    )


def _optimize_packing(
    ranked_pieces: DataFrame, shards: int, capacity: int, evolution: EvolutionConfig
) -> DataFrame:
    """Compute a placement for each rank. Item ``i`` of a shard has rank ``i * shards + shard``."""
    # Rows are small but expensive to process, so AQE must not coalesce their partitions.
    num_partitions = min(
        shards * evolution.islands, get_shuffle_partitions(ranked_pieces)
    )
    population = (
        ranked_pieces.groupBy((F.col("rank") % shards).alias("shard"))
        .agg(F.sort_array(F.collect_list(F.col("length").cast("int"))).alias("lengths"))
        .withColumn(
            "island", F.explode(F.sequence(F.lit(0), F.lit(evolution.islands - 1)))
        )
    )
    for epoch in range(evolution.epochs):
        islands = population.repartition(num_partitions, "shard", "island").groupBy(
            "shard", "island"
        )
        population = _apply_per_group(
            islands, _POPULATION_SCHEMA, _evolve_island, capacity, evolution, epoch
        )
    return _apply_per_group(
        population.groupBy("shard"),
        _PLACEMENTS_SCHEMA,
        _get_best_placements,
        capacity,
        shards,
    )


def _apply_per_group(
    groups: GroupedData, schema: str, func: Callable, *args: object
) -> DataFrame:
    def process_group(rows: pa.Table) -> pa.Table:
        return func(rows, *args)

    return groups.applyInArrow(process_group, schema)


def _to_numpy_arrays(column: pa.ChunkedArray) -> list[np.ndarray]:
    return [row.values.to_numpy().astype(np.int64) for row in column]


def _evolve_island(
    rows: pa.Table, capacity: int, evolution: EvolutionConfig, epoch: int
) -> pa.Table:
    """Run one epoch and return the survivors, plus a copy of the best for the next island."""
    shard = rows["shard"][0].as_py()
    island_id = rows["island"][0].as_py()
    rng = np.random.default_rng([evolution.seed, shard, island_id, epoch])
    island = Island(_to_numpy_arrays(rows["lengths"])[0], capacity, rng)
    # Sort for determinism, since row order within a group is not guaranteed.
    parents = (
        sorted(_to_numpy_arrays(rows["packing"]), key=bytes)
        if epoch
        else island.founders()
    )
    survivors = island.evolve(parents, evolution.population, evolution.children)
    target_islands = [island_id] * len(survivors) + [
        (island_id + 1) % evolution.islands
    ]
    int_list_type = pa.list_(pa.int32())
    return pa.table(
        {
            "shard": [shard] * len(target_islands),
            "island": pa.array(target_islands, pa.int32()),
            "lengths": pa.array([island.lengths] * len(target_islands)).cast(
                int_list_type
            ),
            "packing": pa.array([*survivors, survivors[0]]).cast(int_list_type),
        }
    )


def _get_best_placements(rows: pa.Table, capacity: int, shards: int) -> pa.Table:
    """Return placements from a shard's best packing; a sequence's id is its first piece's rank."""
    island = Island(
        _to_numpy_arrays(rows["lengths"])[0], capacity, np.random.default_rng(0)
    )
    best_packing = min(
        _to_numpy_arrays(rows["packing"]),
        key=lambda packing: (island.cost(packing), bytes(packing)),
    )
    piece_indices = np.argsort(best_packing, kind="stable")
    ranks = piece_indices * shards + rows["shard"][0].as_py()
    sequence_starts = sizes_to_offsets(np.bincount(best_packing))[
        best_packing[piece_indices]
    ]
    token_offsets = sizes_to_offsets(island.lengths[piece_indices])[:-1]
    return pa.table(
        {
            "rank": ranks,
            "sequence_id": ranks[sequence_starts],
            "offset": token_offsets - token_offsets[sequence_starts],
        }
    )
