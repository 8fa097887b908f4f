"""Near-duplicate detection using HyperMinHash LSH banding, with exact verification of every match.

1. Documents with identical shingle sets are deduplicated, keeping the smallest id.
2. The remaining documents share an LSH bucket if their sketches match on a band of registers.
3. Each bucket member is compared only with the bucket's leader, which resolves most buckets.
4. Members still in different components are regrouped by their rarest shingles (prefix filtering).
   Any similar pair shares one of these. Boilerplate is not rare, so buckets caused by it break up.
5. Within each group, members outside the main component are compared with the others block by
   block, in rounds of increasing size, until they join that component or all blocks are covered.

No step generates all pairs of a group up front, and no group is skipped. Every comparison first
estimates similarity from the sketches, and fetches the two texts only if a match is still possible.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mailyield.llm import hyperminhash
from mailyield.llm.arrays import Ragged, find_sorted_indices
from mailyield.llm.tables import (
    broadcast_if_few_rows,
    broadcast_if_small_payload,
    deduplicate_by_doc_id,
    only,
    get_shuffle_partitions,
    exclude_doc_ids,
)
from mailyield.llm.tasks import Columns, map_chunks, text_or_empty
from mailyield.llm.words import hash_shingles, hash_whitespace_tokens
from mailyield.operators.components import add_connected_components
from mailyield.operators.joins import join_lookup
from mailyield.sources.scratch import materialize, materialize_all

# A group's members are split into blocks of about this size. The first round covers one block, and
# each later round multiplies the total number of blocks covered by the growth factor.
_BLOCK_MEMBERS = 64
_ROUND_GROWTH_FACTOR = 16
_PAIRS_SCHEMA = "a long, b long"


@dataclass(frozen=True)
class SimilarityConfig:
    """Criteria for deciding whether two documents are near-duplicates.

    Attributes:
        shingle_words: number of consecutive words per shingle.
        percent: minimum Jaccard similarity of the documents' shingle sets, as a percentage.
        miss_rate: maximum false negative rate for a pair exactly at the threshold, applied
            separately to banding and to the estimate. More similar pairs are missed far less often.
    """

    shingle_words: int = 5
    percent: int = 75
    miss_rate: float = 2e-6

    def sets(self, texts: pa.Array) -> Ragged:
        """Return the sorted, distinct shingle hashes of each text."""
        return hash_shingles(
            hash_whitespace_tokens(texts.to_pylist()), self.shingle_words
        ).distinct()

    def is_met(self, overlap: Column | np.ndarray, summed_sizes: Column | np.ndarray):
        """Check whether two sets sharing ``overlap`` shingles meet the Jaccard threshold."""
        return 100 * overlap >= self.percent * (summed_sizes - overlap)


DEFAULT_SIMILARITY_CONFIG = SimilarityConfig()


def find_near_duplicate_groups(
    docs: DataFrame, config: SimilarityConfig = DEFAULT_SIMILARITY_CONFIG
) -> DataFrame:
    """Group documents into connected components of near-duplicates.

    Texts are tokenized on ASCII whitespace, with A to Z lowercased. A text with too few words forms
    a single shingle; null texts and texts with no words have no shingles and never match. Null and
    duplicate ids are handled by ``deduplicate_by_doc_id``. Texts are never truncated, other columns
    are ignored, and empty input produces no groups.

    Returns one row per document with doc_id, n_shingles, component_id (the group's smallest id) and
    kept (whether doc_id equals component_id).
    """
    texts = deduplicate_by_doc_id(docs.select("doc_id", text_or_empty()))
    sketches = materialize(_compute_sketches(texts, config))
    nonempty_sketches = sketches.filter("n_shingles > 0")
    exact_duplicates = materialize(_find_exact_duplicates(nonempty_sketches))
    buckets = materialize(
        _find_candidate_buckets(
            exclude_doc_ids(nonempty_sketches, exact_duplicates), config
        )
    )

    candidate_ids = materialize(buckets.select("doc_id").distinct())
    verifier = _Judge(config, sketches.drop("digest"), texts).narrowed_to(candidate_ids)
    non_leaders = materialize(_get_non_leader_members(buckets))
    edges = verifier.links(non_leaders.select("doc_id", "leader"))
    components = materialize(
        add_connected_components(candidate_ids, "doc_id", edges, "component_id")
    )

    unresolved_ids = materialize(_find_unresolved_members(non_leaders, components))
    groups = _group_by_rare_shingles(only(verifier.texts, unresolved_ids), config)
    components = _merge_components_iteratively(groups, components, verifier)

    return (
        sketches.join(broadcast_if_few_rows(exact_duplicates), "doc_id", "left")
        .select(
            "doc_id", "n_shingles", F.coalesce("original", "doc_id").alias("original")
        )
        .transform(_join_component_ids, "original", components, "found")
        .select(
            "doc_id",
            "n_shingles",
            F.coalesce("found", "original").alias("component_id"),
        )
        .withColumn("kept", F.col("doc_id") == F.col("component_id"))
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = DEFAULT_SIMILARITY_CONFIG
) -> DataFrame:
    """Keep one document per group, the one with the smallest id, preserving all columns."""
    groups = find_near_duplicate_groups(docs, config)
    return exclude_doc_ids(
        deduplicate_by_doc_id(docs),
        materialize(groups.filter("NOT kept").select("doc_id")),
    )


@dataclass(frozen=True)
class _Judge:
    """Verifies candidate pairs using the sketches and texts of all candidate documents."""

    similarity: SimilarityConfig
    sketches: DataFrame
    texts: DataFrame

    def narrowed_to(self, ids: DataFrame) -> "_Judge":
        """Return a verifier restricted to ``ids``, to avoid shuffling unrelated documents."""
        sketches, texts = materialize_all(
            only(self.sketches, ids), only(self.texts, ids)
        )
        lookups = broadcast_if_small_payload(
            sketches, "registers"
        ), broadcast_if_small_payload(texts, "text")
        return _Judge(self.similarity, *lookups)

    def links(self, candidates: DataFrame) -> DataFrame:
        """Return the id pairs that are near-duplicates. Input pairs may repeat in either order.

        Put skewed ids in the second column. Their rows then already include the first text when
        shuffled by that key, so skewed partitions are split according to their actual size.
        """
        config = self.similarity
        min_estimate = hyperminhash.jaccard_lower_bound(
            config.percent / 100, config.miss_rate
        )

        def filter_by_estimate(pairs: pa.RecordBatch) -> Columns:
            estimates = hyperminhash.estimate_jaccard(
                *(_decode_registers(pairs[f"registers_{side}"]) for side in "ab"),
                *(pairs[f"n_shingles_{side}"].to_numpy() for side in "ab"),
            )
            return pairs.select(["a", "b"]).filter(estimates >= min_estimate).columns

        def filter_by_exact_jaccard(pairs: pa.RecordBatch) -> Columns:
            left = config.sets(pairs["text_a"])
            right = config.sets(pairs["text_b"])
            overlap = np.array(
                [
                    (find_sorted_indices(a, b) >= 0).sum()
                    for a, b in zip(left, right, strict=True)
                ]
            )
            is_similar = config.is_met(overlap, left.sizes + right.sizes)
            return pairs.select(["a", "b"]).filter(is_similar).columns

        # Pairs are small but expensive to compare, so AQE must not coalesce their partitions.
        pair_keys = {"low": F.least("a", "b"), "high": F.greatest("a", "b")}
        keyed_pairs = candidates.toDF("a", "b").withColumns(pair_keys)
        grouped_pairs = keyed_pairs.repartition(
            get_shuffle_partitions(keyed_pairs), *pair_keys
        ).groupBy(*pair_keys)
        pairs = grouped_pairs.agg(F.min("a").alias("a"), F.max("b").alias("b")).select(
            "a", "b"
        )
        pairs_with_sketches = _join_docs_to_pairs(
            pairs, self.sketches, "n_shingles", "registers"
        )
        # Materialize each step, since Python steps chained in one task each need their own worker.
        likely_pairs = materialize(
            map_chunks(pairs_with_sketches, filter_by_estimate, _PAIRS_SCHEMA)
        )
        return materialize(
            map_chunks(
                _join_docs_to_pairs(likely_pairs, self.texts, "text"),
                filter_by_exact_jaccard,
                _PAIRS_SCHEMA,
            )
        )


def _join_docs_to_pairs(pairs: DataFrame, docs: DataFrame, *columns: str) -> DataFrame:
    for side in "ab":
        renamed = docs.select("doc_id", *columns).toDF(
            side, *(f"{c}_{side}" for c in columns)
        )
        pairs = join_lookup(pairs, renamed, [side], "inner")
    return pairs


def _decode_registers(column: pa.Array) -> np.ndarray:
    flat_registers = np.frombuffer(
        b"".join(column.to_pylist()), hyperminhash.REGISTER_DTYPE
    )
    return flat_registers.reshape(-1, hyperminhash.BUCKETS)


def _join_component_ids(
    rows: DataFrame, member: str, components: DataFrame, name: str
) -> DataFrame:
    lookup = components.select("doc_id", "component_id").toDF(member, name)
    return join_lookup(rows, broadcast_if_few_rows(lookup), [member])


def _compute_sketches(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    def sketch_batch(batch: pa.RecordBatch) -> Columns:
        shingle_sets = config.sets(batch["text"])
        digests = [xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets]
        return (
            batch["doc_id"],
            shingle_sets.sizes,
            digests,
            [*map(bytes, hyperminhash.compute_sketches(shingle_sets))],
        )

    schema = "doc_id long, n_shingles long, digest binary, registers binary"
    return map_chunks(texts, sketch_batch, schema)


def _find_exact_duplicates(sketches: DataFrame) -> DataFrame:
    """Map each duplicate to its ``original``, the smallest id with the same shingle set."""
    originals = sketches.groupBy("digest").agg(
        F.min("doc_id").alias("original"), F.count("*").alias("size")
    )
    duplicates = join_lookup(
        sketches, originals.filter("size > 1"), ["digest"], "inner"
    )
    return duplicates.filter("doc_id != original").select("doc_id", "original")


def _find_candidate_buckets(sketches: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return the members and size of each LSH bucket with more than one document."""
    band_size = hyperminhash.choose_band_size(config.percent / 100, config.miss_rate)
    band_bytes = band_size * hyperminhash.REGISTER_DTYPE.itemsize
    bands = F.explode(
        F.sequence(F.lit(0), F.lit(hyperminhash.BUCKETS // band_size - 1))
    )
    band_registers = F.substring(
        "registers", F.col("band") * band_bytes + 1, band_bytes
    )
    members = sketches.withColumn("band", bands).select(
        F.xxhash64("band", band_registers).alias("bucket"), "doc_id"
    )
    bucket_sizes = (
        members.groupBy("bucket").agg(F.count("*").alias("size")).filter("size > 1")
    )
    return join_lookup(
        members, broadcast_if_few_rows(materialize(bucket_sizes)), ["bucket"], "inner"
    )


def _get_non_leader_members(buckets: DataFrame) -> DataFrame:
    """Return all members of each bucket except its ``leader``.

    The leader is the member with the largest total size across all its buckets. That tends to be
    the source the others were copied from, and therefore the one most of them are similar to.
    """
    total_bucket_size = F.sum("size").over(Window.partitionBy("doc_id"))
    leaders = (
        buckets.withColumn(
            "standing", F.struct(total_bucket_size.alias("company"), "doc_id")
        )
        .groupBy("bucket")
        .agg(F.max_by("doc_id", "standing").alias("leader"))
    )
    return join_lookup(buckets, leaders, ["bucket"], "inner").filter("doc_id != leader")


def _find_unresolved_members(
    non_leaders: DataFrame, components: DataFrame
) -> DataFrame:
    """Return the ids of non-leaders that share a bucket with a non-leader in another component."""
    labelled_members = _join_component_ids(
        non_leaders, "doc_id", components, "component_id"
    )
    is_split = F.min("component_id") < F.max("component_id")
    split_buckets = (
        labelled_members.groupBy("bucket")
        .agg(is_split.alias("is_split"))
        .filter("is_split")
    )
    return (
        join_lookup(non_leaders, split_buckets, ["bucket"], "left_semi")
        .select("doc_id")
        .distinct()
    )


def _group_by_rare_shingles(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Group documents by each shingle that could be the rarest one shared with a near-duplicate.

    Given the rarest shingle two documents share, their overlap is at most ``room``: that shingle
    plus the document's more frequent ones. It is kept only if that bound could meet the threshold.
    """

    def explode_shingles(batch: pa.RecordBatch) -> Columns:
        shingle_sets = config.sets(batch["text"])
        return shingle_sets.values.view(np.int64), *(
            np.repeat(column, shingle_sets.sizes)
            for column in (batch["doc_id"].to_numpy(), shingle_sets.sizes)
        )

    doc_shingles = map_chunks(
        texts, explode_shingles, "shingle long, doc_id long, n_shingles long"
    )
    shingle_stats = doc_shingles.groupBy("shingle").agg(
        F.count("*").alias("users"), F.min("n_shingles").alias("smallest")
    )
    frequency_window = Window.partitionBy("doc_id").orderBy(F.desc("users"), "shingle")
    min_summed_sizes = F.col("n_shingles") + F.greatest("smallest", "room")
    return (
        join_lookup(
            doc_shingles, shingle_stats.filter("users > 1"), ["shingle"], "inner"
        )
        .withColumn("room", F.row_number().over(frequency_window).cast("long"))
        .filter(config.is_met(F.col("room"), min_summed_sizes))
        .select("shingle", "doc_id", "n_shingles", "room")
    )


def _merge_components_iteratively(
    groups: DataFrame, components: DataFrame, verifier: _Judge
) -> DataFrame:
    """Merge components until every near-duplicate pair within a group is connected."""
    members = materialize(_find_multi_component_groups(materialize(groups), components))
    max_blocks = members.agg(F.max("blocks")).first()[0] or 0
    verifier = verifier.narrowed_to(members)
    start, end = 0, 1
    while start < max_blocks:
        candidates = _generate_candidate_pairs(
            members, components, range(start, end), verifier.similarity
        )
        matches = verifier.links(candidates)
        if not matches.isEmpty():
            for side in "ab":
                matches = _join_component_ids(
                    matches, side, components, f"component_{side}"
                )
            edges = matches.select("component_a", "component_b")
            merged = add_connected_components(
                components, "component_id", edges, "merged"
            )
            components = materialize(
                merged.select("doc_id", F.col("merged").alias("component_id"))
            )
        start, end = end, end * _ROUND_GROWTH_FACTOR
    return components


def _find_multi_component_groups(groups: DataFrame, components: DataFrame) -> DataFrame:
    """Return members of groups spanning multiple components, with the group's ``blocks`` count.

    A group's ``anchor`` is a document in its most frequent component. It is fixed across rounds, so
    a member still outside that component at the end has been compared with every block.
    """
    labelled_members = _join_component_ids(groups, "doc_id", components, "component_id")
    component_sizes = labelled_members.groupBy("shingle", "component_id").count()
    group_stats = component_sizes.groupBy("shingle").agg(
        F.count("*").alias("parts"),
        F.ceil(F.sum("count") / _BLOCK_MEMBERS).alias("blocks"),
        F.max_by("component_id", F.struct("count", "component_id")).alias("anchor"),
    )
    return join_lookup(
        groups, group_stats.filter("parts > 1").drop("parts"), ["shingle"], "inner"
    )


def _generate_candidate_pairs(
    members: DataFrame, components: DataFrame, blocks: range, config: SimilarityConfig
) -> DataFrame:
    """Pair members outside the anchor's component with other components' members in ``blocks``."""
    labelled_members = _join_component_ids(
        members.filter(f"blocks > {blocks.start}"), "doc_id", components, "own"
    )
    probe_blocks = F.sequence(
        F.lit(blocks.start), F.least("blocks", F.lit(blocks.stop)) - 1
    )
    probes = (
        _join_component_ids(labelled_members, "anchor", components, "main")
        .filter("own != main")
        .withColumn("block", F.explode(probe_blocks))
    )
    targets = labelled_members.withColumn(
        "block", F.pmod(F.xxhash64("doc_id"), F.col("blocks"))
    )
    summed_sizes = F.col("guest.n_shingles") + F.col("host.n_shingles")
    return (
        probes.alias("guest")
        .join(targets.alias("host"), ["shingle", "block"])
        .filter("guest.own != host.own")
        .filter(config.is_met(F.least("guest.room", "host.room"), summed_sizes))
        .select(
            F.col("guest.doc_id").alias("guest_id"),
            F.col("host.doc_id").alias("host_id"),
        )
    )
