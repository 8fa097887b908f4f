"""Packed sequences contain every token exactly once, with near-minimal unused capacity."""

import random
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from mailyield.llm.genetic import UNPLACED, Island
from mailyield.llm.packing import (
    EvolutionConfig,
    assemble_sequences,
    tokenize_and_split,
    pack_pieces,
)
from mailyield.llm.tokenizing import tokenizer_path
from mailyield.sources.literals import create_literal_df
from tests.comparing import collect_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, generate_text, token_ids

TOKENIZER = "byte_bpe_50k.json"


def island(lengths, capacity):
    return Island(np.array(lengths), capacity, np.random.default_rng(0))


def test_documents_round_trip_through_packed_sequences(spark):
    # Including the EOS token, lengths are capacity - 1, capacity, capacity + 1 and 2 * capacity.
    boundary_texts = [" a" * count for count in (62, 63, 64, 127)]
    texts = [
        *EDGE_CASE_TEXTS,
        *boundary_texts,
        *(generate_text(seed, seed) for seed in range(60)),
    ]
    docs = make_documents(
        spark, [*texts, texts[9], "x"], ids=[*range(len(texts)), 9, None]
    )
    pieces = tokenize_and_split(docs, tokenizer_path(TOKENIZER), capacity=64)
    packed = pack_pieces(pieces, 64, EvolutionConfig(shard_pieces=30))
    sequences = {
        row.sequence_id: np.frombuffer(row.token_ids, "<u4").tolist()
        for row in assemble_sequences(packed).collect()
    }
    tokens_by_doc = defaultdict(list)
    for row in sorted(packed.collect()):
        assert row.start == len(tokens_by_doc[row.doc_id]) and (
            row.piece == 0 or row.length == 64
        )
        tokens_by_doc[row.doc_id] += sequences[row.sequence_id][
            row.offset : row.offset + row.length
        ]
    assert tokens_by_doc == {
        n: token_ids(TOKENIZER, text) for n, text in enumerate(texts)
    }
    assert max(map(len, sequences.values())) <= 64
    assert sum(map(len, sequences.values())) == sum(map(len, tokens_by_doc.values()))


@pytest.mark.parametrize("copies", [0, 2000])
def test_sharded_packing_is_efficient_and_independent_of_partitioning(spark, copies):
    rng = random.Random(0)
    lengths = [rng.randint(1, 800) for _ in range(4000)] + [300] * copies
    input_rows = [(n, 0, length, "extra", "old") for n, length in enumerate(lengths)]
    schema = "doc_id long, piece int, length long, rank string, offset string"
    pieces = create_literal_df(spark, input_rows, schema)
    first, second = (
        collect_rows(
            pack_pieces(
                pieces.repartition(num_partitions),
                1024,
                EvolutionConfig(shard_pieces=1500),
            )
        )
        for num_partitions in (1, 5)
    )
    assert first == second and {row[3] for row in first} == {"extra"}
    unsharded = island(lengths, 1024)
    # Each of the four shards may end with a partially filled sequence.
    assert (
        len({row[4] for row in first})
        <= min(map(unsharded.cost, unsharded.founders()))[0] + 4
    )


def test_empty_input_returns_no_packed_rows(spark):
    assert (
        collect_rows(
            pack_pieces(
                tokenize_and_split(make_documents(spark, []), tokenizer_path(TOKENIZER))
            )
        )
        == []
    )


def test_genetic_algorithm_outperforms_best_fit_decreasing():
    solver = island([51] * 12 + [27] * 12 + [26] * 12 + [23] * 24, 100)
    greedy = solver.best_fit(np.full(60, UNPLACED))
    assert solver.cost(greedy)[0] == 22
    assert solver.cost(solver.evolve([greedy], 4, 200)[0])[0] < 22
    assert solver.cost(solver.evolve(solver.founders(), 4, 20)[0])[0] == 18


def test_crossover_inherits_full_bins_from_donor():
    solver = island([5, 4, 3, 3, 3, 2], 10)
    child = solver.cross(
        host=np.array([0, 0, 1, 1, 1, 2]), donor=np.array([0, 1, 0, 1, 1, 0])
    )
    assert solver.fills(child).tolist() == [10, 10]


@settings(deadline=None)
@given(st.lists(st.integers(1, 20), min_size=1, max_size=40))
def test_every_offspring_is_a_valid_packing(lengths):
    solver = island(lengths, 20)
    greedy, other = solver.founders()
    population = solver.evolve([greedy, other], 4, 5)
    for packing in [*population, solver.cross(greedy, other), solver.mutate(other)]:
        bin_loads = solver.fills(packing)
        assert (
            bin_loads.sum() == sum(lengths)
            and 0 < bin_loads.min()
            and bin_loads.max() <= 20
        )
    assert solver.cost(population[0]) <= solver.cost(greedy)
