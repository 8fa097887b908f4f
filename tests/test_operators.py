"""Tests for custom join, rank and graph operators against brute force on small random inputs."""

import random
import re
from itertools import accumulate

import pytest
from mailyield.operators.components import add_connected_components
from mailyield.operators.inventory import (
    count_inventory_by_id_list,
    count_inventory_by_offer,
    join_inventory,
)
from mailyield.operators.joins import join_lookup, join_stream_lookup
from mailyield.operators.ranking import rank_in_group
from mailyield.operators.repeats import REPEAT_BLOCK_SIZE
from mailyield.operators.running import add_exclusive_running_total
from mailyield.operators.substrings import (
    find_candidate_texts,
    find_patterns,
    find_substrings,
)
from mailyield.sources.literals import create_literal_df
from tests.comparing import sort_rows, collect_rows
from tests.explaining import plan_of

# Disable AQE partition coalescing so that small inputs span multiple tasks, as large ones would.
NO_COALESCE_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "8",
}


def make_string_df(spark, column: str, values):
    return create_literal_df(spark, [(value,) for value in values], f"{column} string")


def test_lookup_join_is_null_safe_only_when_enabled(spark):
    left = create_literal_df(spark, [(1,), (2,), (None,)], "k int")
    lookup = create_literal_df(
        spark, [(1, "a"), (1, "b"), (None, "c")], "k int, v string"
    )
    matched = [(1, "a"), (1, "b")]
    assert collect_rows(join_lookup(left, lookup, ["k"])) == [
        (None, None),
        *matched,
        (2, None),
    ]
    assert collect_rows(join_lookup(left, lookup, ["k"], "left_anti")) == [
        (None,),
        (2,),
    ]
    null_safe = join_lookup(left, lookup, ["k"], "inner", nulls_match=True)
    assert collect_rows(null_safe) == [(None, "c"), *matched]


def test_broadcast_and_salted_lookup_joins_match_plain_join(spark):
    left = spark.range(0, 60, 1, 6).selectExpr("id", "nullif(id % 4, 3) AS k")
    lookup = create_literal_df(
        spark, [(0, "a"), (1, "b"), (None, "c")], "k bigint, v string"
    )
    expected = collect_rows(left.join(lookup, "k", "left"))
    assert collect_rows(join_stream_lookup(left, lookup, ["k"])) == expected
    assert (
        collect_rows(
            join_stream_lookup(left, lookup, ["k"], broadcast_bytes=0, salts=4)
        )
        == expected
    )


@pytest.mark.parametrize("seed", range(3))
def test_find_substrings_matches_brute_force(spark, seed):
    rng = random.Random(seed)

    def generate_strings(count, max_length):
        lengths = rng.choices(range(max_length + 1), k=count)
        return ["".join(rng.choices("aA.é🌱\n", k=length)) for length in lengths]

    texts = [*generate_strings(60, 12), "b" * 20_000 + "end", None]
    needles = [
        *generate_strings(25, 4),
        "end",
        "",
        None,
        "b" * 20 + "end",
        "x" + "b" * 20 + "end",
    ]
    result = find_substrings(
        make_string_df(spark, "text", texts), make_string_df(spark, "needle", needles)
    )
    expected = {(t, n) for t in texts for n in needles if None not in (t, n) and n in t}
    assert collect_rows(result) == sort_rows(expected)


def test_find_patterns_matches_brute_force(spark):
    rng = random.Random(1)
    texts = ["".join(rng.choices("abc+(", k=rng.randint(0, 6))) for _ in range(150)]
    valid_patterns = [
        *[
            "ab",
            "ab+c",
            "ab*c",
            "ab?c",
            "ab{0}c",
            "ab{2}",
            "a.c",
            "aa|cc",
            "(ab)c",
            "a[bc]",
            "",
        ],
        *["^ab", "bc$", r"a\+", "(?i)AB", "ab(?#note)?c"],
        *[
            "a|",
            "(aa|b.c)+",
            "(?i:A)b",
            r"\x61b",
            "(?!ab)c",
            r"(.)\1",
            "(ab)*c",
            "(?x) a b",
        ],
    ]
    patterns = make_string_df(spark, "pattern", [*valid_patterns, "a(", "+a"])
    expected = {(t, p) for t in texts for p in valid_patterns if re.search(p, t)}
    expected |= {
        (t, malformed) for t in texts for malformed in ("a(", "+a") if malformed in t
    }
    assert collect_rows(
        find_patterns(make_string_df(spark, "text", texts), patterns)
    ) == sort_rows(expected)


def test_candidates_are_prefiltered_and_literal_patterns_avoid_python_udfs(spark):
    texts = make_string_df(spark, "text", [f"id{n:04} v2" for n in range(2000)])
    patterns = [
        template.format(n, n + 1)
        for n in range(200)
        for template in ("id{:04}|x{}", ".d{:04}")
    ]
    assert find_candidate_texts(
        texts, make_string_df(spark, "pattern", patterns)
    ).count() == len(patterns)
    assert "Python" not in plan_of(
        find_patterns(texts, make_string_df(spark, "pattern", ["CC12"]))
    )


def test_patterns_without_literals_are_distributed_across_partitions(spark):
    texts = make_string_df(spark, "text", map(str, range(2000)))
    candidates = find_candidate_texts(
        texts, make_string_df(spark, "pattern", [r"\d+", ".", "a|"])
    )
    pattern_counts = candidates.selectExpr(
        "spark_partition_id() AS task", "size(expressions) AS patterns"
    )
    partition_totals = [
        count for _, count in pattern_counts.groupBy("task").sum("patterns").collect()
    ]
    assert sum(partition_totals) == 6000 and max(partition_totals) < 4000


def test_running_total_accumulates_across_range_partitions(spark, configured):
    amounts = [(key, key % 7) for key in range(-200, 300)]
    df = create_literal_df(spark, reversed(amounts), "key long, amount long")
    with configured({"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        actual = collect_rows(
            add_exclusive_running_total(df, ["key"], "amount", "before")
        )
    expected = [*accumulate((amount for _, amount in amounts), initial=0)][:-1]
    assert [running_total for _, _, running_total in actual] == expected


def test_rank_in_group_matches_brute_force(spark):
    rng = random.Random(1)
    edge_values = [0.0, -0.0, 1.0, 1.0 + 1e-12, -3.0, 1e-300, 1e18]
    records = [
        (rng.choice(["a", "b", None]), rng.choice([*edge_values, rng.gauss(0, 1)]))
        for _ in range(400)
    ]
    df = create_literal_df(spark, records, "g string, x double")
    ranked = rank_in_group(df, ["g"], "x").collect()
    assert len(ranked) == len(records)
    for row in ranked:
        group_values = [x for g, x in records if g == row.g]
        assert (row["rank"], row.group_size) == (
            1 + sum(x > row.x for x in group_values),
            len(group_values),
        )


def brute_force_components(nodes, edges) -> dict:
    labels = {node: node for node in nodes}
    while unmerged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def make_graphs():
    rng = random.Random(1)
    shuffled = rng.sample(range(200), 200)
    return {
        "sorted chain": [(n, n + 1) for n in range(199)],
        "shuffled chain": list(zip(shuffled, shuffled[1:], strict=False)),
        "hub": [(199, n) for n in range(50, 199)] + [(3, 3), (4, 5), (5, 4)],
        "sparse": [(rng.randrange(200), rng.randrange(200)) for _ in range(130)],
    }


@pytest.mark.parametrize("shape", make_graphs())
def test_connected_components_across_partitions(spark, configured, shape):
    edges = make_graphs()[shape]
    with configured(NO_COALESCE_CONF):
        edges_df = create_literal_df(spark, [*edges, (7, None)], "a bigint, b bigint")
        actual = collect_rows(
            add_connected_components(spark.range(210), "id", edges_df, "root")
        )
    assert dict(actual) == brute_force_components(range(210), edges)
    assert len(actual) == 210


def test_string_component_root_is_smallest_node_by_code_point(spark):
    edges_df = create_literal_df(
        spark, [("🌱", "ｚ"), ("b", "B"), ("b", "")], "a string, b string"
    )
    nodes_df = make_string_df(spark, "node", ["🌱", "ｚ", "b", "B", "", "alone"])
    expected = {"🌱": "ｚ", "ｚ": "ｚ", "b": "", "B": "", "": "", "alone": "alone"}
    assert (
        dict(collect_rows(add_connected_components(nodes_df, "node", edges_df, "root")))
        == expected
    )


def test_counts_inventory_by_id_list_and_by_offer(spark):
    content = make_string_df(
        spark, "offer_ids", ["1", "1", "1,2", "2.3", "3, 4", ",5,", "TBD", None]
    )
    expected_by_id_list = [(1, 1), (1, 2), (2, 1), (2, 1), (3, 1), (3, 1), (5, 1)]
    expected_by_offer = [(1, 3, 2), (2, 2, 2), (3, 2, 2), (4, 1, 1), (5, 1, 1)]
    assert collect_rows(count_inventory_by_id_list(content)) == expected_by_id_list
    assert collect_rows(count_inventory_by_offer(content)) == expected_by_offer


@pytest.mark.parametrize("lists", [REPEAT_BLOCK_SIZE, 2 * REPEAT_BLOCK_SIZE + 1])
def test_inventory_join_emits_one_row_per_id_list_for_skewed_offer(spark, lists):
    content = make_string_df(
        spark, "offer_ids", ["1", "1", *(f"1,{n + 10}" for n in range(lists))]
    )
    joined = join_inventory(spark.range(1, 3).toDF("offer_id"), content)
    assert collect_rows(joined) == [(1, 1)] * lists + [(1, 2), (2, None)]
