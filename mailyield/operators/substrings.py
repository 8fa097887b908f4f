"""Multi-pattern substring and regex matching without a cross join.

Each search string is keyed by a hash of its last few bytes. Each text is split into distinct byte
n-grams of those suffix lengths. The n-grams are equi-joined to the keys, and each candidate match
is verified against the full text. The work per text does not grow with the number of search
strings, and neither side has to fit on one machine.
"""

import re
from collections.abc import Iterator
from itertools import groupby
from re import _parser

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailyield.operators.joins import join_lookup
from mailyield.operators.totals import filter_not_null
from mailyield.sources.scratch import materialize

_KEY_BYTES = 16
_REGEX_METACHARACTER = r"[\\.^$*+?()\[\]{}|]"
# Approximate block size for patterns with no required literal, chosen to fit Python's regex cache.
_PATTERNS_PER_BLOCK = 200
_SALTS_PER_TASK = 8


def find_substrings(texts: DataFrame, needles: DataFrame) -> DataFrame:
    """Return the distinct (text, needle) pairs where the text contains the needle.

    Matching is literal and case-sensitive. Each DataFrame must have a single string column. The two
    column names must differ and are preserved in the output.
    """
    (text_col,), (needle_col,) = texts.columns, needles.columns
    texts = (
        filter_not_null(texts, text_col)
        .distinct()
        .withColumn("text_key", F.xxhash64(text_col))
    )
    # Slicing bytes takes constant time, and in UTF-8 a byte match is also a character match.
    key_size = F.least(F.octet_length(needle_col), F.lit(_KEY_BYTES))
    suffix = F.substring(F.col(needle_col).cast("binary"), -key_size, key_size)
    needles = (
        filter_not_null(needles, needle_col)
        .distinct()
        .withColumn("piece", F.xxhash64(suffix))
    )

    key_sizes = needles.agg(F.collect_set(key_size)).scalar()
    last_start = F.octet_length("bytes") - F.col("size") + 1
    ngram_hashes = F.transform(
        F.sequence(F.lit(1), last_start),
        lambda start: F.xxhash64(F.substring("bytes", start, F.col("size"))),
    )
    ngrams = (
        texts.select(
            "text_key",
            F.col(text_col).cast("binary").alias("bytes"),
            key_sizes.alias("sizes"),
        )
        .withColumn("size", F.explode("sizes"))
        .where(last_start >= 1)
        .select("text_key", F.explode(F.array_distinct(ngram_hashes)).alias("piece"))
    )
    candidates = (
        join_lookup(ngrams, needles, ["piece"], "inner")
        .select("text_key", needle_col)
        .distinct()
    )
    matches = join_lookup(candidates, texts, ["text_key"], "inner").where(
        F.contains(text_col, needle_col)
    )
    return matches.select(text_col, needle_col)


def find_patterns(texts: DataFrame, patterns: DataFrame) -> DataFrame:
    """Return the distinct (text, pattern) pairs where the Python regex matches within the text.

    Patterns without metacharacters are matched entirely in the JVM, and invalid patterns are
    matched literally. The rest are evaluated in Python on the output of ``find_candidate_texts``,
    because Spark's ``rlike`` uses a different regex dialect. The input requirements are the same as
    for ``find_substrings``.
    """
    (text_col,), (pattern_col,) = texts.columns, patterns.columns
    has_metacharacter = F.col(pattern_col).rlike(_REGEX_METACHARACTER)
    literal_matches = find_substrings(texts, patterns.where(~has_metacharacter))
    if patterns.where(has_metacharacter).isEmpty():
        return literal_matches
    candidates = find_candidate_texts(texts, patterns.where(has_metacharacter))
    return literal_matches.union(
        candidates.select(
            text_col, F.explode(_search_patterns(text_col, "expressions"))
        )
    )


def find_candidate_texts(texts: DataFrame, patterns: DataFrame) -> DataFrame:
    """Pair texts with the candidate regexes to evaluate on them, in ``expressions``.

    Texts are prefiltered on each pattern's required literals, one per alternative. Patterns with no
    required literal, such as ``\\d+``, must be evaluated on every text. They are grouped into
    blocks, and the texts are salted to distribute each block's work across all tasks.
    """
    (text_col,), (pattern_col,) = texts.columns, patterns.columns
    pattern_literals = materialize(
        patterns.distinct().withColumn(
            "literal", F.explode(_extract_required_literals(pattern_col))
        )
    )
    with_literal = pattern_literals.where("literal != ''")
    without_literal = pattern_literals.where("literal = ''")
    literal_matches = join_lookup(
        find_substrings(texts, with_literal.select("literal")),
        with_literal,
        ["literal"],
        "inner",
    )
    candidates = literal_matches.select(
        text_col, F.array(pattern_col).alias("expressions")
    ).distinct()
    if not (num_patterns := without_literal.count()):
        return candidates

    num_partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_salts = num_partitions * _SALTS_PER_TASK
    pattern_blocks = (
        without_literal.groupBy(
            F.pmod(
                F.xxhash64(pattern_col), F.lit(-(-num_patterns // _PATTERNS_PER_BLOCK))
            )
        )
        .agg(F.collect_list(pattern_col).alias("expressions"))
        .withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(num_salts - 1))))
    )
    salted_texts = (
        filter_not_null(texts, text_col)
        .distinct()
        .withColumn("salt", F.pmod(F.hash(text_col), F.lit(num_salts)))
    )
    block_candidates = (
        salted_texts.repartition(num_partitions, "salt")
        .hint("merge")
        .join(pattern_blocks, "salt")
    )
    return candidates.union(block_candidates.select(text_col, "expressions"))


def _extract_required_literals(pattern_col: str) -> Column:
    """Return literals such that every match contains at least one, or ``[""]`` if none exist."""
    repeat_opcodes = {"MAX_REPEAT", "MIN_REPEAT", "POSSESSIVE_REPEAT"}

    def iter_literal_sets(nodes: _parser.SubPattern) -> Iterator[list[str]]:
        for opcode, group in groupby(nodes, lambda node: node[0].name):
            arguments = [argument for _, argument in group]
            if opcode == "LITERAL":
                yield ["".join(map(chr, arguments))]
            elif opcode == "BRANCH":
                yield from (
                    [
                        literal
                        for branch in branches
                        for literal in select_literals(branch)
                    ]
                    for _, branches in arguments
                )
            elif opcode == "SUBPATTERN":
                yield from (
                    select_literals(body)
                    for _, flags, _, body in arguments
                    if not flags & re.I
                )
            elif opcode in repeat_opcodes:
                yield from (
                    select_literals(body)
                    for min_repeats, _, body in arguments
                    if min_repeats > 0
                )

    def select_literals(nodes: _parser.SubPattern) -> list[str]:
        return max(
            [[""], *iter_literal_sets(nodes)],
            key=lambda literals: min(map(len, literals)),
        )

    def extract_literals(pattern: str) -> list[str]:
        try:
            ignores_case = re.compile(pattern).flags & re.I
        except (re.error, OverflowError):
            return [pattern]
        return (
            [""]
            if ignores_case
            else sorted(set(select_literals(_parser.parse(pattern))))
        )

    @F.pandas_udf("array<string>")
    def extract_literals_udf(patterns: pd.Series) -> pd.Series:
        return patterns.map(extract_literals)

    return extract_literals_udf(pattern_col)


def _search_patterns(text_col: str, patterns_col: str) -> Column:
    def is_match(pattern: str, text: str) -> bool:
        try:
            return re.search(pattern, text) is not None
        except (re.error, OverflowError):
            return pattern in text

    @F.pandas_udf("array<string>")
    def search_udf(texts: pd.Series, pattern_lists: pd.Series) -> pd.Series:
        pairs = zip(texts, pattern_lists, strict=True)
        return pd.Series(
            [
                [pattern for pattern in patterns if is_match(pattern, text)]
                for text, patterns in pairs
            ]
        )

    return search_udf(text_col, patterns_col)
