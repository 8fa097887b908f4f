"""A battery of tests, as SQL expressions, of whether a token was drawn at random from an alphabet.

Each test gives a p-value under the hypothesis that the token's symbols are independent and uniform
over the alphabet of its encoding. Keys look like that; words, paths and identifiers do not.
"""

import math
import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Encodings with their alphabets in order of value, narrowest first.
ENCODINGS = {
    "hex": string.digits + "abcdef",
    "upper hex": string.digits + "ABCDEF",
    "base32": string.ascii_uppercase + "234567",
    "base36": string.digits + string.ascii_lowercase,
    "upper base36": string.digits + string.ascii_uppercase,
    "base62": string.digits + string.ascii_uppercase + string.ascii_lowercase,
    "base64": string.ascii_uppercase + string.ascii_lowercase + string.digits + "+/",
}
# A token without a digit is more likely a word than written in one of the other encodings.
_DIGIT_OPTIONAL_ENCODINGS = ("base62", "base64")
# Pooled cells for short tokens, in which most single symbols are expected less than once.
_SYMBOL_CLASSES = [
    "[0-9]",
    "[AEIOUaeiou]",
    "[A-Z&&[^AEIOU]]",
    "[a-z&&[^aeiou]]",
    "[+/]",
]
P_VALUE_COLUMNS = ("p_symbols", "p_classes", "p_runs", "p_serial")

# P-values are rounded up to powers of two with so many steps between, down to 2 ** -64.
_GRADES_PER_BIT = 8
_MIN_P_VALUE = 2.0**-64


def run_randomness_tests(rows: DataFrame, token: str) -> DataFrame:
    """Add the token's ``encoding``, the p-value of each test, and the combined ``p_value``.

    The tests are chi-squared uniformity over single symbols and over classes of symbols, runs
    above and below the middle of the alphabet, and the correlation of neighbouring symbols. All
    are null for a token that is null, shorter than two symbols, or in none of the encodings.
    """
    text = F.col("_text")
    alphabet = F.col("_alphabet")
    values = F.col("_values")
    alphabets = F.create_map(
        *(F.lit(part) for entry in ENCODINGS.items() for part in entry)
    )
    # The URL-safe variant of base64 differs in two symbols only.
    unified = F.when(F.length(token) > 1, F.translate(token, "-_", "+/"))
    centre = (F.length(alphabet) + 1) / 2
    centred = F.transform(
        F.split(text, ""), lambda symbol: F.position(symbol, alphabet) - centre
    )
    tests = (
        _symbol_uniformity_p_value(text, alphabet),
        _class_uniformity_p_value(text, alphabet),
        _runs_p_value(values),
        _serial_correlation_p_value(values, F.length(alphabet)),
    )
    known = F.col("encoding").isNotNull()
    return (
        rows.withColumn("_text", unified)
        .withColumn("encoding", _detect_encoding(text))
        .withColumn("_alphabet", alphabets[F.col("encoding")])
        .withColumn("_values", centred)
        .withColumns(
            {
                name: F.when(known, p)
                for name, p in zip(P_VALUE_COLUMNS, tests, strict=True)
            }
        )
        # Bonferroni's bound holds however the tests depend on each other.
        .withColumn(
            "p_value",
            F.when(
                known,
                F.least(F.lit(1.0), len(P_VALUE_COLUMNS) * F.least(*P_VALUE_COLUMNS)),
            ),
        )
        .drop("_text", "_alphabet", "_values")
    )


def filter_random_tokens(tested: DataFrame, length: Column, level: float) -> DataFrame:
    """The rows of ``run_battery`` in which no structure is discovered.

    Discoveries are made by the Benjamini-Hochberg procedure, over the whole table, in families of
    one encoding and one octave of ``length``. A false one dismisses a real key. Their rate is held
    to ``level`` for 16 to 31 symbols, and to a quarter as much with each doubling, since longer
    tokens show any structure more clearly. The procedure runs on a histogram of the p-values,
    whose size does not depend on the table's.
    """
    family = ["encoding", "_octave"]
    grade = F.floor(
        -F.log2(F.greatest("p_value", F.lit(_MIN_P_VALUE))) * _GRADES_PER_BIT
    )
    graded = tested.withColumns({"_octave": F.floor(F.log2(length)), "_grade": grade})

    whole = Window.partitionBy(*family)
    rank_share = F.sum("count").over(whole.orderBy(F.desc("_grade"))) / F.sum(
        "count"
    ).over(whole)
    family_level = level * F.pow(4.0, F.least(4 - F.col("_octave"), F.lit(0)))
    discovered = (
        F.pow(2.0, -F.col("_grade") / _GRADES_PER_BIT) <= family_level * rank_share
    )
    cutoffs = (
        graded.groupBy(*family, "_grade")
        .count()
        .withColumn("discovered", discovered)
        .filter("discovered")
        .groupBy(*family)
        .agg(F.min("_grade").alias("_cutoff"))
    )
    judged = graded.join(F.broadcast(cutoffs), family, "left")
    return judged.filter("_cutoff IS NULL OR _grade < _cutoff").select(*tested.columns)


def _detect_encoding(text: Column) -> Column:
    has_digit = text.rlike("[0-9]")
    fitting = (
        F.when(
            text.rlike(rf"^[{alphabet}]+\z")
            & (has_digit | (name in _DIGIT_OPTIONAL_ENCODINGS)),
            name,
        )
        for name, alphabet in ENCODINGS.items()
    )
    return F.coalesce(*fitting)


def _array_sum(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0.0), lambda total, number: total + number)


def _normal_tail(score: Column) -> Column:
    """P(Z > score), within 0.3% of itself (Borjesson and Sundberg, 1979)."""

    def tail(z: Column) -> Column:
        density = F.exp(-z * z / 2) / math.sqrt(2 * math.pi)
        beyond = density / (0.661 * F.abs(z) + 0.339 * F.sqrt(z * z + 5.51))
        return F.when(z >= 0, beyond).otherwise(1 - beyond)

    # Going through an array has the score computed once.
    return F.transform(F.array(score), tail)[0]


def _two_sided_p_value(score: Column) -> Column:
    return F.least(F.lit(1.0), 2 * _normal_tail(F.abs(score)))


def _chi_squared_tail(statistic: Column, freedom: Column) -> Column:
    """By the cube-root approximation of Wilson and Hilferty."""
    variance = 2 / (9 * freedom)
    return _normal_tail((F.cbrt(statistic / freedom) - 1 + variance) / F.sqrt(variance))


def _symbol_uniformity_p_value(text: Column, alphabet: Column) -> Column:
    size, symbols = F.length(text), F.length(alphabet)
    squares = F.transform(
        F.split(alphabet, ""),
        lambda symbol: F.pow(size - F.length(F.replace(text, symbol)), 2),
    )
    return _chi_squared_tail(_array_sum(squares) * symbols / size - size, symbols - 1)


def _class_uniformity_p_value(text: Column, alphabet: Column) -> Column:
    statistic, cells = F.lit(0.0), F.lit(0)
    for members in map(F.lit, _SYMBOL_CLASSES):
        expected = (
            F.regexp_count(alphabet, members) / F.length(alphabet) * F.length(text)
        )
        term = F.try_divide(
            F.pow(F.regexp_count(text, members) - expected, 2), expected
        )
        statistic += F.coalesce(term, F.lit(0.0))
        cells += (expected > 0).cast("int")
    return _chi_squared_tail(statistic, cells - 1)


def _adjacent_products(values: Column) -> Column:
    steps = F.size(values) - 1
    return F.zip_with(
        F.slice(values, 1, steps), F.slice(values, 2, steps), lambda a, b: a * b
    )


def _runs_p_value(values: Column) -> Column:
    """Every alphabet has two equal halves, so each step ends a run like the toss of a coin."""
    steps = F.size(values) - 1
    changes = F.size(F.filter(_adjacent_products(values), lambda product: product < 0))
    return _two_sided_p_value((changes - steps / 2) / F.sqrt(steps / 4))


def _serial_correlation_p_value(values: Column, symbols: Column) -> Column:
    variance = (symbols * symbols - 1) / 12
    return _two_sided_p_value(
        _array_sum(_adjacent_products(values)) / variance / F.sqrt(F.size(values) - 1)
    )
