"""Test column expressions on hand-picked values and against pure Python equivalents."""

import math
from datetime import datetime
from decimal import Decimal

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from mailyield.functions import cells, dates, display, rates, scores, text
from mailyield.sources.literals import create_literal_df
from mailyield.sources.schemas import TIMESTAMP, MONEY, LONG

INF = math.inf


def evaluate(spark, column, schema: str, inputs) -> list:
    records = [item if isinstance(item, tuple) else (item,) for item in inputs]
    return [
        value
        for (value,) in create_literal_df(spark, records, schema)
        .select(column)
        .collect()
    ]


def assert_maps(spark, column, schema: str, cases: dict) -> None:
    assert (
        dict(zip(cases, evaluate(spark, column, schema, cases), strict=True)) == cases
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_ratio_preserves_infinities_and_never_returns_nan(spark, configured, ansi):
    cases = {
        (1.0, 4.0): 0.25,
        (5.0, 0.0): INF,
        (-5.0, 0.0): -INF,
        (0.0, 0.0): None,
        (INF, INF): None,
        (1.0, INF): 0.0,
        (None, 0.0): None,
        (1.0, None): None,
    }
    with configured({"spark.sql.ansi.enabled": ansi}):
        assert_maps(spark, rates.ratio("a", "b"), "a double, b double", cases)


def test_difference_of_equal_infinities_is_null(spark):
    cases = {(INF, INF): None, (-INF, 1.0): -INF, (3.0, 1.0): 2.0}
    assert_maps(spark, rates.difference("a", "b"), "a double, b double", cases)


def test_drop_from_100_to_95_exceeds_five_percent_threshold(spark):
    score = scores.revenue_score(rates.percent_change("now", "before"))
    assert_maps(spark, score, "now double, before double", {(95.0, 100.0): -0.5})


def test_score_bands_have_inclusive_lower_bounds(spark):
    revenue_cases = {
        INF: 0.75,
        10: 0.75,
        9.99: 0.5,
        0: 0.5,
        -5: 0,
        -10: -0.5,
        -10.01: -0.75,
        None: -0.75,
    }
    shared_cases = {0: 0.25, -0.01: 0, -10: 0, -10.01: -0.25, -INF: -0.25, None: -0.25}
    labels = {1.25: "High", 0.75: "High", 0.5: "Average", 0.25: "Stable", 0: "Low"}
    assert_maps(spark, scores.revenue_score("x"), "x double", revenue_cases)
    assert_maps(spark, scores.ecpm_score("x"), "x double", shared_cases)
    assert_maps(spark, scores.delivered_score("x"), "x double", shared_cases)
    labels = {total: f"{label} Performing" for total, label in labels.items()}
    assert_maps(spark, scores.health_label("x"), "x double", labels)


@pytest.mark.parametrize(
    ("value", "printed", "rounded_first"),
    [
        (-1234.5, "-1,234.50", "-1,234.50"),
        (0.125, "0.12", "0.12"),
        (1.015, "1.01", "1.01"),
        (2.675, "2.67", "2.68"),
        (-0.001, "-0.00", "-0.00"),
        (INF, "inf", "inf"),
        (-INF, "-inf", "-inf"),
    ],
)
def test_currency_and_percent_formatting(spark, value, printed, rounded_first):
    rounded = display.round_metric("x")
    assert_maps(
        spark,
        display.format_currency("x"),
        "x double",
        {value: f"${printed}", None: None},
    )
    assert_maps(
        spark,
        display.format_currency(rounded),
        "x double",
        {value: f"${rounded_first}"},
    )
    assert_maps(
        spark, display.percent(rounded), "x double", {value: f"{rounded_first}%"}
    )


@settings(max_examples=15, deadline=None, database=None, derandomize=True)
@given(thousandths=st.lists(st.integers(-(10**12), 10**12), min_size=100, max_size=200))
def test_formatting_and_rounding_match_python(spark, thousandths):
    values = [number / 1000 for number in thousandths]
    formatted = evaluate(spark, display.format_currency("x"), "x double", values)
    rounded = evaluate(spark, display.round_metric("x"), "x double", values)
    assert formatted == [f"${value:,.2f}" for value in values]
    assert rounded == np.round(values, 2).tolist()


def test_format_report_date(spark):
    cases = {datetime(2023, 7, 4, 23, 59): "07-04-23", None: None}
    assert_maps(spark, dates.format_report_date("x"), "x timestamp_ntz", cases)


def test_dataset_key(spark):
    cases = {
        ("7.0", "A.B"): "7_A.B",
        ("7", ""): "7_",
        (None, "S"): "nan_S",
        ("7", None): None,
    }
    assert_maps(spark, text.dataset_key("a", "b"), "a string, b string", cases)


def test_campaign_prefix(spark):
    cases = {"12-a-b": "12", "12": "12", "-a": "", "12 -a": "12 ", None: None}
    assert_maps(spark, text.campaign_prefix("x"), "x string", cases)


def test_content_id_counts_characters_and_does_not_trim(spark):
    cases = {
        "1000001.0": "1000001",
        " 1000001": " 100000",
        "🌱" * 8: "🌱" * 7,
        "12": "12",
    }
    assert_maps(spark, text.content_id("x"), "x string", cases)


def test_is_dkim_matches_case_insensitive_substring(spark):
    cases = {
        "non-DKIM": True,
        "a\nreDkim": True,
        "D-KIM": False,
        "ＤＫＩＭ": False,
        None: False,
    }
    assert_maps(spark, text.is_dkim("x"), "x string", cases)


def test_parse_id_list(spark):
    cases = {
        "1.2": [1, 2],
        ",007,": [7],
        "1,1": [1, 1],
        "1;2": [],
        "٣,+4,5\n": [],
        "9" * 20: [],
    }
    assert_maps(spark, text.parse_id_list("x"), "x string", cases | {"3, 4": [3, 4]})
    assert_maps(
        spark, text.parse_id_list("x", trim=False), "x string", cases | {"3, 4": [3]}
    )


# The malformed values are synthetic test data.
@pytest.mark.parametrize(
    ("data_type", "good", "bad"),
    [
        (
            LONG,
            {"12.0": 12, "-007": -7, "9" * 18: 10**18 - 1},
            [" 1", "1.00", "1e5", "9" * 19],
        ),
        (
            MONEY,
            {"-0.5": Decimal("-0.5"), "3": Decimal(3)},
            ["NaN", "1.", "$1", "1.00001", "1\n"],
        ),
        (
            TIMESTAMP,
            {"2024-02-29": datetime(2024, 2, 29)},
            ["2023-02-29", "2023-01-01 24:00:00"],
        ),
    ],
)
def test_cell_parsing_requires_full_match(spark, data_type, good, bad):
    good = good | {"": None, None: None}
    expected_malformed = dict.fromkeys(good, False) | dict.fromkeys(bad, True)
    assert_maps(
        spark, cells.is_malformed("x", data_type), "x string", expected_malformed
    )
    assert_maps(spark, cells.parse_cell("x", data_type), "x string", good)
