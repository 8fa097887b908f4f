"""Tests that both randomised searches return the same results as exact SQL joins."""

import pytest

from mailyield.definitions import load_sql_definition
from mailyield.llm.queries import leaked_items, near_duplicates
from tests.comparing import assert_matches_sql


@pytest.mark.parametrize("query", [near_duplicates, leaked_items])
def test_search_matches_exact_sql_on_full_corpus(spark, sample, query):
    assert (
        assert_matches_sql(
            query(spark, sample), sample, load_sql_definition(query.__name__)
        )
        > 0
    )
