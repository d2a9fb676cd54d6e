"""Tests that each query with a reference SQL statement returns the same rows as that SQL."""

import pytest

from photomill.queries import (
    classification,
    corpus,
    feature_space,
    feature_tables,
    images,
    listings,
)
from tests.support.compare import assert_matches_sql

CASES = [
    pytest.param(query, vars(module)[f"{name.upper()}_SQL"], id=name)
    for module in (
        classification,
        corpus,
        feature_space,
        feature_tables,
        images,
        listings,
    )
    for name, query in vars(module).items()
    if f"{name.upper()}_SQL" in vars(module) and query.__module__ == module.__name__
]


@pytest.mark.parametrize(("query", "statement"), CASES)
def test_query_matches_reference_sql(spark, data_dir, query, statement):
    assert_matches_sql(query(spark, data_dir), data_dir, statement)
