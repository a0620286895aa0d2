"""Check that every query with a reference SQL definition returns the same result as that SQL."""

import pytest

from tests.support.compare import assert_matches_reference
from tollbook.catalog import QUERIES
from tollbook.definitions import find_sql_definitions

QUERIES_WITH_SQL = sorted(QUERIES.keys() & find_sql_definitions().keys())


@pytest.mark.parametrize("chain", ["awkward_dir", "sample_dir"])
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, request, name, chain):
    data_dir = request.getfixturevalue(chain)
    assert_matches_reference(QUERIES[name](spark, data_dir), name, data_dir)
