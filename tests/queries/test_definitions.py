"""Check that every query with a reference SQL definition returns the same result as that SQL."""

from tallyway.definitions import load_definition, is_defined
from tallyway.queries import discover_queries
from tests.queries.outcome import parametrize_queries


@parametrize_queries(*filter(is_defined, discover_queries()))
def test_result_matches_sql_definition(outcome):
    outcome.assert_same("FROM result", load_definition(outcome.name))
