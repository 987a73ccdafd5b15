"""Fixture that exposes end-to-end query results to tests as DuckDB tables."""

import duckdb
import pytest

from tallyway.sources.archive import ARCHIVE_TABLES
from tests.queries.outcome import Outcome


@pytest.fixture
def outcome(request, archives, running_queries):
    query_name, archive = request.param
    with duckdb.connect(config={"threads": 2}) as connection:
        for table in ARCHIVE_TABLES:
            connection.sql(
                f"CREATE VIEW {table} AS FROM '{archives[archive] / table}.parquet'"
            )
        connection.register("returned", running_queries[request.param].result())
        connection.sql("CREATE TABLE result AS FROM returned")
        yield Outcome(query_name, connection)
