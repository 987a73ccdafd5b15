"""Helpers for checking a query's result against its input tables in DuckDB."""

from dataclasses import dataclass

import duckdb
import pytest

from tallyway.definitions import expand_includes

ARCHIVES = ("odd", "empty", "sample")


def parametrize_queries(*query_names: str, on: tuple[str, ...] = ARCHIVES):
    """Parametrize a test's `outcome` fixture over each named query and each archive."""
    cases = [(name, archive) for name in query_names for archive in on]
    return pytest.mark.parametrize("outcome", cases, ids="-".join, indirect=True)


@dataclass(frozen=True)
class Outcome:
    """A query result. SQL can reference `result`, the archive tables and any `{{definition}}`."""

    name: str
    connection: duckdb.DuckDBPyConnection

    def rows(self, sql: str) -> list[tuple]:
        return self.connection.sql(expand_includes(sql)).fetchall()

    def value(self, sql: str):
        [(value,)] = self.rows(sql)
        return value

    def assert_none(self, sql: str) -> None:
        violations = self.rows(f"FROM ({sql}) LIMIT 3")
        assert not violations, violations

    def assert_all(self, condition: str, relation: str = "result") -> None:
        self.assert_none(f"FROM {relation} WHERE ({condition}) IS NOT TRUE")

    def assert_same(self, actual_sql: str, expected_sql: str) -> None:
        """Assert that column names, types and rows match, with a rounding tolerance for doubles."""
        for name, sql in (("actual", actual_sql), ("expected", expected_sql)):
            self.connection.sql(
                f"CREATE OR REPLACE TABLE {name} AS {expand_includes(sql)}"
            )
        actual_schema, expected_schema = (
            [row[:2] for row in self.rows(f"DESCRIBE {name}")]
            for name in ("actual", "expected")
        )
        assert actual_schema == expected_schema, f"{actual_schema} != {expected_schema}"

        exact_columns = ", ".join(
            f'"{name}"' for name, dtype in actual_schema if dtype != "DOUBLE"
        )
        for left, right in (("actual", "expected"), ("expected", "actual")):
            diff_sql = f"SELECT {exact_columns} FROM {left} EXCEPT ALL SELECT {exact_columns} FROM {right}"
            self.assert_none(f"SELECT 'only in {left}', * FROM ({diff_sql})")
        join_sql = " POSITIONAL JOIN ".join(
            f"(FROM {name} ORDER BY {exact_columns}) AS {name[0]}"
            for name in ("actual", "expected")
        )
        for a, e in (
            (f"a.{name}", f"e.{name}")
            for name, dtype in actual_schema
            if dtype == "DOUBLE"
        ):
            within_tolerance = (
                f"{a} IS NOT DISTINCT FROM {e} OR abs({a} - {e}) <= 1e-9 * abs({e})"
            )
            self.assert_all(within_tolerance, join_sql)
