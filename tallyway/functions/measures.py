"""Shared expressions for parsing and cleaning the source count columns."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import expr

from tallyway.functions.text import UNSIGNED_DECIMAL_PATTERN, strict_cast


def null_if_negative(count: str) -> Column:
    """Replace negative counts with null. The source data uses -1 for "not counted"."""
    return expr(f"CASE WHEN {count} >= 0 THEN {count} END")


def row_sum(columns: Iterable[str]) -> Column:
    """Sum integer columns as a bigint, returning null if any of them is null."""
    return expr(" + ".join(f"CAST({name} AS BIGINT)" for name in columns))


def parse_grid_coordinate(coordinate: str) -> Column:
    """Parse an easting or northing of one to nine digits as a bigint, or return null."""
    return strict_cast(coordinate, "bigint", "[0-9]{1,9}")


def link_length_km() -> Column:
    """Parse the link length as an unsigned decimal. Values such as `n/a` and `1,5` become null."""
    return strict_cast("link_length_km", "double", UNSIGNED_DECIMAL_PATTERN)
