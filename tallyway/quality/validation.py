"""Validation rules for typed count rows."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, expr, lit, nullif, split, when
from pyspark.sql.types import ArrayType, StringType, StructType

from tallyway.functions.measures import row_sum
from tallyway.operators.joins import join_null_safe
from tallyway.runtime.parallel import run_concurrently
from tallyway.runtime.scratch import ScratchFolder
from tallyway.schemas import (
    AUTHORITY,
    COUNTS,
    HGV_COLUMNS,
    MOTOR_COLUMNS,
    TOTAL_COLUMNS,
    VEHICLE_COLUMNS,
    fields,
)
from tallyway.sources.catalog import Database, Table, TableSpec

CLEAN_COUNTS = TableSpec("clean_counts", COUNTS)
COUNT_QUARANTINE = TableSpec(
    "count_quarantine",
    StructType(COUNTS.fields + fields(ArrayType(StringType()), "rules")),
)

REQUIRED_FIELDS = ("direction_of_travel", "count_date", "hour", AUTHORITY, "road_name")


def _any_column_matches(columns: Iterable[str], condition: str) -> Column:
    return expr(" OR ".join(f"{name} {condition}" for name in columns))


def _rules() -> dict[str, Column]:
    """Map each rule name to its violation condition. A null result is not a violation."""
    return {
        "missing_field": _any_column_matches(REQUIRED_FIELDS, "IS NULL"),
        "bad_hour": expr("hour NOT BETWEEN 0 AND 23"),
        "wrong_year": expr("year != year(count_date)"),
        "missing_count": _any_column_matches(VEHICLE_COLUMNS, "IS NULL"),
        "negative_count": _any_column_matches(
            (*VEHICLE_COLUMNS, *TOTAL_COLUMNS), "< 0"
        ),
        "hgv_total": col("all_hgvs") != row_sum(HGV_COLUMNS),
        "motor_total": col("all_motor_vehicles") != row_sum(MOTOR_COLUMNS),
        "unknown_authority": expr(f"{AUTHORITY} IS NOT NULL AND listed IS NULL"),
    }


def with_rule_violations(counts_df: DataFrame, authorities_df: DataFrame) -> DataFrame:
    """Add a `rules` array listing the rules each row violates, or null if the row is valid."""
    codes_df = authorities_df.selectExpr(
        f"local_authority_ons_code AS {AUTHORITY}", "true AS listed"
    )
    violations = concat_ws(
        ",", *(when(condition, name) for name, condition in _rules().items())
    )
    return (
        join_null_safe(counts_df, codes_df.distinct(), [AUTHORITY], "left")
        .withColumn("rules", split(nullif(violations, lit("")), ","))
        .drop("listed")
    )


def validate(
    database: Database, counts_df: DataFrame, authorities_df: DataFrame
) -> tuple[Table, Table]:
    """Append valid rows to the clean table and the rest to quarantine, and return both tables."""
    clean_table = database.table(CLEAN_COUNTS)
    quarantine_table = database.table(COUNT_QUARANTINE)
    with ScratchFolder(database.spark) as scratch:
        checked_df = scratch.keep(with_rule_violations(counts_df, authorities_df))
        run_concurrently(
            database.spark,
            lambda: clean_table.append(checked_df.filter("rules IS NULL")),
            lambda: quarantine_table.append(checked_df.filter("rules IS NOT NULL")),
        )
    return clean_table, quarantine_table
