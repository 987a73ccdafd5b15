"""Approximate distinct counts of count points and survey days from stored HyperLogLog sketches.

Each batch appends its own sketches. Their union counts a point or day once even if it appears in
several batches, so historical counts never need to be rescanned.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    expr,
    grouping_id,
    hll_sketch_estimate,
    hll_union_agg,
    year,
)
from pyspark.sql.types import BinaryType, IntegerType, LongType, StringType, StructType

from tallyway.schemas import AUTHORITY, fields
from tallyway.sources.catalog import TableSpec

# 2 ** 14 registers give a standard error below 1% and take 8 KiB per sketch.
REGISTER_BITS = 14

COVERAGE_SKETCHES = TableSpec(
    "coverage_sketches",
    StructType(
        fields(IntegerType(), "year")
        + fields(StringType(), AUTHORITY)
        + fields(LongType(), "count_rows")
        + fields(BinaryType(), "count_points", "survey_days")
    ),
)


def build_coverage_sketches(counts_df: DataFrame) -> DataFrame:
    """Build the `COVERAGE_SKETCHES` rows for one batch of counts."""
    survey_day_hash = "xxhash64(count_point_id, CAST(count_date AS DATE))"
    return (
        counts_df.filter("count_date IS NOT NULL")
        .groupBy(year("count_date").alias("year"), AUTHORITY)
        .agg(
            expr("count(*) AS count_rows"),
            expr(f"hll_sketch_agg(count_point_id, {REGISTER_BITS}) AS count_points"),
            expr(f"hll_sketch_agg({survey_day_hash}, {REGISTER_BITS}) AS survey_days"),
        )
    )


def estimate_coverage(sketches_df: DataFrame) -> DataFrame:
    """Estimate coverage by year and authority (level 0), year (level 1) and overall (level 2)."""
    sketch_columns = ("count_points", "survey_days")
    return (
        sketches_df.rollup("year", AUTHORITY)
        .agg(
            bit_count(grouping_id()).alias("level"),
            F.sum("count_rows").alias("count_rows"),
            *(
                hll_sketch_estimate(hll_union_agg(name)).alias(name)
                for name in sketch_columns
            ),
        )
        .select("level", "year", AUTHORITY, "count_rows", *sketch_columns)
    )
