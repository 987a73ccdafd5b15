"""Stratified sampling of survey days for manual audit."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit, shiftright, xxhash64

from tallyway.operators.ranking import with_cumulative_weights
from tallyway.schemas import AUTHORITY

SURVEY_DAY_KEY = (AUTHORITY, "count_point_id", "count_day")

# Each authority's survey days are split into 2 ** BUCKET_BITS hash-range buckets for sorting.
BUCKET_BITS = 14


def draw_audit_sample(
    counts_df: DataFrame, one_in: int = 10, seed: int = 42
) -> DataFrame:
    """Sample exactly 1/`one_in` of each authority's survey days, rounded up.

    Survey days are ranked by a seeded hash of their key, and the lowest hashes are selected. The
    sample is therefore uniform and independent of row order and partitioning.
    """
    survey_days_df = (
        counts_df.filter("count_date IS NOT NULL")
        .withColumn("count_day", col("count_date").cast("date"))
        .groupBy(*SURVEY_DAY_KEY)
        .agg(count("*").alias("count_rows"))
        .withColumn("number", xxhash64(lit(seed), *SURVEY_DAY_KEY))
    )
    bucket = shiftright("number", 64 - BUCKET_BITS)
    ranked_df = with_cumulative_weights(
        survey_days_df, [AUTHORITY], bucket, ["number", *SURVEY_DAY_KEY[1:]], lit(1)
    )
    return ranked_df.filter(f"weight_before * {one_in} < group_weight").selectExpr(
        *SURVEY_DAY_KEY, "count_rows", "group_weight AS authority_surveys"
    )
