"""Deduplication of repeated and conflicting rows that share an observation key."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tallyway.operators.joins import anti_join, semi_join
from tallyway.runtime.scratch import ScratchFolder
from tallyway.schemas import COUNT_COLUMNS, OBSERVATION_KEY


def deduplicate_observations(counts_df: DataFrame) -> DataFrame:
    """Keep the row with the highest motor total per observation, adding `copies` and `versions`.

    Ties are broken by the remaining columns in ascending order, nulls last. Most observations have
    only one row, so a first pass over the four key columns finds the duplicate keys, and only
    those rows are compared on all columns.
    """
    duplicate_keys_df = ScratchFolder.until_exit(counts_df.sparkSession).keep(
        counts_df.groupBy(*OBSERVATION_KEY).count().filter("count > 1").drop("count")
    )
    unique_df = anti_join(counts_df, duplicate_keys_df, OBSERVATION_KEY)
    return unique_df.selectExpr(
        *COUNT_COLUMNS, "1L AS copies", "1L AS versions"
    ).unionByName(
        _select_best_rows(semi_join(counts_df, duplicate_keys_df, OBSERVATION_KEY))
    )


def _select_best_rows(counts_df: DataFrame) -> DataFrame:
    """Select the top-ranked row per observation and count its rows and distinct versions.

    Both aggregations combine map-side, so a heavily duplicated row or key cannot skew a task.
    """
    value_columns = [name for name in COUNT_COLUMNS if name not in OBSERVATION_KEY]
    sort_exprs = [
        "all_motor_vehicles IS NULL",
        "-CAST(all_motor_vehicles AS BIGINT)",
        *(expr for name in value_columns for expr in (f"{name} IS NULL", name)),
    ]
    return (
        counts_df.groupBy(*COUNT_COLUMNS)
        .agg(count("*").alias("copies"))
        .groupBy(*OBSERVATION_KEY)
        .agg(
            F.expr(f"min(struct({', '.join(sort_exprs)})) AS best"),
            F.sum("copies").alias("copies"),
            count("*").alias("versions"),
        )
        .selectExpr(
            *(
                name if name in OBSERVATION_KEY else f"best.{name} AS {name}"
                for name in COUNT_COLUMNS
            ),
            "copies",
            "versions",
        )
    )
