"""Exact column-level profiling statistics."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr

from tallyway.functions.clock import count_time


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute each column's null count, distinct count, top value frequency, minimum and maximum.

    The minimum and maximum refer to values for integers, epoch seconds for TIMESTAMP_NTZ and
    lengths for strings. A single frequency aggregation, keyed by column and value, covers all
    columns and avoids a separate distinct count for each.
    """
    stack_exprs, name_literals = [], []
    for position, (name, sql_type) in enumerate(df.dtypes):
        if sql_type == "string":
            stack_exprs.append(f"{position}, CAST(length({name}) AS BIGINT), {name}")
        elif sql_type == "timestamp_ntz":
            df = df.withColumn(f"_seconds_{name}", count_time(name, f"hour({name})"))
            fraction_expr = (
                f"CAST(nullif(date_part('SECOND', {name}) % 1, 0) AS STRING)"
            )
            stack_exprs.append(f"{position}, _seconds_{name}, {fraction_expr}")
        elif sql_type in ("tinyint", "smallint", "int", "bigint"):
            stack_exprs.append(
                f"{position}, CAST({name} AS BIGINT), CAST(NULL AS STRING)"
            )
        else:
            raise ValueError(f"cannot profile {name} of type {sql_type}")
        name_literals.append(f"'{name}'")

    frequencies_df = (
        df.selectExpr(
            f"stack({len(stack_exprs)}, {', '.join(stack_exprs)}) AS (position, measure, detail)"
        )
        .groupBy("position", "measure", "detail")
        .agg(count("*").alias("n"))
    )
    all_columns_df = df.sparkSession.range(
        len(stack_exprs), numPartitions=1
    ).selectExpr("CAST(id AS INT) AS position", "0L AS n")
    return (
        frequencies_df.unionByName(all_columns_df, allowMissingColumns=True)
        .groupBy(expr(f"array({', '.join(name_literals)})[position] AS column_name"))
        .agg(
            expr("sum(if(measure IS NULL, n, 0)) AS null_count"),
            expr("count(measure) AS distinct_count"),
            expr("max(if(measure IS NULL, 0, n)) AS top_count"),
            expr("min(measure) AS low"),
            expr("max(measure) AS high"),
        )
    )
