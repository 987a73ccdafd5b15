"""Small DataFrames built from literal rows."""

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit
from pyspark.sql.types import ArrayType, StructType


def create_inline_table(
    spark: SparkSession, rows: Sequence[Sequence], schema: StructType
) -> DataFrame:
    """Create a DataFrame from literal rows.

    Unlike `createDataFrame`, this starts no Python worker and gives the planner a size estimate.
    """
    records_json = json.dumps(
        [dict(zip(schema.names, row, strict=True)) for row in rows]
    )
    parsed = from_json(lit(records_json), ArrayType(schema), {"mode": "FAILFAST"})
    return spark.range(1, numPartitions=1).select(inline(parsed))
