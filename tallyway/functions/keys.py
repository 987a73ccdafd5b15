"""Surrogate keys."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    expr,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)


def content_key(*columns: str) -> Column:
    """Return a deterministic 60-bit hash key of the text of `columns`, reproducible in any system.

    Nulls are encoded as `n` and values as `v<length>:<value>`, which prevents collisions caused by
    nulls or embedded separators. The key is the first 15 hex digits of the MD5 of the
    pipe-delimited encodings.
    """
    encoded = ", ".join(
        f"coalesce(concat('v', length({name}), ':', {name}), 'n')" for name in columns
    )
    return expr(
        f"CAST(conv(left(md5(concat_ws('|', {encoded})), 15), 16, 10) AS BIGINT)"
    )


def generate_surrogate_key(max_id: Column) -> Column:
    """Generate a unique id greater than `max_id` (null if no ids exist yet) without sorting.

    The ids depend on partitioning, so they must be materialised before use. The partition id goes
    in the low 24 bits. `monotonically_increasing_id` puts it in the high bits, so a stream that
    appends a few rows from many partitions would exhaust the id space within weeks.
    """
    row_index = monotonically_increasing_id() % 2**33
    return coalesce(max_id, lit(0)) + 1 + row_index * 2**24 + spark_partition_id()
