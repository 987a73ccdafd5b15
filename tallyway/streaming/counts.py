"""Streaming jobs for incoming traffic counts.

Counts can arrive months late, so no job uses a watermark or drops late data. State that would grow
with the row count is stored in partitioned tables, and each micro-batch reads only the partitions
it affects. Spark's state store holds only aggregates per authority and hour.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, timestamp_seconds, unix_seconds, window
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType, LongType, StringType, StructType

from tallyway.functions.clock import count_time
from tallyway.plans.incremental import StarUpdate
from tallyway.plans.star import F_RIDES
from tallyway.schemas import AUTHORITY, COUNTS, fields
from tallyway.sources.catalog import TableSpec
from tallyway.streaming.sink import Sink

DISTINCT_COUNTS = TableSpec("distinct_counts", COUNTS, time_column="count_date")

SLIDING_TRAFFIC = TableSpec(
    "sliding_traffic",
    StructType(
        fields(StringType(), AUTHORITY)
        + fields(LongType(), "window_start", "count_rows", "vehicle_total")
        + fields(IntegerType(), "highest")
    ),
    time_column="window_start",
)


def ingest_distinct(sink: Sink, counts_df: DataFrame) -> list[StreamingQuery]:
    """Deduplicate count rows into `DISTINCT_COUNTS`, no matter how late a duplicate arrives."""
    table = sink.database.table(DISTINCT_COUNTS)
    return [
        sink.for_each_batch(
            counts_df,
            table.spec.name,
            lambda batch_df, _: table.append_unseen(batch_df),
        )
    ]


def maintain_facts(
    sink: Sink, counts_df: DataFrame, star_update: StarUpdate
) -> list[StreamingQuery]:
    """Incrementally update the star schema to match a full load of all counts received so far."""
    return [
        sink.for_each_batch(
            counts_df,
            F_RIDES.name,
            lambda batch_df, _: star_update.add_delivery(batch_df),
        )
    ]


def maintain_sliding_totals(
    sink: Sink,
    counts_df: DataFrame,
    window_duration: str = "3 hours",
    slide_duration: str = "1 hour",
) -> list[StreamingQuery]:
    """Upsert motor traffic aggregates per authority and sliding window into `SLIDING_TRAFFIC`."""
    table = sink.database.table(SLIDING_TRAFFIC)
    totals_df = (
        counts_df.filter("all_motor_vehicles >= 0")
        .withColumn("counted_at", timestamp_seconds(count_time()))
        .groupBy(AUTHORITY, window("counted_at", window_duration, slide_duration))
        .agg(
            count("*").alias("count_rows"),
            F.sum("all_motor_vehicles").alias("vehicle_total"),
            F.max("all_motor_vehicles").alias("highest"),
        )
        .withColumn("window_start", unix_seconds("window.start"))
        .drop("window")
    )
    merge_keys = (AUTHORITY, "window_start")
    return [
        sink.for_each_batch(
            totals_df,
            table.spec.name,
            lambda batch_df, _: table.merge(batch_df, merge_keys),
        )
    ]
