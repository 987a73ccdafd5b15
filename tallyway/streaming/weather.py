"""Streaming jobs that process incoming weather lines."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructType

from tallyway.runtime.scratch import ScratchFolder
from tallyway.runtime.sizing import small_tasks
from tallyway.schemas import AUTHORITY, fields
from tallyway.sources.catalog import Table, TableSpec
from tallyway.streaming.sink import Sink
from tallyway.weather.matching import (
    COUNTED_HOUR_KEY,
    WEATHER_MATCHES,
    aggregate_counted_hours,
    build_nearest_report_join,
    read_nearby_days,
)
from tallyway.weather.parsing import (
    REPORT_COLUMNS,
    REPORT_FIELDS,
    parse_reports,
    parse_lines,
)

DISTINCT_REPORTS = TableSpec(
    "distinct_reports", StructType(REPORT_FIELDS), "weather_time"
)
LATEST_WEATHER = TableSpec(
    "latest_weather", StructType(REPORT_FIELDS + fields(LongType(), "reports"))
)
STREAM_QUARANTINE = "weather_stream_quarantine"


def maintain_latest_weather(sink: Sink, lines: DataFrame) -> list[StreamingQuery]:
    """Upsert each authority's latest report into `LATEST_WEATHER` and quarantine malformed lines.

    A late-arriving older report increments the report count but does not replace the latest one.
    """
    database = sink.database
    table = database.table(LATEST_WEATHER)
    latest = (
        parse_reports(lines)
        .groupBy("ons")
        .agg(
            expr("max(weather_time) AS weather_time"),
            expr("min(struct(-weather_time, description)).description AS description"),
            expr("count(*) AS reports"),
        )
    )
    rejected = parse_lines(lines).filter("reason IS NOT NULL").select("value", "reason")
    return [
        sink.for_each_batch(
            latest, table.spec.name, lambda df, _: table.merge(df, ["ons"])
        ),
        sink.writer(rejected, STREAM_QUARANTINE).toTable(
            f"{database.name}.{STREAM_QUARANTINE}",
            format="orc",
            path=(database.folder / STREAM_QUARANTINE).uri,
        ),
    ]


def maintain_matches(
    sink: Sink, counts: DataFrame, lines: DataFrame
) -> list[StreamingQuery]:
    """Maintain each counted hour's nearest report in `WEATHER_MATCHES`, in any arrival order.

    A stream-stream join would pair each count with every nearby report and could not retract a
    match. Instead, one query consumes the union of updated hourly row counts and new reports.
    """
    matches_table = sink.database.table(WEATHER_MATCHES)
    reports_table = sink.database.table(DISTINCT_REPORTS)
    updates = aggregate_counted_hours(counts).unionByName(
        parse_reports(lines), allowMissingColumns=True
    )
    name = matches_table.spec.name
    return [
        sink.for_each_batch(
            updates,
            name,
            lambda df, _: _upsert_matches(matches_table, reports_table, df),
        )
    ]


def _upsert_matches(
    matches_table: Table, reports_table: Table, batch_df: DataFrame
) -> None:
    """Store the batch's reports, then recompute matches for its hours and nearby stored hours.

    Only hours for the batch's authorities, on the same or adjacent days, are recomputed.
    """
    with small_tasks(matches_table.spark), ScratchFolder(
        matches_table.spark
    ) as scratch:
        batch_df = scratch.keep(batch_df)
        reports_table.append_unseen(
            batch_df.filter("weather_time IS NOT NULL").select(*REPORT_COLUMNS)
        )

        batch_keys = batch_df.select(
            coalesce(AUTHORITY, "ons"), coalesce("count_time", "weather_time")
        )
        values_sql = "struct(count_rows, weather_time, description)"
        stored = read_nearby_days(scratch, matches_table, batch_keys).selectExpr(
            *COUNTED_HOUR_KEY, f"{values_sql} AS stored"
        )
        hours = scratch.keep(
            batch_df.filter("count_time IS NOT NULL")
            .select(*COUNTED_HOUR_KEY, "count_rows")
            .join(stored, list(COUNTED_HOUR_KEY), "full")
            .withColumn("count_rows", coalesce("count_rows", "stored.count_rows"))
        )
        nearby_reports = read_nearby_days(
            scratch, reports_table, hours.select(*COUNTED_HOUR_KEY)
        )
        changed = (
            build_nearest_report_join()
            .match(hours, nearby_reports)
            .filter(f"NOT stored <=> {values_sql}")
        )
        matches_table.merge(changed.drop("stored"), COUNTED_HOUR_KEY)
