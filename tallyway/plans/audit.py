"""Audit and reconciliation checks on the rows a load stored and dropped."""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import StringType, StructType

from tallyway.functions.clock import count_time
from tallyway.operators.joins import look_up
from tallyway.plans.facts import deduplicate_road_hours, get_loadable_reports
from tallyway.plans.star import (
    D_REGION_AUTHORITY,
    DIMENSIONS,
    F_RIDES,
    ROAD_HOUR_KEY,
    Star,
)
from tallyway.runtime.scratch import ScratchFolder
from tallyway.runtime.sizing import small_tasks
from tallyway.schemas import AUTHORITY, ROAD_COLUMNS, fields
from tallyway.sources.catalog import TableSpec
from tallyway.sources.constants import create_inline_table
from tallyway.weather.matching import COUNTED_HOUR_KEY, build_nearest_report_join

_union_all = partial(
    reduce, lambda left, right: left.unionByName(right, allowMissingColumns=True)
)


def _get_key_column(dimension: TableSpec) -> str:
    is_geography = dimension is D_REGION_AUTHORITY
    return "local_authority_ons_code" if is_geography else f"{dimension.name}_id"


def _compute_metrics_eagerly(metrics: DataFrame) -> DataFrame:
    """Materialize the metrics in small tasks; the caller's tasks would hold millions of keys each."""
    with small_tasks(metrics.sparkSession):
        return ScratchFolder.until_exit(metrics.sparkSession).keep(metrics)


def table_summary(star: Star) -> DataFrame:
    """Return row and distinct key counts per table, plus the vehicle total for the fact table."""

    def build_summary(spec: TableSpec, key: str, total_expr: str) -> DataFrame:
        return (
            star.database.table(spec)
            .read()
            .selectExpr(
                f"'{spec.name}' AS table_name",
                "count(*) AS row_count",
                f"count(DISTINCT {key}) AS key_count",
                f"CAST({total_expr} AS BIGINT) AS vehicle_total",
            )
        )

    fact_summary = build_summary(
        F_RIDES, ", ".join(ROAD_HOUR_KEY), "coalesce(sum(vehicle_count), 0)"
    )
    dimension_summaries = [
        build_summary(spec, _get_key_column(spec), "NULL") for spec in DIMENSIONS
    ]
    return _compute_metrics_eagerly(_union_all([*dimension_summaries, fact_summary]))


def key_usage(star: Star) -> DataFrame:
    """Count orphan facts, duplicate keys, unused keys and joined rows for each dimension.

    All four metrics are derived from per-key counts on both sides, without joining the fact table.
    """
    rides = star.rides.read()
    dimension_names = [(spec.name,) for spec in DIMENSIONS]
    key_dfs = [
        create_inline_table(
            star.spark, dimension_names, StructType(fields(StringType(), "dimension"))
        )
    ]
    for spec in DIMENSIONS:
        key = _get_key_column(spec)
        label = f"'{spec.name}' AS dimension"
        fact_key, key_alias = (
            (AUTHORITY, "code") if spec is D_REGION_AUTHORITY else (key, "id")
        )
        dimension_df = star.database.table(spec).read()
        key_dfs.append(
            rides.selectExpr(label, f"{fact_key} AS {key_alias}", "true AS in_facts")
        )
        key_dfs.append(
            dimension_df.selectExpr(label, f"{key} AS {key_alias}", "false AS in_facts")
        )
    return (
        _union_all(key_dfs)
        .groupBy("dimension", "id", "code")
        .agg(
            expr("count_if(in_facts) AS facts"),
            expr("count_if(NOT in_facts) AS holders"),
        )
        .groupBy("dimension")
        .agg(
            expr("sum(if(holders = 0, facts, 0)) AS orphan_facts"),
            expr("count_if(holders > 1) AS repeated_keys"),
            expr("count_if(holders > 0 AND facts = 0) AS unused_keys"),
            expr("sum(facts * holders) AS joined_rows"),
        )
    )


def count_load_outcomes(counts: DataFrame, weather_lines: DataFrame) -> DataFrame:
    """Return, per authority, the number of count rows loaded and the number dropped for each reason.

    `outranked` is the remainder after subtracting all other outcomes, so deduplication only has to
    find the top row per road hour instead of ranking every duplicate.
    """
    has_road = " AND ".join(f"{name} IS NOT NULL" for name in ROAD_COLUMNS)
    timestamped = counts.select(
        AUTHORITY, count_time().alias("count_time"), *ROAD_COLUMNS
    )
    hours = timestamped.groupBy(*COUNTED_HOUR_KEY).agg(
        expr("count(*) AS count_rows"), expr(f"count_if({has_road}) AS on_roads")
    )
    hours = ScratchFolder.until_exit(counts.sparkSession).keep(
        build_nearest_report_join(standing=True).match(
            hours, get_loadable_reports(weather_lines)
        )
    )

    matched = look_up(
        timestamped.filter(has_road),
        hours.filter("weather_time IS NOT NULL"),
        COUNTED_HOUR_KEY,
    )
    loaded = deduplicate_road_hours(matched, ROAD_COLUMNS, [AUTHORITY])
    drop_counts = hours.selectExpr(
        AUTHORITY,
        "count_rows",
        "if(count_time IS NULL, count_rows, 0) AS no_time",
        "if(count_time IS NOT NULL, count_rows - on_roads, 0) AS no_road",
        "if(count_time IS NOT NULL AND weather_time IS NULL, on_roads, 0) AS no_weather",
    )
    metric_columns = ("count_rows", "no_time", "no_road", "no_weather", "loaded")
    return (
        _union_all([drop_counts, loaded.selectExpr(AUTHORITY, "1 AS loaded")])
        .groupBy(AUTHORITY)
        .agg(*(expr(f"coalesce(sum({name}), 0) AS {name}") for name in metric_columns))
        .selectExpr(
            AUTHORITY,
            *metric_columns[:-1],
            f"{' - '.join(metric_columns)} AS outranked",
            "loaded",
        )
    )
