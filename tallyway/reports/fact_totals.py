"""Aggregation of facts to a given grain, the only form in which the star reports use them.

A grain can include fact columns, road columns, `description`, `vehicle_type` and calendar fields.
The measures are `all_facts` (all rows), `fact_rows` (rows with a non-null, non-negative count)
and `vehicle_total` (the sum of those valid counts).
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, year

from tallyway.functions.clock import day_of_week, utc_date, utc_hour
from tallyway.functions.measures import row_sum, null_if_negative
from tallyway.operators.joins import join_null_safe
from tallyway.operators.reshape import unpivot_measures
from tallyway.plans.star import Star, get_vehicle_type_ids
from tallyway.schemas import VEHICLE_COLUMNS

MEASURES = ("all_facts", "fact_rows", "vehicle_total")


class Facts(Protocol):
    def totals(self, *grain: str) -> DataFrame: ...


@dataclass(frozen=True)
class StoredFacts:
    """Stored facts, pre-aggregated by foreign key and joined only to the grain's dimensions."""

    star: Star

    def totals(self, *grain: str) -> DataFrame:
        star = self.star
        # Join weather last: its hot keys have few rows left once the road ids are aggregated out.
        dimensions = {
            "d_road_id": star.roads.read(),
            "d_vehicle_type_id": get_vehicle_type_ids(star.vehicle_types.read()),
            "d_weather_id": star.weather.read(),
        }
        key_by_column = {
            name: key for key, dim_df in dimensions.items() for name in dim_df.columns
        }
        group_keys = list(
            dict.fromkeys(key_by_column.get(name, name) for name in grain)
        )
        totals_df = (
            star.rides.read()
            .groupBy(*_grain_columns(group_keys))
            .agg(*_measure_columns("vehicle_count"))
        )
        for key in [key for key in dimensions if key in group_keys]:
            group_keys.remove(key)
            group_keys += [name for name in grain if key_by_column.get(name) == key]
            joined_df = join_null_safe(totals_df, dimensions[key], [key])
            totals_df = joined_df.groupBy(*group_keys).agg(
                *(F.sum(name).alias(name) for name in MEASURES)
            )
        return totals_df.select(*grain, *MEASURES)


@dataclass(frozen=True)
class WideFacts:
    """Wide facts from `plans.facts.build_labelled_road_hours`, aggregated before unpivoting."""

    road_hours: DataFrame

    def totals(self, *grain: str) -> DataFrame:
        group_keys = [name for name in grain if name != "vehicle_type"]
        grouped = self.road_hours.groupBy(*_grain_columns(group_keys))
        if "vehicle_type" in grain:
            wide_df = grouped.agg(
                *(
                    struct(*_measure_columns(name)).alias(name)
                    for name in VEHICLE_COLUMNS
                )
            )
            return unpivot_measures(wide_df, group_keys, value="totals").select(
                *grain, "totals.*"
            )
        row_measures = (
            lit(len(VEHICLE_COLUMNS)),
            row_sum(f"if({name} >= 0, 1, 0)" for name in VEHICLE_COLUMNS),
            row_sum(f"greatest({name}, 0)" for name in VEHICLE_COLUMNS),
        )
        return grouped.agg(
            *(F.sum(expr).alias(name) for name, expr in zip(MEASURES, row_measures))
        )


def _grain_columns(grain: Sequence[str]) -> list[Column]:
    day = utc_date("d_time_id")
    calendar_columns = {
        "year": year(day),
        "dayofweek": day_of_week(day),
        "hour": utc_hour("d_time_id"),
    }
    return [calendar_columns.get(name, col(name)).alias(name) for name in grain]


def _measure_columns(count: str) -> list[Column]:
    agg_exprs = (
        F.count("*"),
        F.count(null_if_negative(count)),
        F.sum(null_if_negative(count)),
    )
    return [expr.alias(name) for name, expr in zip(MEASURES, agg_exprs)]
