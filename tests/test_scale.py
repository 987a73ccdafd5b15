"""Test the physical plan properties that the jobs rely on at scale."""

import re
from datetime import timedelta

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, spark_partition_id, xxhash64

from tallyway.jobs import report as report_on
from tallyway.operators.joins import salted_join
from tallyway.plans import facts
from tallyway.plans.revisions import apply_revisions
from tallyway.queries import discover_queries
from tallyway.sources.archive import Archive
from tallyway.weather.matching import join_nearest_weather
from tallyway.weather.parsing import parse_reports
from tests.rows import EIGHT_AM, InMemoryInputs, count, report

NUM_ROWS = 60_000

# Make Spark plan and partition the small test data as it would terabyte-scale input.
LARGE_SCALE_SETTINGS = {
    "spark.sql.shuffle.partitions": "64",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
}


@pytest.fixture
def plan_of(capsys):
    def explain(df: DataFrame) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def hot_counts(spark):
    """Return skewed counts in which a third of the rows share one authority and hour."""
    base_df = spark.range(NUM_ROWS, numPartitions=16).withColumns(
        {name: lit(value) for name, value in count().items()}
    )
    return base_df.withColumns(
        {
            "count_point_id": xxhash64("id"),
            "count_date": lit(EIGHT_AM.date()).cast("timestamp_ntz"),
            "hour": expr("CAST(if(id % 3 = 0, 8, id) AS INT)"),
        }
    )


def test_weather_join_spreads_skewed_hour_across_partitions(
    spark, configure, hot_counts
):
    configure(LARGE_SCALE_SETTINGS)
    inputs = InMemoryInputs(
        spark, lines=[report(EIGHT_AM + timedelta(minutes=n)) for n in range(500)]
    )
    matched_df = join_nearest_weather(hot_counts, parse_reports(inputs.weather_lines()))
    partition_ids = matched_df.withColumn("task", spark_partition_id()).toArrow()[
        "task"
    ]
    assert len(partition_ids) == NUM_ROWS
    assert max(partition_ids.value_counts().field("counts").to_pylist()) < NUM_ROWS / 10


def assert_no_partition_skew(df: DataFrame, expected_row_count: int) -> None:
    partition_ids = df.select(spark_partition_id().alias("task")).toArrow()["task"]
    assert len(partition_ids) == expected_row_count
    assert max(partition_ids.value_counts().field("counts").to_pylist()) < NUM_ROWS / 10


def test_hot_keys_are_split_with_aqe_disabled(spark, configure, star, hot_counts):
    configure(LARGE_SCALE_SETTINGS | {"spark.sql.adaptive.enabled": "false"})
    skewed_df = hot_counts.selectExpr(
        "*",
        "string(hour) AS description",
        "1 AS vehicle_count",
        "1L AS d_vehicle_type_id",
    )
    weather_df = spark.range(NUM_ROWS).selectExpr(
        "id AS d_weather_id", "string(id) AS description"
    )
    assert_no_partition_skew(
        facts.with_weather_ids(skewed_df, weather_df).filter("d_weather_id = hour"),
        NUM_ROWS,
    )
    assert_no_partition_skew(
        salted_join(skewed_df, weather_df, ["description"], ["id"]), NUM_ROWS
    )

    star.weather.append(weather_df)
    star.roads.append(skewed_df.withColumn("d_road_id", col("id")))
    rides_df = skewed_df.selectExpr(
        "*", "hour AS d_weather_id", "id AS d_road_id", "0 AS d_time_id"
    )
    assert_no_partition_skew(
        star.labelled(rides_df.select(*star.rides.columns)), NUM_ROWS
    )

    duplicates_df = hot_counts.drop("id").withColumn("count_point_id", lit(1))
    withdrawal_df = duplicates_df.filter("hour = 1").withColumn("withdrawn", lit(True))
    assert_no_partition_skew(
        apply_revisions(duplicates_df, withdrawal_df), NUM_ROWS - 1
    )


def test_stored_report_joins_only_required_dimensions(star, plan_of):
    def get_joined_dimensions(report_name):
        plan = plan_of(report_on(star, report_name))
        return set(re.findall(r"\.(d_road|d_weather|d_vehicle_type)\b", plan))

    assert get_joined_dimensions("regional-rollup") == set()
    assert get_joined_dimensions("weekly-profile") == {"d_road", "d_vehicle_type"}


def test_forecast_does_not_use_shuffled_hash_join(spark, data_dir, plan_of):
    plan = plan_of(
        discover_queries()["predict_hourly_flow"](spark, str(data_dir / "sf0.001"))
    )
    assert "ShuffledHashJoin" not in plan


def test_road_hour_duplicates_are_pruned_before_shuffle(spark, data_dir, plan_of):
    archive = Archive(spark, str(data_dir / "sf0.001"))
    plan = plan_of(
        facts.build_labelled_road_hours(archive.counts(), archive.weather_lines())
    )
    assert re.search(
        r"Arguments: \[count_time\S*, road_name.*row_number\(\), 1, Partial", plan
    )


@pytest.mark.parametrize("name", ["weather_effect_on_traffic", "weather_outages"])
def test_counts_are_not_broadcast_even_when_files_are_small(
    spark, data_dir, plan_of, name
):
    assert "Broadcast" not in plan_of(
        discover_queries()[name](spark, str(data_dir / "sf0.001"))
    )


@pytest.mark.parametrize(
    "name",
    [
        "nearest_weather_per_count",
        "weather_within_a_day",
        "weather_outages",
        "weather_spells",
        "reconcile_fact_load",
        "busiest_roads_per_region",
        "flow_percentiles",
        "like_for_like_growth",
        "sample_surveys_for_audit",
        "count_point_history",
    ],
)
def test_plans_stay_distributed_in_the_jvm_and_prune_columns(
    spark, data_dir, plan_of, name
):
    plan = plan_of(discover_queries()[name](spark, str(data_dir / "sf0.001")))
    assert not re.findall(
        "CartesianProduct|NestedLoopJoin|SinglePartition|Python|latitude", plan
    )
