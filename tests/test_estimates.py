"""Test the models against known ground truth and held-out values, and check for target leakage."""

from datetime import date, datetime

import pytest
from pyspark.sql.functions import avg, col, expr, lit, pmod, when, xxhash64

from tallyway.estimates.annual_flow import estimate_annual_daily_flows
from tallyway.estimates.forecast import predict_flows
from tallyway.estimates.full_day import expand_to_full_days
from tallyway.estimates.imputation import impute_counts
from tallyway.estimates.permanent import (
    compute_estimation_errors,
    compute_measured_annual_flows,
)
from tallyway.estimates.road_category import predict_categories
from tallyway.quality.duplicates import deduplicate_observations
from tallyway.schemas import (
    OBSERVATION_KEY,
    PERMANENT_COUNTS,
    TOTAL_COLUMNS,
    VEHICLE_COLUMNS,
)
from tallyway.sources.archive import Archive
from tests.rows import InMemoryInputs, to_multiset, count, make_df


@pytest.fixture
def sample(spark, data_dir):
    return Archive(spark, str(data_dir / "sf0.01"))


def test_full_day_flows_are_recovered_from_overlapping_partial_days(spark):
    hours_by_level = {1: range(0, 9), 2: range(8, 17), 3: range(16, 24), 0: range(3, 5)}
    rows = [
        count(count_point_id=level, hour=hour, all_motor_vehicles=level * (hour + 1))
        for level, hours in hours_by_level.items()
        for hour in hours
    ]
    full_days_df = expand_to_full_days(InMemoryInputs(spark, rows).counts()).select(
        "count_point_id", "full_day_flow"
    )
    assert dict(full_days_df.collect()) == pytest.approx(
        {level: 300 * level for level in hours_by_level}
    )


def test_forecast_is_independent_of_future_counts_and_row_order(sample):
    def collect_predictions(counts_df):
        return to_multiset(predict_flows(counts_df, date(2023, 1, 1)).drop("flow"))

    tripled_columns = {
        name: expr(f"if(year(count_date) >= 2023, 3 * {name}, {name})")
        for name in (*VEHICLE_COLUMNS, *TOTAL_COLUMNS)
    }
    altered_df = sample.counts().withColumns(tripled_columns).repartition(5)
    assert collect_predictions(altered_df) == collect_predictions(sample.counts())


def test_category_prediction_does_not_leak_own_label(sample):
    points = predict_categories(sample.counts()).collect()
    point = min(row for row in points if row.road_category == row.predicted_category)
    is_point = col("count_point_id") == point.count_point_id
    relabelled_df = sample.counts().withColumn(
        "road_category", when(is_point, "ZZ").otherwise(col("road_category"))
    )
    [prediction] = predict_categories(relabelled_df).filter(is_point).collect()
    assert (prediction.road_category, prediction.predicted_category) == (
        "ZZ",
        point.road_category,
    )


@pytest.mark.parametrize("points_per_fold", [10_000, 20])
def test_rare_category_is_learned_regardless_of_sample_size(spark, points_per_fold):
    points_df = spark.range(20_000).withColumns(
        {name: lit(v) for name, v in count().items()}
    )
    traffic_columns = {
        "count_point_id": col("id"),
        "road_category": expr("if(id < 50, 'TM', 'MU')"),
        "cars_and_taxis": expr("int(if(id < 50, 5000, 20) + id % 7)"),
    }
    predictions_df = predict_categories(
        points_df.withColumns(traffic_columns), points_per_fold=points_per_fold
    )
    assert to_multiset(predictions_df.drop("count_point_id")) == {
        ("TM", "TM"): 50,
        ("MU", "MU"): 19_950,
    }


def test_single_labelled_point_gets_no_prediction(spark):
    counts_df = InMemoryInputs(
        spark, [count(), count(count_point_id=2, road_category=None)]
    ).counts()
    assert to_multiset(predict_categories(counts_df)) == {
        (1, "TM", None): 1,
        (2, None, "TM"): 1,
    }


def test_imputation_matches_totals_for_single_and_multiple_missing_values(spark):
    rows = [
        count(),
        count(hour=9, lgvs=None, hgvs_2_rigid_axle=-1),
        count(hour=10, cars_and_taxis=None, lgvs=None, all_motor_vehicles=158),
    ]
    _, single_gap, multi_gap = (
        impute_counts(InMemoryInputs(spark, rows).counts()).orderBy("hour").collect()
    )
    assert (single_gap.lgvs, single_gap.hgvs_2_rigid_axle) == (5, 6)
    assert single_gap.imputed == "lgvs,hgvs_2_rigid_axle"
    assert multi_gap.cars_and_taxis + multi_gap.lgvs == 101


def test_imputation_beats_site_mean_baseline_on_held_out_counts(sample):
    ground_truth_df = deduplicate_observations(sample.counts()).filter(
        "cars_and_taxis >= 0"
    )
    is_held_out = pmod(xxhash64(*OBSERVATION_KEY), lit(10)) == 0
    masked_df = ground_truth_df.withColumns(
        {
            name: when(~is_held_out, col(name))
            for name in ("cars_and_taxis", "all_motor_vehicles")
        }
    )
    site_means_df = masked_df.groupBy("count_point_id").agg(
        avg("cars_and_taxis").alias("mean")
    )
    error, baseline_error = (
        impute_counts(masked_df)
        .select(*OBSERVATION_KEY, col("cars_and_taxis").alias("guess"))
        .join(ground_truth_df.filter(is_held_out), list(OBSERVATION_KEY))
        .join(site_means_df, "count_point_id")
        .selectExpr(
            "avg(abs(guess - cars_and_taxis))", "avg(abs(mean - cars_and_taxis))"
        )
        .first()
    )
    assert error < 0.6 * baseline_error


def test_annual_flows_expand_partial_days_and_extrapolate_to_uncounted_years(spark):
    def make_day_counts(point_id, year, base_flow, hours):
        base_row = count(
            count_point_id=point_id,
            count_date=datetime(year, 5, {2021: 4, 2022: 3}[year]),
        )
        flows = {hour: 3 * base_flow if 7 <= hour < 19 else base_flow for hour in hours}
        return [
            base_row | {"hour": hour, "cars_and_taxis": flow}
            for hour, flow in flows.items()
        ]

    rows = make_day_counts(1, 2021, 1000, range(24)) + make_day_counts(
        1, 2022, 1100, range(24)
    )
    rows += make_day_counts(2, 2021, 500, range(7, 19))
    inputs = InMemoryInputs(spark, rows)
    cars_df = estimate_annual_daily_flows(inputs.counts(), inputs.authorities()).filter(
        "vehicle_type = 'cars_and_taxis'"
    )
    actual = {
        (r.count_point_id, r.year, r.method): r.annual_daily_flow
        for r in cars_df.collect()
    }
    expected = {
        (1, 2021, "counted"): 48_000,
        (1, 2022, "counted"): 52_800,
        (2, 2021, "counted"): 24_000,
        (2, 2022, "grown"): 26_400,
    }
    assert actual == pytest.approx(expected, rel=0.01)


def test_annual_flows_cover_all_years_without_double_counting_direction_pairs(spark):
    directions_by_day = {datetime(2019, 5, 7): "NS", datetime(2021, 5, 4): "EW"}
    rows = [
        count(
            count_date=day, direction_of_travel=direction, hour=hour, cars_and_taxis=100
        )
        for day, directions in directions_by_day.items()
        for direction in directions
        for hour in range(24)
    ]
    inputs = InMemoryInputs(spark, rows)
    flows_df = estimate_annual_daily_flows(
        inputs.counts(), inputs.authorities(), last_year=2022
    )
    cars_df = flows_df.filter("vehicle_type = 'cars_and_taxis'").select(
        "year", "annual_daily_flow"
    )
    assert dict(cars_df.collect()) == pytest.approx(
        dict.fromkeys(range(2019, 2023), 4800)
    )


def test_measured_annual_flows_weight_months_equally_and_benchmark_estimates(spark):
    def make_monday_count(month, day, cars, hours=24):
        zero_counts = dict.fromkeys(VEHICLE_COLUMNS, 0)
        return count(
            count_date=datetime(2021, month, day), hours_recorded=hours, **zero_counts
        ) | {"cars_and_taxis": cars}

    rows = [
        make_monday_count(3, 1, 90),
        make_monday_count(3, 8, 110),
        make_monday_count(3, 8, 120),
        make_monday_count(3, 15, 1000),
    ]
    rows += [
        make_monday_count(3, 22, 0),
        make_monday_count(3, 29, 40, hours=9),
        make_monday_count(7, 5, 200),
    ]
    measured_df = compute_measured_annual_flows(make_df(spark, rows, PERMANENT_COUNTS))
    cars_df = measured_df.filter("vehicle_type = 'cars_and_taxis'")
    assert to_multiset(cars_df) == {(1, 2021, "cars_and_taxis", 150.0, 3, 2 / 84): 1}

    estimated_df = cars_df.withColumns(
        {"annual_daily_flow": lit(120.0), "method": lit("grown")}
    )
    errors_df = compute_estimation_errors(
        estimated_df, measured_df, least_coverage=0.02
    )
    assert to_multiset(errors_df) == {("cars_and_taxis", "grown", 1, -0.2, 0.2): 1}


def test_annual_flows_for_held_out_years_are_close_to_counted_flows(sample):
    def estimate_car_flows(counts_df, method):
        flows_df = estimate_annual_daily_flows(counts_df, sample.authorities())
        cars_df = flows_df.filter(
            f"vehicle_type = 'cars_and_taxis' AND method = '{method}'"
        )
        return cars_df.selectExpr(
            "count_point_id", "year", f"annual_daily_flow AS {method}"
        )

    train_df = sample.counts().filter(
        "pmod(xxhash64(count_point_id, year(count_date)), 6) != 0"
    )
    num_compared, median_error = (
        estimate_car_flows(sample.counts(), "counted")
        .join(estimate_car_flows(train_df, "grown"), ["count_point_id", "year"])
        .selectExpr("count(*)", "median(abs(try_divide(grown, counted) - 1))")
        .first()
    )
    assert num_compared > 50 and median_error < 0.15
