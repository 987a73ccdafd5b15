"""Check that the model queries return every expected row and fit the sample data well."""

import numpy as np
import pytest

from tallyway.schemas import TOTAL_COLUMNS, VEHICLE_COLUMNS
from tests.queries.outcome import parametrize_queries

SURVEY_KEY = "count_point_id, direction_of_travel, count_day"
PROFILES_SQL = """(
    SELECT count_point_id, direction_of_travel, list(flow ORDER BY hour) AS medians
    FROM (
        SELECT count_point_id, direction_of_travel, hour, median(flow) AS flow
        FROM {{hourly_flows}} WHERE hour BETWEEN 7 AND 18 GROUP BY ALL
    )
    GROUP BY ALL HAVING count(*) = 12 AND sum(flow) > 0
)"""


@parametrize_queries("expand_counts_to_full_day")
def test_every_counted_day_is_expanded(outcome):
    outcome.assert_same(
        "SELECT * EXCLUDE (full_day_flow) FROM result",
        f"SELECT {SURVEY_KEY}, CAST(count(*) AS INT) AS hours_counted,"
        " CAST(sum(flow) AS BIGINT) AS counted_flow FROM {{hourly_flows}} GROUP BY ALL",
    )
    outcome.assert_all("full_day_flow >= counted_flow")
    outcome.assert_all(
        "full_day_flow = counted_flow OR (hours_counted < 24 AND counted_flow > 0)"
    )


@parametrize_queries("expand_counts_to_full_day", on=("odd", "sample"))
def test_full_day_flows_are_consistent_with_implied_hourly_shares(outcome):
    shares_sql = f"""(
        SELECT *, sum(flow) OVER at_hour / sum(full_day_flow) OVER at_hour AS share
        FROM result JOIN {{{{hourly_flows}}}} USING ({SURVEY_KEY})
        WINDOW at_hour AS (PARTITION BY hour)
    )"""
    shares = outcome.rows(f"SELECT max(share) FROM {shares_sql} GROUP BY hour")
    assert np.sum(shares) == pytest.approx(1)
    outcome.assert_none(
        f"SELECT {SURVEY_KEY} FROM {shares_sql} GROUP BY {SURVEY_KEY}"
        " HAVING abs(sum(share * full_day_flow) - sum(flow)) > 1e-6 * sum(flow)"
    )


@parametrize_queries("predict_hourly_flow")
def test_predicts_every_flow_in_holdout_period(outcome):
    outcome.assert_same(
        "SELECT * EXCLUDE (predicted_flow) FROM result",
        "SELECT * EXCLUDE (clock_hour) FROM {{hourly_flows}} WHERE year(count_day) >= 2023",
    )
    outcome.assert_all("isfinite(predicted_flow) AND predicted_flow >= 0")


@parametrize_queries("predict_hourly_flow", on=("sample",))
def test_prediction_mae_is_at_most_half_of_hourly_mean_baseline(outcome):
    [(mae, baseline_mae)] = outcome.rows(
        """SELECT avg(abs(flow - predicted_flow)), avg(abs(flow - mean))
        FROM result JOIN (
            SELECT hour, avg(flow) AS mean
            FROM {{hourly_flows}} WHERE year(count_day) < 2023 GROUP BY hour
        ) USING (hour)"""
    )
    assert mae <= baseline_mae / 2


@parametrize_queries("cluster_daily_profiles")
def test_every_profile_has_a_cluster(outcome):
    select_sites = "SELECT count_point_id, direction_of_travel FROM"
    outcome.assert_same(f"{select_sites} result", f"{select_sites} {PROFILES_SQL}")
    outcome.assert_all("cluster BETWEEN 0 AND 4")


@parametrize_queries("cluster_daily_profiles", on=("sample",))
def test_clusters_are_compact_and_converged(outcome):
    rows = outcome.rows(
        f"SELECT medians, cluster, distance FROM result NATURAL JOIN {PROFILES_SQL}"
    )
    medians, labels, actual_distances = map(np.array, zip(*rows))
    profiles = medians / medians.sum(axis=1, keepdims=True)
    assert set(labels) == set(range(5))

    centroids = np.array([profiles[labels == label].mean(axis=0) for label in range(5)])
    distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assert actual_distances == pytest.approx(distances[np.arange(len(rows)), labels])
    assert (distances.argmin(axis=1) == labels).mean() >= 0.95
    assert (actual_distances**2).sum() <= 0.4 * (
        (profiles - profiles.mean(axis=0)) ** 2
    ).sum()


@parametrize_queries("classify_road_category")
def test_every_count_point_is_assigned_a_category_from_another_point(outcome):
    outcome.assert_same(
        "SELECT count_point_id, road_category FROM result",
        """SELECT count_point_id, road_category FROM traffic_counts GROUP BY 1, 2
        QUALIFY row_number() OVER (
            PARTITION BY count_point_id ORDER BY count(road_category) DESC, road_category
        ) = 1""",
    )
    outcome.assert_none("""FROM result AS point ANTI JOIN result AS other
        ON point.predicted_category = other.road_category
            AND point.count_point_id != other.count_point_id""")


@parametrize_queries("classify_road_category", on=("sample",))
def test_classification_errors_are_at_most_half_of_majority_class_baseline(outcome):
    errors = outcome.value(
        "SELECT count_if(predicted_category != road_category) FROM result"
    )
    class_sizes_sql = (
        "SELECT count(road_category) AS n FROM result GROUP BY road_category"
    )
    assert (
        errors <= outcome.value(f"SELECT sum(n) - max(n) FROM ({class_sizes_sql})") / 2
    )


@parametrize_queries("impute_vehicle_counts")
def test_imputation_fills_missing_counts_and_preserves_valid_ones(outcome):
    outcome.assert_all(
        " AND ".join(f"{name} >= 0" for name in (*VEHICLE_COLUMNS, *TOTAL_COLUMNS))
    )
    non_imputed_exprs = (
        f"if('{n}' IN string_split(imputed, ','), NULL, {n}) AS {n}"
        for n in VEHICLE_COLUMNS
    )
    valid_exprs = (f"if({n} >= 0, {n}, NULL) AS {n}" for n in VEHICLE_COLUMNS)
    key_columns = "count_point_id, direction_of_travel, count_date, hour"
    outcome.assert_same(
        f"SELECT {key_columns}, {', '.join(non_imputed_exprs)} FROM result",
        f"SELECT {key_columns}, {', '.join(valid_exprs)} FROM traffic_counts",
    )


@parametrize_queries("estimate_annual_daily_flow")
def test_estimates_annual_flow_for_every_count_point_year_and_vehicle_type(outcome):
    outcome.assert_same(
        "SELECT count_point_id, year, vehicle_type FROM result",
        """SELECT count_point_id, CAST(year AS INT) AS year, vehicle_type
        FROM (SELECT DISTINCT count_point_id FROM traffic_counts),
            (
                SELECT unnest(range(min(year(count_day)), max(year(count_day)) + 1)) AS year
                FROM {{hourly_flows}}
            ),
            {{vehicle_types}}""",
    )
    outcome.assert_all("isfinite(annual_daily_flow) AND annual_daily_flow >= 0")
    outcome.assert_all("days_counted > 0 OR method != 'counted'")


@parametrize_queries("check_annual_flow_estimates", on=("sample",))
def test_annual_car_flows_match_permanent_counters_within_tolerance(outcome):
    car_errors = outcome.rows(
        "SELECT absolute_error FROM result WHERE vehicle_type = 'cars_and_taxis'"
    )
    assert car_errors and max(car_errors) < (0.2,)
