"""Check that sketches and samples stay within their documented error bounds."""

from bisect import bisect_left, bisect_right

from tests.queries.outcome import parametrize_queries


@parametrize_queries("approx_survey_coverage")
def test_coverage_is_within_five_percent(outcome):
    exact_sql = """(
        SELECT
            CAST(bit_count(grouping(y, local_authoirty_ons_code)) AS INT) AS level,
            y AS year,
            local_authoirty_ons_code,
            count(*) AS count_rows,
            count(DISTINCT count_point_id) AS count_points,
            count(DISTINCT (count_point_id, CAST(count_date AS DATE))) AS survey_days
        FROM (SELECT *, CAST(year(count_date) AS INT) AS y FROM traffic_counts WHERE y IS NOT NULL)
        GROUP BY ROLLUP (y, local_authoirty_ons_code)
        HAVING count(*) > 0
    )"""
    select_groups = "SELECT * EXCLUDE (count_points, survey_days) FROM"
    outcome.assert_same(f"{select_groups} result", f"{select_groups} {exact_sql}")
    join_sql = f"(FROM result ORDER BY ALL) AS r POSITIONAL JOIN (FROM {exact_sql} ORDER BY ALL) AS e"
    for name in ("count_points", "survey_days"):
        outcome.assert_all(
            f"abs(r.{name} - e.{name}) <= greatest(2, 0.05 * e.{name})", join_sql
        )


@parametrize_queries("approx_vehicle_percentiles")
def test_percentiles_are_observed_values_within_half_percent_rank_error(outcome):
    groups = outcome.rows(
        """SELECT local_authoirty_ons_code, vehicle_type, list(vehicle_count ORDER BY vehicle_count)
        FROM {{vehicle_values}} WHERE vehicle_count >= 0 GROUP BY ALL"""
    )
    values_by_group = {
        (authority, vehicle_type): values for authority, vehicle_type, values in groups
    }
    for authority, vehicle_type, n, *estimates in outcome.rows("FROM result"):
        values = values_by_group.pop((authority, vehicle_type))
        assert n == len(values) and estimates == sorted(estimates)
        for estimate, quantile in zip(estimates, (0.5, 0.85, 0.99), strict=True):
            min_rank = bisect_left(values, estimate) + 1
            max_rank = bisect_right(values, estimate)
            tolerance = 0.005 * n + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= quantile * n <= max_rank + tolerance
            )
    assert not values_by_group


@parametrize_queries("sample_surveys_for_audit")
def test_samples_ten_percent_per_authority_rounded_up(outcome):
    outcome.assert_none("FROM result EXCEPT ALL FROM {{survey_days}}")
    outcome.assert_same(
        "SELECT local_authoirty_ons_code, count(*) AS n FROM result GROUP BY ALL",
        "SELECT local_authoirty_ons_code, (count(*) + 9) // 10 AS n"
        " FROM {{survey_days}} GROUP BY ALL",
    )
