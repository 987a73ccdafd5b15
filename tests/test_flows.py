"""Test the flow analyses on time series short enough to verify by hand."""

from datetime import datetime, timedelta

import pytest

from tallyway.flows import faults, peaks, trends
from tests.rows import DAY, InMemoryInputs, to_multiset, count

TODAY = DAY.date()
NEXT_DAY = DAY + timedelta(days=1)


def make_hourly_counts(first_hour, *flows, **overrides):
    """Build count rows for consecutive hours with the given motor vehicle totals."""
    hourly_flows = enumerate(flows, first_hour)
    return [
        count(hour=hour, all_motor_vehicles=flow, **overrides)
        for hour, flow in hourly_flows
    ]


@pytest.fixture
def result(spark):
    return lambda analysis, rows: sorted(
        to_multiset(analysis(InMemoryInputs(spark, rows).counts())).elements()
    )


def test_daily_summary_uses_largest_duplicate_and_earliest_peak(result):
    rows = (
        make_hourly_counts(6, 1, *[10] * 5, 40, 40, *[10] * 5)
        + make_hourly_counts(12, 3)
        + make_hourly_counts(24, 999)
    )
    rows += make_hourly_counts(7, 5, -1, count_date=NEXT_DAY)
    assert result(peaks.daily_summary, rows) == [
        (1, "N", TODAY, 13, 181, 180, 12, 40),
        (1, "N", NEXT_DAY.date(), 1, 5, None, 7, 5),
    ]


def test_busiest_period_can_span_midnight_but_not_gaps(result):
    rows = make_hourly_counts(18, 90, 90, None, 1, 2, 30) + make_hourly_counts(
        0, 40, 2, count_date=NEXT_DAY
    )
    assert result(peaks.busiest_period, rows) == [(1, "N", 3, 72, TODAY, 22)]


def test_road_is_tidal_when_dominant_direction_changes(result):
    southbound = {"direction_of_travel": "S"}
    rows = (
        make_hourly_counts(7, 9, 9, 9)
        + make_hourly_counts(16, 1, 2, 3)
        + make_hourly_counts(7, 2, 2, 2, **southbound)
    )
    rows += make_hourly_counts(16, 5, 5, 5, **southbound)
    assert result(peaks.tidal_days, rows) == [(1, TODAY, "N", "S", 27, 6, 6, 15, True)]


def test_gaps_are_linearly_interpolated_without_extrapolation(result):
    interpolated = result(
        faults.interpolate_hours, make_hourly_counts(6, None, 10, -1, None, 40, None)
    )
    expected = [(7, 10, False), (8, 20, True), (9, 30, True), (10, 40, False)]
    assert [row[3:] for row in interpolated] == expected


def test_outliers_are_more_than_ten_deviations_from_median(result):
    rows = make_hourly_counts(0, *[98, 100, 102] * 4, 80, 120, 121)
    assert result(faults.outliers, rows) == [(1, "N", TODAY, 14, 121, 100.0, 2.0)]


def test_counter_is_stuck_after_four_consecutive_equal_hours(result):
    rows = make_hourly_counts(18, 5, 5, 5, None, 5, 5) + make_hourly_counts(
        0, 5, 5, 6, count_date=NEXT_DAY
    )
    assert result(faults.stuck_runs, rows) == [(1, "N", TODAY, 22, 4, 5)]


def test_growth_compares_only_hours_counted_in_both_years(result):
    rows = make_hourly_counts(7, 500, 100) + make_hourly_counts(
        8, 300, count_date=NEXT_DAY
    )
    rows += make_hourly_counts(8, 250, 900, count_date=datetime(2022, 6, 14))
    assert result(trends.yearly_growth, rows) == [("Z1", 2022, 1, 250.0, 200.0, 1.25)]


def test_seasonal_factors_ignore_hours_counted_only_once(result):
    rows = make_hourly_counts(8, 150, 999) + make_hourly_counts(
        8, 50, count_date=datetime(2021, 12, 5)
    )
    assert result(trends.seasonal_factors, rows) == [
        (6, 2, 1, 1, 1.5),
        (12, 0, 1, 1, 0.5),
    ]
