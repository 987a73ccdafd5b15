"""Test the reports on inputs small enough to verify by hand."""

from collections import Counter
from datetime import datetime, timedelta

import pytest
from tallyway.plans.revisions import compute_revision_impact
from tallyway.reports.wear import pavement_wear
from tallyway.schemas import AUTHORITIES, AUTHORITY, REVISIONS, VEHICLE_COLUMNS
from tallyway.weather.borrowing import match_regional_fallback
from tallyway.weather.conditions import conform_descriptions
from tallyway.weather.parsing import parse_reports
from tests.rows import (
    DAY,
    EIGHT_AM,
    InMemoryInputs,
    to_multiset,
    count,
    to_epoch_seconds,
    make_df,
    report,
    make_revision,
)

# A Sunday in the year after DAY.
SUNDAY = datetime(2022, 6, 19)
HOUR = timedelta(hours=1)


def make_sparse_count(authority="Z1", **overrides):
    """Build a count row whose vehicle columns are null unless overridden."""
    return count(authority, **dict.fromkeys(VEHICLE_COLUMNS) | overrides)


@pytest.fixture
def geography(spark):
    regions = [("Z1", "North"), ("Z1", "West")]
    return make_df(
        spark, regions, "local_authority_ons_code string, region_name string"
    )


def test_pavement_wear_sums_both_directions_without_junctions_or_weather(spark):
    null_junctions = {"start_junction_road_name": None, "end_junction_road_name": None}
    rows = [
        make_sparse_count(buses_and_coaches=4, hgvs_2_rigid_axle=5, **null_junctions),
        make_sparse_count(
            buses_and_coaches=1, direction_of_travel="n", **null_junctions
        ),
        make_sparse_count(
            buses_and_coaches=2, hgvs_2_rigid_axle=-1, hour=9, **null_junctions
        ),
        make_sparse_count(
            buses_and_coaches=7, direction_of_travel="S", **null_junctions
        ),
        make_sparse_count(cars_and_taxis=9, road_name="X2"),
    ]
    [wear_row] = pavement_wear(InMemoryInputs(spark, rows * 2).counts()).collect()
    assert wear_row[:-1] == ("X1", "TM", "Major", None, None, 2021, 2, 3, 3 + 5 + 7)
    assert wear_row.standard_axles_per_hour == pytest.approx((3 + 7) * 2.6 + 5 * 0.4)


def test_revision_impact_classifies_revisions_by_change_type(spark):
    year_end = {"count_date": datetime(2023, 12, 31)}
    counts = [
        count(hour=hour, all_motor_vehicles=10, **year_end) for hour in (1, 1, 2, 9)
    ]
    revisions = [
        make_revision(1, 1, hour=1, all_motor_vehicles=999, **year_end),
        make_revision(2, 5, hour=1, all_motor_vehicles=7, **year_end),
        make_revision(3, withdrawn=True, hour=2, **year_end),
        make_revision(4, hour=3, all_motor_vehicles=-1, **year_end),
        make_revision(5, withdrawn=True, hour=4, **year_end),
    ]
    impact_df = compute_revision_impact(
        InMemoryInputs(spark, counts).counts(), make_df(spark, revisions, REVISIONS)
    )
    assert to_multiset(impact_df) == {("Z1", 2023, 1, 1, 1, 1, 30, 7, 2.0): 1}


def test_weather_fallback_applies_only_to_unmatched_hours_within_same_region(spark):
    counts = [count("Z1"), count("Z2"), count("Z2"), count("Z2", hour=13), count("Z3")]
    inputs = InMemoryInputs(
        spark, counts, [report(EIGHT_AM + 2 * HOUR), report(DAY, "Fog")]
    )
    authorities = [
        (code, "", "", region)
        for code, region in dict(Z1="R1", Z2="R1", Z3="R2").items()
    ]
    fallback_df = match_regional_fallback(
        inputs.counts(),
        parse_reports(inputs.weather_lines()),
        make_df(spark, authorities, AUTHORITIES),
    )
    assert set(
        to_multiset(
            fallback_df, AUTHORITY, "count_time", "count_rows", "lending_authority"
        )
    ) == {
        ("Z2", to_epoch_seconds(EIGHT_AM), 2, "Z1"),
        ("Z2", to_epoch_seconds(EIGHT_AM + 5 * HOUR), 1, None),
        ("Z3", to_epoch_seconds(EIGHT_AM), 1, None),
    }


def test_descriptions_map_to_longest_then_most_frequent_matching_condition(spark):
    common_frequencies = {"Rain": 5, "RAIN": 1, "Fog": 3, "Heavy rain": 3, "?": 4}
    rare_to_condition = {
        "Very heavy-rain, fog": "heavy rain",
        "fog & rain": "rain",
        "éfog": "fog",
        "Rainy, heavy": None,
    }
    lines = [
        report(description=text)
        for text in [*Counter(common_frequencies).elements(), *rare_to_condition]
    ]
    conformed_df = conform_descriptions(
        InMemoryInputs(spark, lines=lines).weather_lines(), percent=15
    )
    expected = {
        (text, n, None if text == "?" else text.lower())
        for text, n in common_frequencies.items()
    }
    assert set(to_multiset(conformed_df)) == expected | {
        (text, 1, condition) for text, condition in rare_to_condition.items()
    }
