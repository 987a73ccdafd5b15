from datetime import timedelta

import pytest
from pyspark.sql.functions import length

from tallyway.plans import dimensions, facts
from tallyway.plans.dimensions import KeyStrategy
from tallyway.plans.facts import FactRules
from tallyway.schemas import AUTHORITY
from tests.rows import EIGHT_AM, InMemoryInputs, to_multiset, count, report

MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


class SimulatedFailure(Exception):
    pass


def collect_hourly_rows(spark, counts, weather_lines, *columns, rules=FactRules()):
    inputs = InMemoryInputs(spark, counts, weather_lines)
    road_hours_df = facts.build_labelled_road_hours(
        inputs.counts(), inputs.weather_lines(), rules
    )
    return sorted(to_multiset(road_hours_df, *columns).elements())


def test_count_requires_same_authority_report_less_than_one_day_away(spark):
    counts = [count(code, road_name=code) for code in ("Z1", "Z2", "Z3", "z1")]
    weather_lines = [
        report(EIGHT_AM + DAY - MINUTE),
        report(EIGHT_AM - DAY, authority="Z2"),
    ]
    assert collect_hourly_rows(spark, counts, weather_lines, AUTHORITY) == [("Z1",)]


def test_counts_are_deduplicated_by_road_and_hour(spark):
    counts = [
        count("Z1", direction_of_travel="E", lgvs=0),
        count("Z2", direction_of_travel=None, lgvs=1),
        count("Z2", direction_of_travel="S", lgvs=2),
        count("Z2", lgvs=None),
        count("Z2", lgvs=3),
        count("Z2", lgvs=3),
    ]
    weather_lines = [report(EIGHT_AM - HOUR), report(EIGHT_AM + MINUTE, authority="Z2")]
    deduplicated = collect_hourly_rows(
        spark, counts, weather_lines, AUTHORITY, "direction_of_travel", "lgvs"
    )
    assert deduplicated == [("Z2", "N", 3)]


def test_roads_without_junctions_are_loaded_only_with_partial_roads_enabled(spark):
    inputs = [count(end_junction_road_name=None)], [report()]
    assert collect_hourly_rows(spark, *inputs, "road_name") == []
    assert collect_hourly_rows(
        spark, *inputs, "road_name", rules=FactRules(partial_roads=True)
    ) == [("X1",)]


def test_report_parsed_differently_by_weather_dimension_is_skipped(spark):
    weather_lines = [report(EIGHT_AM, "Fog: thick"), report(EIGHT_AM + HOUR, "Dry")]
    assert collect_hourly_rows(spark, [count()], weather_lines, "description") == [
        ("Dry",)
    ]


@pytest.mark.parametrize("keys", KeyStrategy)
def test_extending_dimension_inserts_each_member_once(spark, star, keys):
    def add_roads(*road_names):
        counts_df = InMemoryInputs(
            spark, [count(road_name=name) for name in road_names]
        ).counts()
        return dimensions.extend(
            star.roads, dimensions.build_road_dimension(counts_df), keys
        )

    assert add_roads("X1", None) == 2
    rows_before = to_multiset(star.roads.read())
    assert [add_roads(None, "", "X1", "x1") for _ in range(2)] == [2, 0]
    assert rows_before < to_multiset(star.roads.read())
    assert len(to_multiset(star.roads.read(), "d_road_id")) == 4


def test_content_key_collision_fails_the_job(spark, star, monkeypatch):
    monkeypatch.setattr(
        dimensions, "content_key", lambda *_: length("road_name").cast("long")
    )
    roads_df = dimensions.build_road_dimension(
        InMemoryInputs(spark, [count(), count(road_name="X2")]).counts()
    )
    with pytest.raises(Exception, match="two rows share the d_road_id 2"):
        dimensions.with_hash_ids(roads_df, "d_road_id").count()

    dimensions.extend(
        star.roads, roads_df.filter("road_name = 'X1'"), KeyStrategy.CONTENT
    )
    with pytest.raises(Exception, match="two rows share the d_road_id 2"):
        dimensions.extend(star.roads, roads_df, KeyStrategy.CONTENT)
    assert star.roads.read().count() == 1
