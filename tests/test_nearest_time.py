import random
from collections import Counter

import pytest

from tallyway.operators.nearest_time import NearestTimeMatcher
from tests.rows import to_multiset, make_df

ROWS_SCHEMA = "place string, t long"
EVENTS_SCHEMA = "source string, at long, label string"


def make_nearest_join(tolerance: int, past_only: bool = False) -> NearestTimeMatcher:
    return NearestTimeMatcher("place", "t", "source", "at", tolerance, past_only)


def brute_force_nearest(rows, events, tolerance, past_only) -> Counter:
    def find_nearest_event(key, row_time):
        candidates = [
            (abs(row_time - event_time), event_time, label)
            for event_key, event_time, label in events
            if None not in (key, row_time, event_time) and event_key == key
            if abs(row_time - event_time) < tolerance
            and (event_time <= row_time or not past_only)
        ]
        return min(candidates)[1:] if candidates else (None, None)

    return Counter((*row, *find_nearest_event(*row)) for row in rows)


@pytest.mark.parametrize("past_only", [False, True])
@pytest.mark.parametrize("tolerance", [1, 4, 1000])
def test_join_matches_brute_force(spark, tolerance, past_only):
    rng = random.Random(tolerance)
    times = [None, *range(-200, 200)]
    rows = [(rng.choice(["a", "b", "c", None]), rng.choice(times)) for _ in range(1500)]
    events = [
        (rng.choice(["a", "a", "b", None]), rng.choice(times), rng.choice("xyz"))
        for _ in range(300)
    ]
    join = make_nearest_join(tolerance, past_only).join
    joined_df = join(
        make_df(spark, rows, ROWS_SCHEMA), make_df(spark, events, EVENTS_SCHEMA)
    )
    assert to_multiset(joined_df) == brute_force_nearest(
        rows, events, tolerance, past_only
    )


def test_tolerance_is_exclusive_and_ties_prefer_earlier_then_smaller_event(spark):
    rows_df = make_df(spark, [("a", t) for t in (0, 1, 15, 16, 29, 30)], ROWS_SCHEMA)
    events_df = make_df(
        spark, [("a", 10, "z"), ("a", 10, "y"), ("a", 20, "x")], EVENTS_SCHEMA
    )
    matched_df = make_nearest_join(10).join(rows_df, events_df, "inner")
    assert sorted(to_multiset(matched_df, "t", "label")) == [
        (1, "y"),
        (15, "y"),
        (16, "x"),
        (29, "x"),
    ]


def test_rejects_invalid_arguments(spark):
    with pytest.raises(ValueError, match="tolerance"):
        make_nearest_join(0)
    with pytest.raises(ValueError, match="label"):
        make_nearest_join(5).match(
            make_df(spark, [], f"{ROWS_SCHEMA}, label string"),
            make_df(spark, [], EVENTS_SCHEMA),
        )
