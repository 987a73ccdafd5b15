import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col, expr

from tallyway.operators.joins import anti_join, join_null_safe, semi_join
from tallyway.operators.nearest_point import find_nearest_within_radius
from tallyway.operators.percentiles import exact_percentiles
from tallyway.operators.ranking import top_n_per_group, with_cumulative_weights
from tallyway.operators.reshape import unpivot_measures
from tallyway.operators.runs import find_runs
from tests.rows import to_multiset, make_df


def test_null_join_keys_match_each_other_but_not_empty_strings(spark):
    left_df = make_df(spark, [(None, 1), ("", 2), ("a", 3)], "k string, n int")
    right_df = make_df(spark, [(None, "x"), ("a", "y")], "k string, tag string")
    assert to_multiset(join_null_safe(left_df, right_df, ["k"])) == {
        (None, 1, "x"): 1,
        ("a", 3, "y"): 1,
    }
    assert to_multiset(semi_join(left_df, right_df.union(right_df), ["k"]), "n") == {
        (1,): 1,
        (3,): 1,
    }
    assert to_multiset(anti_join(left_df, right_df, ["k"])) == {("", 2): 1}


def test_unpivot_keeps_nulls(spark):
    df = make_df(spark, [("a", 1, None)], "id string, cars int, vans int")
    assert to_multiset(unpivot_measures(df, ["id"])) == {
        ("a", "cars", 1): 1,
        ("a", "vans", None): 1,
    }


@pytest.mark.parametrize("schema", ["id string, cars int, vans bigint", "id string"])
def test_unpivot_requires_measures_of_one_type(spark, schema):
    with pytest.raises(ValueError, match="one type"):
        unpivot_measures(make_df(spark, [], schema), ["id"])


def test_top_n_ranks_nulls_last(spark):
    df = make_df(
        spark, [("a", None), ("a", 2), ("a", 1), (None, None)], "k string, v int"
    )
    ranked_df = top_n_per_group(df, ["k"], ["v"], 2)
    assert set(to_multiset(ranked_df)) == {("a", 1, 1), ("a", 2, 2), (None, None, 1)}


def test_cumulative_weights_carry_across_buckets(spark):
    df = make_df(
        spark, [(k, v) for k in ("a", None) for v in range(40)], "k string, v int"
    )
    cumulative_df = with_cumulative_weights(df, ["k"], expr("v DIV 7"), ["v"], col("v"))
    assert to_multiset(cumulative_df, "k", "v", "weight_before", "group_weight") == {
        (k, v, sum(range(v)), 780): 1 for k in ("a", None) for v in range(40)
    }


def test_exact_percentiles_match_numpy(spark):
    rng = random.Random(0)
    groups = {
        "wide": [rng.randrange(-(2**31), 2**31) for _ in range(501)],
        "repeats": rng.choices(range(4), k=200),
        None: [7],
    }
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    quantiles = {"low": 0.0, "p50": 0.5, "p85": 0.85, "high": 1.0}
    percentiles_df = exact_percentiles(
        make_df(spark, rows, "k string, v int"), ["k"], "v", quantiles
    )
    assert {row[0]: row[1:] for row in to_multiset(percentiles_df)} == {
        key: pytest.approx(
            (len(values), *np.quantile(values, list(quantiles.values())))
        )
        for key, values in groups.items()
    }


@pytest.mark.parametrize("block", [None, 1, 7, 1000])
def test_runs_are_independent_of_block_size(spark, block):
    rng = random.Random(0)
    points = [
        (key, t, rng.choice(values))
        for key, values in {"fickle": ["x", "x", "y", None], "steady": ["x"]}.items()
        for t in sorted(rng.sample(range(-150, 150), 180))
    ]
    expected = []
    for key, t, value in points:
        if expected and expected[-1][:2] == (key, value) and t - expected[-1][3] <= 3:
            expected[-1] = (*expected[-1][:3], t, expected[-1][4] + 1)
        else:
            expected.append((key, value, t, t, 1))

    runs_df = find_runs(
        make_df(spark, points, "k string, t long, v string"), ["k"], "t", "v", 3, block
    )
    assert to_multiset(
        runs_df, "k", "v", "run_start", "run_end", "run_points"
    ) == Counter(expected)


def test_first_and_last_runs_in_block_are_not_merged(spark):
    points_df = make_df(
        spark, [("k", t, v) for t, v in enumerate("xyx")], "k string, t long, v string"
    )
    assert find_runs(points_df, ["k"], "t", "v", max_step=5, block=10).count() == 3


@pytest.mark.parametrize("crowd", [2, 1000])
def test_nearest_point_matches_brute_force(spark, scratch, crowd):
    rng = random.Random(0)

    def make_random_point():
        extent = rng.choice([6, 300])
        return rng.randint(-extent, extent), rng.randint(-extent, extent)

    queries = [make_random_point() for _ in range(300)] + [(1030, 1040), (1031, 1040)]
    targets = [
        (*point, i)
        for i, point in enumerate(
            [make_random_point() for _ in range(200)] + [(1000, 1000)]
        )
    ]
    candidates_by_query = defaultdict(list)
    for x, y in queries:
        for tx, ty, target_id in targets:
            if (squared_distance := (tx - x) ** 2 + (ty - y) ** 2) <= 50**2:
                candidates_by_query[x, y].append(
                    (math.sqrt(squared_distance), target_id)
                )

    nearest_df = find_nearest_within_radius(
        scratch,
        make_df(spark, queries, "x long, y long"),
        make_df(spark, targets, "x long, y long, target_id long"),
        radius=50,
        crowd=crowd,
    )
    expected = Counter(
        (*query, *min(candidates)) for query, candidates in candidates_by_query.items()
    )
    assert to_multiset(nearest_df, "x", "y", "distance", "target_id") == expected
