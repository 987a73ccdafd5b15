import csv
import hashlib
import random
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql.functions import lit, struct

from tallyway.functions import clock, text
from tallyway.functions.keys import content_key, generate_surrogate_key
from tests.rows import to_epoch_seconds, make_df


def evaluate(spark, column, inputs, schema="v string") -> list:
    return [row[0] for row in make_df(spark, inputs, schema).select(column).collect()]


def test_count_time_replaces_the_hour_and_rolls_over(spark):
    noon = datetime(2021, 3, 14, 12, 30, 15, 999_999)
    midnight = datetime(2021, 3, 14, 0, 30, 15)
    cases = {
        (noon, 2): to_epoch_seconds(midnight + timedelta(hours=2)),
        (noon, 25): to_epoch_seconds(midnight + timedelta(days=1, hours=1)),
        (noon, -1): to_epoch_seconds(midnight - timedelta(hours=1)),
        (noon, 2**31 - 1): to_epoch_seconds(midnight) + 3600 * (2**31 - 1),
        (datetime(1969, 12, 31, 5, 59, 59, 500_000), 23): -1,
        (noon, None): None,
        (None, 8): None,
    }
    schema = "count_date timestamp_ntz, hour int"
    assert evaluate(spark, clock.count_time(), cases, schema) == list(cases.values())


def test_date_parts_are_utc_and_weeks_start_on_sunday(spark):
    day = clock.utc_date("v")
    parts = struct(day, clock.utc_hour("v"), clock.day_of_week(day))
    assert evaluate(
        spark, parts, [-1, to_epoch_seconds(datetime(2023, 1, 1))], "v long"
    ) == [
        (date(1969, 12, 31), 23, 3),
        (date(2023, 1, 1), 0, 0),
    ]


@pytest.mark.parametrize(
    ("sql_type", "fitting", "unfit"),
    [
        (
            "int",
            {"+7": 7, "-007": -7},
            ["", " 7", "7\n", "7.0", "1e3", "2147483648", "\u0667"],
        ),
        ("double", {"-1.50": -1.5, "2": 2.0}, [".5", "2.", "1,5", "NaN", "1e2", "2d"]),
        (
            "timestamp_ntz",
            {
                "2020-02-29": datetime(2020, 2, 29),
                "2021-03-14 02:30:00": datetime(2021, 3, 14, 2, 30),
            },
            [
                "2021-02-29",
                "2021-3-4",
                "2021",
                "2021-03-14 24:00:00",
                "2021-03-14T02:30:00",
            ],
        ),
    ],
)
def test_strict_cast_accepts_only_plain_notation(spark, sql_type, fitting, unfit):
    values = evaluate(spark, text.strict_cast("v", sql_type), [*fitting, *unfit])
    assert values == [*fitting.values()] + [None] * len(unfit)


def test_trim_control_chars_strips_ascii_controls_and_spaces(spark):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(" \t\0\x1f!aé\u00a0", k=rng.randrange(6)))
        for _ in range(500)
    ]
    control_chars = "".join(map(chr, range(0x21)))
    assert evaluate(spark, text.trim_control_chars("v"), texts) == [
        t.strip(control_chars) for t in texts
    ]


def test_content_key_is_reproducible_outside_spark(spark):
    encodings = {
        ("P12", None): "v3:P12|n",
        ("n", ""): "v1:n|v0:",
        ("\U0001f6a7|", "é"): "v2:\U0001f6a7||v1:é",
    }
    expected = [
        int(hashlib.md5(encoded.encode()).hexdigest()[:15], 16)
        for encoded in encodings.values()
    ]
    assert (
        evaluate(spark, content_key("a", "b"), encodings, "a string, b string")
        == expected
    )


def test_surrogate_keys_are_unique_across_partitions_and_stay_small(spark):
    keys_df = spark.range(200, numPartitions=20).select(generate_surrogate_key(lit(7)))
    ids = [row[0] for row in keys_df.collect()]
    assert len(set(ids)) == 200 and 7 < min(ids) and max(ids) < 2**28
