"""Test that jobs avoid unnecessary shuffles and sorts. All test data is synthetic."""

import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col, lit

from tallyway.estimates import annual_flow
from tallyway.flows import faults
from tallyway.operators.joins import anti_join
from tallyway.operators.sieve import BloomFilter
from tallyway.plans import audit, facts
from tallyway.plans.publish import PUBLISHED_FACTS, PublishedDataset
from tallyway.plans.revisions import STORED_COUNTS, merge_revisions, store_counts
from tallyway.plans.star import F_RIDES
from tallyway.reports.count_reports import vehicle_km
from tallyway.runtime import sizing
from tallyway.runtime.scratch import ScratchFolder
from tallyway.schemas import REVISIONS
from tallyway.sources import catalog
from tallyway.sources.catalog import Table
from tallyway.streaming.counts import DISTINCT_COUNTS, ingest_distinct
from tallyway.streaming.replay import ReplayFeed, replay
from tallyway.streaming.sink import Sink
from tallyway.streaming.weather import DISTINCT_REPORTS, _upsert_matches
from tallyway.weather.matching import WEATHER_MATCHES, aggregate_counted_hours
from tallyway.weather.parsing import parse_reports
from tests.rows import (
    InMemoryInputs,
    to_multiset,
    count,
    make_df,
    report,
    make_revision,
)

MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"
MAX_CONCURRENT_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"


@pytest.fixture
def rows_given_to(monkeypatch):
    """Spy on a function, recording the row count of the DataFrame at `arg_index` on each call."""

    def spy(target, name: str, arg_index: int) -> list[int]:
        row_counts, original = [], getattr(target, name)

        def wrapper(*args, **kwargs):
            row_counts.append(args[arg_index].count())
            return original(*args, **kwargs)

        monkeypatch.setattr(target, name, wrapper)
        return row_counts

    return spy


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(20_000).selectExpr(
        "id", "nullif(id % 5000, 7) AS k", "string(NULL) AS s"
    )
    bloom_filter = BloomFilter.of(df.filter("id < 100").select("k", "s"))
    candidates = to_multiset(bloom_filter.suspects(df), "id")
    non_matches = to_multiset(bloom_filter.rest(df), "id")
    assert candidates + non_matches == to_multiset(df, "id")
    assert (
        to_multiset(df.filter("id % 5000 < 100"), "id") <= candidates
        and len(candidates) < 420
    )
    with pytest.raises(ValueError, match="bigint"):
        bloom_filter.rest(make_df(spark, [(1, "a")], "k int, s string"))


def test_anti_join_is_not_pushed_below_bloom_filter(spark, capsys):
    keys_df = spark.range(10)
    anti_join(
        BloomFilter.of(keys_df).suspects(spark.range(1000)), keys_df, ["id"]
    ).explain()
    plan = capsys.readouterr().out
    assert plan.index("LeftAnti") < plan.index("LeftOuter")


def test_replayed_batches_are_read_in_small_tasks(spark, scratch, database):
    feed = ReplayFeed.as_parquet(scratch, spark.range(12))
    split_sizes = []

    def record_split_sizes(batch_df, _):
        split_sizes.extend(
            sizing.get_size_in_bytes(session, MAX_PARTITION_BYTES_KEY)
            for session in (spark, batch_df.sparkSession)
        )

    replay(
        lambda: [
            Sink(database).for_each_batch(feed.stream, "noted", record_split_sizes)
        ],
        feed,
    )
    assert split_sizes == [8 * 2**20] * 6


@pytest.fixture
def writes(spark, configure, monkeypatch):
    """Record whether each write uses small tasks and concurrent writers, which avoid a sort.

    Concurrent writers start out disabled, as they are by default in Spark.
    """
    configure({MAX_CONCURRENT_WRITERS_KEY: "0"})
    tuned_flags = []

    def spy(write_method):
        def wrapper(*args, **kwargs):
            uses_small_tasks = (
                sizing.get_size_in_bytes(spark, MAX_PARTITION_BYTES_KEY) <= 8 * 2**20
            )
            tuned_flags.append(
                uses_small_tasks and spark.conf.get(MAX_CONCURRENT_WRITERS_KEY) != "0"
            )
            return write_method(*args, **kwargs)

        return wrapper

    for name in ("insertInto", "orc", "parquet"):
        monkeypatch.setattr(DataFrameWriter, name, spy(getattr(DataFrameWriter, name)))
    return tuned_flags


def test_small_tasks_restores_config_only_after_last_concurrent_job(spark):
    session = spark.newSession()
    original_conf = session.conf.getAll
    first_context = sizing.small_tasks(session)
    first_context.__enter__()
    with sizing.small_tasks(session):
        first_context.__exit__(None, None, None)
        assert sizing.get_size_in_bytes(session, MAX_PARTITION_BYTES_KEY) == 8 * 2**20
    assert session.conf.getAll == original_conf


def test_retained_facts_are_shuffled_only_in_fragmented_partitions(
    spark, star, rows_given_to
):
    template_df = make_df(spark, [{"d_time_id": 0}], F_RIDES.schema)
    rides_df = (
        spark.range(500)
        .crossJoin(template_df)
        .withColumn("d_road_id", col("id"))
        .drop("id")
    )
    shuffled_row_counts = rows_given_to(Table, "arrange", 1)
    for num_files in (1, 12):
        star.rides.append(rides_df.repartition(num_files), arranged=True)
        delete_keys_df = make_df(spark, [(0, 7)], "d_time_id int, d_road_id int")
        star.rides.exchange(delete_keys_df, rides_df.limit(0), [197001])
    assert shuffled_row_counts == [0, 998]
    assert to_multiset(star.rides.read(), "d_road_id") == {
        (n,): 2 for n in range(500) if n != 7
    }


@pytest.mark.parametrize(
    ("limit", "join"), [("-1", "ShuffledHash"), ("10MB", "BroadcastHash")]
)
def test_road_lookup_uses_hash_join(star, configure, capsys, limit, join):
    configure({"spark.sql.autoBroadcastJoinThreshold": limit})
    star.labelled().explain()
    assert f"{join}Join [d_road_id" in capsys.readouterr().out


def test_facts_are_published_in_small_tasks(spark, tmp_path, writes):
    dataset = PublishedDataset(spark, str(tmp_path / "facts"))
    dataset.publish(make_df(spark, [{"d_time_id": 0}], PUBLISHED_FACTS))
    assert writes == [True] and dataset.latest_year() == 1970


def test_append_unseen_compares_only_candidate_duplicates(spark, star, rows_given_to):
    df = spark.range(600).selectExpr("id AS d_weather_id", "string(id) AS description")
    star.weather.append(df.filter("d_weather_id < 300"))
    batch_df = df.filter("d_weather_id >= 298").union(df.filter("d_weather_id = 599"))
    grouped_row_counts = rows_given_to(type(df), "groupBy", 0)
    star.weather.append_unseen(batch_df)
    assert grouped_row_counts[-1] == 6
    assert to_multiset(star.weather.read()) == to_multiset(df)


def test_merge_shuffles_only_revised_counts(spark, database, rows_given_to, writes):
    table = database.table(STORED_COUNTS)
    store_counts(
        table,
        InMemoryInputs(spark, [count(count_point_id=n) for n in range(200)]).counts(),
    )
    shuffled_row_counts = rows_given_to(table, "arrange", 0)
    merge_revisions(table, make_df(spark, [make_revision(1, lgvs=0)], REVISIONS))
    assert shuffled_row_counts == [1] and all(writes)
    assert to_multiset(table.read(), "lgvs") == {(5,): 199, (0,): 1}


def test_only_observations_with_duplicate_keys_are_ranked(spark, rows_given_to):
    inputs = InMemoryInputs(
        spark, [count(lgvs=0), *(count(count_point_id=n) for n in range(200))]
    )
    roads_df = (
        inputs.counts().limit(1).selectExpr("1L AS d_road_id", *facts.ROAD_COLUMNS)
    )
    ranked_row_counts = rows_given_to(facts, "first_per_group", 0)
    lines_df = inputs.weather_lines()
    hours_df = facts.build_observation_hours(
        inputs.counts(), parse_reports(lines_df), roads_df
    )
    assert ranked_row_counts == [2]
    assert to_multiset(hours_df, "lgvs", "description") == {
        (5, "Rain"): 199,
        (0, "Rain"): 1,
    }


def test_fact_append_avoids_sort_by_partition_column(spark, star, writes):
    star.rides.append(
        make_df(spark, [{"d_time_id": 0}, {"d_time_id": 10**8}], F_RIDES.schema)
    )
    assert writes == [True]
    assert star.rides.periods_of(star.rides.read()) == {197001, 197303}


def test_small_tasks_preserves_finer_partition_settings(spark, configure):
    configure({MAX_PARTITION_BYTES_KEY: "1m", "spark.sql.shuffle.partitions": "20000"})
    with sizing.small_tasks(spark):
        num_partitions = spark.conf.get(
            "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
        )
        assert (
            sizing.get_size_in_bytes(spark, MAX_PARTITION_BYTES_KEY),
            num_partitions,
        ) == (2**20, "20000")


def test_count_ranking_partitions_by_road_id(spark, star, capsys):
    inputs = InMemoryInputs(spark)
    reports_df = parse_reports(inputs.weather_lines()).withColumn(
        "d_weather_id", lit(1)
    )
    facts.build_keyed_road_hours(
        inputs.counts(), reports_df, star.roads.read()
    ).explain()
    assert re.search(
        r"hashpartitioning\(count_time\S+ d_road_id", capsys.readouterr().out
    )


def test_run_detection_skips_hours_that_differ_from_both_neighbours(
    spark, rows_given_to
):
    totals = [9, 1, 2, 3, 5, 5, 5, 5, *range(10, 26)]
    rows = [
        count(hour=hour, all_motor_vehicles=total) for hour, total in enumerate(totals)
    ]
    counts_df = InMemoryInputs(spark, rows).counts()
    searched_row_counts = rows_given_to(faults, "find_runs", 0)
    assert to_multiset(faults.stuck_runs(counts_df), "start_hour", "hours") == {
        (4, 4): 1
    }
    assert to_multiset(faults.stuck_runs(counts_df, min_hours=1), "hours") == {
        (4,): 1,
        (1,): 20,
    }
    assert searched_row_counts == [6, 24]


def test_vehicle_km_compares_only_candidate_duplicates(spark, rows_given_to):
    counts_df = InMemoryInputs(
        spark, [count(count_point_id=n % 200) for n in range(203)]
    ).counts()
    compared_row_counts = rows_given_to(type(counts_df), "distinct", 0)
    assert to_multiset(vehicle_km(counts_df), "measured_rows") == {(200,): 1}
    assert compared_row_counts == [6]


def test_hourly_average_aggregates_only_recounted_hours(spark, rows_given_to):
    recounts = [count(direction_of_travel="n ", lgvs=8), count(lgvs=-1)]
    counts_df = InMemoryInputs(
        spark, [*recounts, *(count(hour=hour) for hour in range(24))]
    ).counts()
    grouped_row_counts = rows_given_to(type(counts_df), "groupBy", 0)
    assert to_multiset(annual_flow._average_hourly_counts(counts_df), "lgvs") == {
        (5.0,): 23,
        (6.5,): 1,
    }
    assert grouped_row_counts[-1] == 3


def test_matches_are_upserted_in_small_tasks(spark, database, writes):
    inputs = InMemoryInputs(spark)
    matches_table = database.table(WEATHER_MATCHES)
    reports_df = parse_reports(inputs.weather_lines())
    batch_df = aggregate_counted_hours(inputs.counts()).unionByName(
        reports_df, allowMissingColumns=True
    )
    _upsert_matches(matches_table, database.table(DISTINCT_REPORTS), batch_df)
    assert writes and all(writes)
    assert to_multiset(matches_table.read(), "count_rows", "description") == {
        (1, "Rain"): 1
    }


def test_point_flow_extrapolation_uses_one_shuffle(spark, configure, capsys):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    index_key_schema = "region_ons_code string, vehicle_type string"
    site_key_schema = "count_point_id long, direction_of_travel string"
    rows = [("R", "lgvs", 1, direction, 2020, 10.0, 1) for direction in "NS"]
    counted_df = make_df(
        spark,
        rows,
        f"{index_key_schema}, {site_key_schema}, year int, flow double, days_counted long",
    )
    index_df = make_df(spark, [("R", "lgvs")], index_key_schema).selectExpr(
        "*", "map(2020, 1D, 2021, 2D) AS index"
    )
    flows_df = annual_flow._extrapolate_point_flows(counted_df, index_df)
    flows_df.explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 1
    assert to_multiset(flows_df, "year", "flow") == {(2020, 20.0): 1, (2021, 40.0): 1}


def test_table_summary_counts_keys_in_small_tasks(spark, star, writes):
    rides = [{"d_time_id": 0, "d_road_id": n % 2, "vehicle_count": n} for n in range(4)]
    star.rides.append(make_df(spark, rides, F_RIDES.schema))
    summary_df = audit.table_summary(star)
    assert writes == [True, True]
    assert to_multiset(summary_df.filter("row_count > 0")) == {("f_rides", 4, 2, 6): 1}


def test_replayed_count_files_are_compressed_and_round_trip(spark, scratch, database):
    road_names = ["X1", "", None, 'two\n"lines"']
    rows = [count(count_point_id=n, road_name=road_names[n % 4]) for n in range(2000)]
    counts_df = InMemoryInputs(spark, rows).counts()
    feed = ReplayFeed.as_count_files(scratch, counts_df)
    assert sum(file.files_and_bytes()[1] for file in feed.waiting) < 20 * len(rows)
    replay(lambda: ingest_distinct(Sink(database), feed.stream), feed)
    assert to_multiset(database.table(DISTINCT_COUNTS).read()) == to_multiset(counts_df)


def test_batch_too_large_for_bloom_filter_copies_no_stored_rows(
    spark, star, rows_given_to, monkeypatch
):
    monkeypatch.setattr(catalog, "USEFUL_KEYS", 100)
    df = spark.range(600).selectExpr(
        "id AS d_weather_id", "string(nullif(id, 250)) description"
    )
    star.weather.append(df.filter("d_weather_id < 300"))
    batch_df = df.filter("d_weather_id >= 200").union(df.filter("d_weather_id = 599"))
    copied_row_counts = rows_given_to(ScratchFolder, "keep_measured", 1)
    star.weather.append_unseen(batch_df)
    assert copied_row_counts == [401]
    assert to_multiset(star.weather.read()) == to_multiset(df)
