"""Test that streaming jobs recover from a stop between writing a batch and committing it."""

from datetime import date, timedelta
from pathlib import Path

import pytest
from tallyway.schemas import AUTHORITY
from tallyway.sources.periods import Period
from tallyway.streaming import counts, weather
from tallyway.streaming.inbox import LandingZone
from tallyway.streaming.revisions import MonthlyTotals
from tallyway.streaming.sink import Sink, await_all
from tallyway.weather.matching import WEATHER_MATCHES, read_nearby_days
from tests.rows import (
    EIGHT_AM,
    InMemoryInputs,
    to_multiset,
    count,
    to_csv_text,
    to_epoch_seconds,
    make_df,
    report,
    make_revision,
)

HOUR = timedelta(hours=1)


@pytest.fixture
def inbox(spark, tmp_path):
    return LandingZone(spark, str(tmp_path))


@pytest.fixture
def sink(database):
    return Sink(database)


@pytest.fixture
def feed(database, tmp_path):
    """Run a job after writing each input file, then delete its last commit to rerun that batch."""

    def run(start_queries, files: dict[str, list]) -> None:
        for name, rows in files.items():
            text = (
                to_csv_text(rows)
                if name.endswith(".csv")
                else "".join(f"{r}\n" for r in rows)
            )
            (tmp_path / name).write_text(text)
            await_all(start_queries())
        checkpoint_dir = (
            Path(database.folder.uri.removeprefix("file:")) / "_checkpoints"
        )
        last_commits = list(checkpoint_dir.glob(f"*/commits/{len(files) - 1}"))
        assert last_commits
        for commit in last_commits:
            commit.unlink()
            commit.with_name(f".{commit.name}.crc").unlink()
        await_all(start_queries())

    return run


def test_ingest_deduplicates_resent_rows(spark, sink, inbox, feed):
    rows = [count(), count(count_date=None), count(road_name=""), count(road_name=None)]
    feed(
        lambda: counts.ingest_distinct(sink, inbox.counts()),
        {"mainData1.csv": rows[:3] * 2, "mainData2.csv": rows},
    )
    stored_df = sink.database.table(counts.DISTINCT_COUNTS).read()
    assert to_multiset(stored_df) == to_multiset(InMemoryInputs(spark, rows).counts())


@pytest.mark.parametrize("period", [Period.YEAR, Period.DAY])
def test_sliding_totals_include_late_rows(sink, inbox, feed):
    feed(
        lambda: counts.maintain_sliding_totals(sink, inbox.counts()),
        {
            "mainData1.csv": [count(None, hour=10, all_motor_vehicles=5)],
            "mainData2.csv": [count(None, all_motor_vehicles=n) for n in (7, -1)],
        },
    )
    windows = {-2: (1, 7, 7), -1: (1, 7, 7), 0: (2, 12, 7), 1: (1, 5, 5), 2: (1, 5, 5)}
    assert to_multiset(sink.database.table(counts.SLIDING_TRAFFIC).read()) == {
        (None, to_epoch_seconds(EIGHT_AM + offset * HOUR), *totals): 1
        for offset, totals in windows.items()
    }


@pytest.mark.parametrize("period", Period)
def test_closer_report_updates_match_across_partition_boundary(sink, inbox, feed):
    midnight = EIGHT_AM.replace(month=1, day=1, hour=0)
    last_hour_count = count(count_date=midnight, hour=-1)
    feed(
        lambda: weather.maintain_matches(sink, inbox.counts(), inbox.weather_lines()),
        {
            "weather1.txt": [report(midnight - 5 * HOUR)],
            "mainData1.csv": [last_hour_count, last_hour_count, count("Z2")],
            "weather2.txt": [report(midnight, "Fog")],
        },
    )
    matches_df = sink.database.table(WEATHER_MATCHES).read()
    assert to_multiset(matches_df, AUTHORITY, "count_rows", "description") == {
        ("Z1", 2, "Fog"): 1,
        ("Z2", 1, None): 1,
    }


def test_late_report_reads_only_nearby_days_of_same_authority(spark, database, scratch):
    times = {
        days: to_epoch_seconds(EIGHT_AM + timedelta(days))
        for days in (-40, -2, -1, 0, 1, 2)
    }
    match_rows = [
        (code, time, 1, None, None) for code in ("Z1", "Z2") for time in times.values()
    ]
    matches_table = database.table(WEATHER_MATCHES)
    matches_table.append(make_df(spark, match_rows, WEATHER_MATCHES.schema))
    nearby_df = read_nearby_days(
        scratch,
        matches_table,
        make_df(spark, [("Z1", times[0])], "ons string, time long"),
    )
    assert to_multiset(nearby_df, AUTHORITY, "count_time") == {
        ("Z1", times[days]): 1 for days in (-1, 0, 1)
    }


def test_older_report_is_counted_without_overwriting_latest(spark, sink, inbox, feed):
    feed(
        lambda: weather.maintain_latest_weather(sink, inbox.weather_lines()),
        {
            "weather1.txt": [report()],
            "weather2.txt": [report(EIGHT_AM - HOUR, "Dry"), "cut off"],
        },
    )
    latest_df = sink.database.table(weather.LATEST_WEATHER).read()
    assert to_multiset(latest_df) == {("Z1", to_epoch_seconds(EIGHT_AM), "Rain", 2): 1}
    quarantine_df = spark.table(f"{sink.database.name}.{weather.STREAM_QUARANTINE}")
    assert to_multiset(quarantine_df) == {("cut off", "too_short"): 1}


def test_stale_revision_does_not_restore_withdrawn_count(spark, sink, inbox, feed):
    initial_rows = [count(), count(), count("Z2", hour=9), count("Z3", hour=10)]

    def start_queries():
        totals = MonthlyTotals(sink)
        totals.open(InMemoryInputs(spark, initial_rows).counts())
        return totals.follow(inbox.revisions())

    feed(
        start_queries,
        {
            "revisions1.csv": [
                make_revision(1, 5, withdrawn=True),
                make_revision(2, authority="Z2", hour=9),
            ],
            "revisions2.csv": [
                make_revision(3, 4),
                make_revision(4, authority="Z3", hour=9, all_motor_vehicles=5),
            ],
        },
    )
    assert to_multiset(MonthlyTotals(sink).current()) == {
        ("Z3", date(2021, 6, 1), 2, 1, 70): 1
    }
