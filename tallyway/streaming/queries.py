"""Entry points that run the streaming jobs against an archive directory.

Each query replays full tables as incoming files, restarts its job from the checkpoint between
replay batches, and returns the job's output table.
"""

from pyspark.sql import DataFrame, SparkSession

from tallyway.plans.facts import LOADED_COLUMNS
from tallyway.plans.star import Star
from tallyway.runtime.scratch import ScratchFolder
from tallyway.schemas import AUTHORITY
from tallyway.sources.archive import Archive
from tallyway.sources.catalog import Database
from tallyway.streaming import counts, weather
from tallyway.streaming.replay import ReplayFeed, replay
from tallyway.streaming.revisions import MonthlyTotals
from tallyway.streaming.sink import Sink
from tallyway.weather.matching import WEATHER_MATCHES

_AUTHORITY_TIME_COLUMNS = (AUTHORITY, "count_date", "hour")


def stream_count_ingest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest count files as they arrive, storing each distinct row exactly once."""
    archive, sink = _create_archive_and_sink(spark, sf_dir)
    with ScratchFolder(spark) as scratch:
        feed = ReplayFeed.as_count_files(scratch, archive.counts())
        replay(lambda: counts.ingest_distinct(sink, feed.stream), feed)
    return sink.database.table(counts.DISTINCT_COUNTS).read()


def stream_sliding_traffic(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Maintain traffic totals per authority over a three-hour window that slides hourly."""
    archive, sink = _create_archive_and_sink(spark, sf_dir)
    with ScratchFolder(spark) as scratch:
        counts_df = archive.counts().select(
            *_AUTHORITY_TIME_COLUMNS, "all_motor_vehicles"
        )
        feed = ReplayFeed.as_parquet(scratch, counts_df)
        replay(lambda: counts.maintain_sliding_totals(sink, feed.stream), feed)
    return sink.database.table(counts.SLIDING_TRAFFIC).read()


def stream_counts_with_weather(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Match streams of counts and reports, updating a match when a closer report arrives."""
    archive, sink = _create_archive_and_sink(spark, sf_dir)
    with ScratchFolder(spark) as scratch:
        count_feed = ReplayFeed.as_parquet(
            scratch, archive.counts().select(*_AUTHORITY_TIME_COLUMNS)
        )
        weather_feed = ReplayFeed.as_parquet(scratch, archive.weather_lines())
        replay(
            lambda: weather.maintain_matches(
                sink, count_feed.stream, weather_feed.stream
            ),
            count_feed,
            weather_feed,
        )
    return sink.database.table(WEATHER_MATCHES).read()


def stream_latest_weather(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse weather lines as they arrive and maintain the latest report for each authority."""
    archive, sink = _create_archive_and_sink(spark, sf_dir)
    with ScratchFolder(spark) as scratch:
        feed = ReplayFeed.as_parquet(scratch, archive.weather_lines())
        replay(lambda: weather.maintain_latest_weather(sink, feed.stream), feed)
    return sink.database.table(weather.LATEST_WEATHER).read()


def stream_revised_monthly_totals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Maintain monthly totals per authority from a stream of out-of-order revisions."""
    archive, sink = _create_archive_and_sink(spark, sf_dir)
    totals = MonthlyTotals(sink)
    totals.open(archive.counts())
    with ScratchFolder(spark) as scratch:
        feed = ReplayFeed.as_parquet(scratch, archive.revisions())
        replay(lambda: totals.follow(feed.stream), feed)
    return totals.current()


def _create_archive_and_sink(spark: SparkSession, sf_dir: str) -> tuple[Archive, Sink]:
    archive = Archive(spark, sf_dir)
    return archive, Sink(Database.temporary(spark))
