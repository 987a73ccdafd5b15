"""Entry points that run the warehouse jobs on an archive folder.

Each query loads into its own temporary database and returns the stored result.
"""

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructType

from tallyway.functions.clock import count_time, utc_date
from tallyway.operators.joins import join_null_safe
from tallyway.operators.reshape import unpivot_measures
from tallyway.plans import audit, daily, dimensions, facts, history, revisions
from tallyway.plans.facts import FactRules
from tallyway.plans.publish import PublishedDataset
from tallyway.plans.star import (
    D_REGION_AUTHORITY,
    D_ROAD,
    D_TIME,
    D_WEATHER,
    F_RIDES,
    FACT_DIMENSIONS,
    LABELLED_FACT_COLUMNS,
    LOAD_LOG,
    STAR_TABLES,
    Star,
)
from tallyway.runtime.scratch import ScratchFolder
from tallyway.runtime.sizing import small_tasks
from tallyway.schemas import OBSERVATION_KEY, ROAD_COLUMNS, VEHICLE_COLUMNS, fields
from tallyway.sources.archive import Archive
from tallyway.sources.catalog import Database, TableSpec
from tallyway.sources.constants import create_inline_table


class SimulatedLoadFailure(Exception):
    """Raised to abort a load when testing restart recovery."""


def reconcile_fact_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return, per authority, the number of count rows loaded and the number dropped for each reason."""
    archive = Archive(spark, sf_dir)
    return audit.count_load_outcomes(archive.counts(), archive.weather_lines())


def unpivot_vehicle_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Unpivot all counts to one row per vehicle type, without joining or filtering."""
    counts = Archive(spark, sf_dir).counts()
    return unpivot_measures(
        counts.select(*OBSERVATION_KEY, *VEHICLE_COLUMNS), OBSERVATION_KEY
    )


def stable_road_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return every road segment with a deterministic id hashed from its attributes."""
    segments = dimensions.build_road_dimension(Archive(spark, sf_dir).counts())
    return dimensions.with_hash_ids(segments, "d_road_id")


def upsert_count_revisions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Store the counts, merge in corrections, additions and withdrawals, and return the result."""
    archive = Archive(spark, sf_dir)
    table = Database.temporary(spark).table(revisions.STORED_COUNTS)
    revisions.store_counts(table, archive.counts())
    revisions.merge_revisions(table, archive.revisions())
    return table.read()


def revision_impact_by_authority(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count corrected, added and withdrawn observations, with vehicle totals and mean delay."""
    archive = Archive(spark, sf_dir)
    return revisions.compute_revision_impact(archive.counts(), archive.revisions())


def count_point_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each count point's authority and road segment history, with validity ranges."""
    return history.build_count_point_history(Archive(spark, sf_dir).counts())


def publish_facts_by_year(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish the labelled facts by year, overwrite the latest year, and return a monthly summary."""
    archive = Archive(spark, sf_dir)
    scratch = ScratchFolder.until_exit(spark)
    with small_tasks(spark):
        road_hours = facts.build_labelled_road_hours(
            archive.counts(), archive.weather_lines()
        )
        labelled_facts = facts.named_facts(scratch.keep(road_hours))
    dataset = PublishedDataset(spark, scratch.path("published"))
    dataset.publish(labelled_facts)
    dataset.publish(labelled_facts, dataset.latest_year())
    return dataset.monthly_summary()


def _create_archive_and_star(spark: SparkSession, sf_dir: str) -> tuple[Archive, Star]:
    archive = Archive(spark, sf_dir)
    return archive, Star(Database.temporary(spark))
