"""Data quality queries that run against an archive directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyway.quality import (
    duplicates,
    profiling,
    repairs,
    sampling,
    schedule,
    validation,
)
from tallyway.runtime.scratch import ScratchFolder
from tallyway.schemas import OBSERVATION_KEY
from tallyway.sources.archive import Archive
from tallyway.sources.catalog import Database
from tallyway.sources.input_folder import COUNT_FILES


def validate_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Split the counts into clean and quarantine tables, and return every rule violation."""
    archive = Archive(spark, sf_dir)
    database = Database.temporary(spark)
    _, quarantine_table = validation.validate(
        database, archive.counts(), archive.authorities()
    )
    return quarantine_table.read().selectExpr(
        *OBSERVATION_KEY, "explode(rules) AS rule"
    )


def standardise_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Standardise codes, times, lengths and totals, and list the repairs applied to each row."""
    return repairs.standardise(Archive(spark, sf_dir).counts())


def deduplicate_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return one row per observation, with its number of source rows and distinct versions."""
    return duplicates.deduplicate_observations(Archive(spark, sf_dir).counts())


def profile_count_columns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each count column's null count, distinct count, top value frequency and range."""
    return profiling.profile_columns(Archive(spark, sf_dir).counts())


def sample_surveys_for_audit(
    spark: SparkSession, sf_dir: str, seed: int = 42
) -> DataFrame:
    """Draw a reproducible 10% random sample of survey days, stratified by authority."""
    return sampling.draw_audit_sample(Archive(spark, sf_dir).counts(), seed=seed)


def overdue_count_points(
    spark: SparkSession, sf_dir: str, today: date | None = None
) -> DataFrame:
    """Find count points that are overdue for a count, for planning the next survey season."""
    return schedule.find_overdue_points(Archive(spark, sf_dir).counts(), today)
