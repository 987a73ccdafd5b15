"""Entry points that run the flow analyses on an archive folder."""

from pyspark.sql import DataFrame, SparkSession

from tallyway.flows import faults, peaks, trends
from tallyway.sources.archive import Archive


def daily_flow_and_peak(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the total flow, twelve-hour flow and peak hour per site and day."""
    return peaks.daily_summary(Archive(spark, sf_dir).counts())


def busiest_three_hours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the busiest three consecutive hours recorded at each site."""
    return peaks.busiest_period(Archive(spark, sf_dir).counts(), hours=3)


def tidal_flow_by_site(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare morning and evening peaks by direction to find roads whose main flow reverses."""
    return peaks.tidal_days(Archive(spark, sf_dir).counts())


def fill_missing_hours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each day's hourly series with missing or invalid hours interpolated."""
    return faults.interpolate_hours(Archive(spark, sf_dir).counts())


def flow_outliers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find hourly flows far outside their site's normal range, such as data entry errors."""
    return faults.outliers(Archive(spark, sf_dir).counts())


def stuck_counter_runs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find four or more consecutive hours with the same total, a sign of a stuck or dead counter."""
    return faults.stuck_runs(Archive(spark, sf_dir).counts())


def like_for_like_growth(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute year-over-year growth per authority from the sites and hours counted in both years."""
    return trends.yearly_growth(Archive(spark, sf_dir).counts())


def seasonal_factors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute factors by month and day of week for normalising counts from different days."""
    return trends.seasonal_factors(Archive(spark, sf_dir).counts())
