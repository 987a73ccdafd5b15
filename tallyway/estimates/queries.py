"""Query entry points that run the estimation models on an archive folder."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyway.estimates.annual_flow import estimate_annual_daily_flows
from tallyway.estimates.clusters import cluster_profiles
from tallyway.estimates.forecast import predict_flows
from tallyway.estimates.full_day import expand_to_full_days
from tallyway.estimates.imputation import impute_counts
from tallyway.estimates.permanent import (
    compute_estimation_errors,
    compute_measured_annual_flows,
)
from tallyway.estimates.road_category import predict_categories
from tallyway.sources.archive import Archive


def expand_counts_to_full_day(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Scale each partially counted day to a full day, using hour shares fitted across all sites."""
    return expand_to_full_days(Archive(spark, sf_dir).counts())


def predict_hourly_flow(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return actual and predicted hourly flows from 2023 on, training on the earlier years."""
    return predict_flows(Archive(spark, sf_dir).counts(), date(2023, 1, 1))


def cluster_daily_profiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group sites into five clusters by daytime traffic profile, independent of volume."""
    return cluster_profiles(Archive(spark, sf_dir).counts())


def classify_road_category(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each count point's reported road category and the one predicted from its traffic."""
    return predict_categories(Archive(spark, sf_dir).counts())


def impute_vehicle_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return all count rows with null or negative counts imputed and missing totals filled in."""
    return impute_counts(Archive(spark, sf_dir).counts())


def estimate_annual_daily_flow(
    spark: SparkSession,
    sf_dir: str,
    first_year: int | None = None,
    last_year: int | None = None,
) -> DataFrame:
    """Estimate annual average daily flow per count point, year and vehicle type, counted or not."""
    archive = Archive(spark, sf_dir)
    return estimate_annual_daily_flows(
        archive.counts(), archive.authorities(), first_year, last_year
    )


def measure_annual_daily_flow(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute annual average daily flow at permanent counters, handling outages and outliers."""
    return compute_measured_annual_flows(Archive(spark, sf_dir).permanent_counts())


def check_annual_flow_estimates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Evaluate annual flows estimated from short counts against permanent counter measurements."""
    return compute_estimation_errors(
        estimate_annual_daily_flow(spark, sf_dir),
        measure_annual_daily_flow(spark, sf_dir),
    )
