"""Report queries that run against an archive directory."""

from pyspark.sql import DataFrame, SparkSession

from tallyway.plans.dimensions import build_region_authority_dimension
from tallyway.plans.facts import build_labelled_road_hours
from tallyway.reports import count_reports, coverage, star_reports, wear
from tallyway.reports.fact_totals import WideFacts
from tallyway.sources.archive import Archive
from tallyway.sources.catalog import Database


def pivot_facts_by_vehicle(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pivot the facts to one row per authority and year, with a column per vehicle type."""
    return star_reports.by_vehicle_type(_load_wide_facts(spark, sf_dir))


def traffic_rollup_by_region(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Roll up traffic by year, region and authority, with subtotals and a grand total."""
    return star_reports.regional_rollup(
        _load_wide_facts(spark, sf_dir), _load_geography(spark, sf_dir)
    )


def traffic_cube_by_weather(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build a traffic cube over weather, road category and vehicle type, with all subtotals."""
    return star_reports.weather_cube(_load_wide_facts(spark, sf_dir))


def weekly_traffic_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute mean traffic by day of week and hour for each vehicle type and road category."""
    return star_reports.weekly_profile(_load_wide_facts(spark, sf_dir))


def busiest_roads_per_region(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top ten road segments by mean hourly traffic for each region and year."""
    return star_reports.busiest_roads(
        _load_wide_facts(spark, sf_dir), _load_geography(spark, sf_dir)
    )


def vehicle_mix_by_region(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare each vehicle type's traffic share per region and year with the previous year."""
    return star_reports.vehicle_mix(
        _load_wide_facts(spark, sf_dir), _load_geography(spark, sf_dir)
    )


def pavement_wear_by_road(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the axle load from buses and lorries per road segment, for resurfacing plans."""
    return wear.pavement_wear(Archive(spark, sf_dir).counts())


def vehicle_km_by_authority(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute distance driven by all motor vehicles and heavy goods vehicles in counted hours."""
    return count_reports.vehicle_km(Archive(spark, sf_dir).counts())


def traffic_grid_map(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate traffic and heavy goods vehicle share by 10 km grid cell and year."""
    return count_reports.aggregate_by_grid_cell(Archive(spark, sf_dir).counts())


def flow_percentiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the exact median and upper percentiles of motor traffic by road category and hour."""
    return count_reports.compute_hourly_percentiles(Archive(spark, sf_dir).counts())


def approx_vehicle_percentiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute approximate percentiles of hourly counts per authority and vehicle type."""
    return count_reports.vehicle_percentiles(Archive(spark, sf_dir).counts())


def approx_heaviest_roads(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the road names that carry at least 0.5% of all counted traffic."""
    return count_reports.find_heavy_hitter_roads(Archive(spark, sf_dir).counts())


def approx_survey_coverage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Store HyperLogLog sketches and use them to estimate distinct count points and survey days."""
    archive = Archive(spark, sf_dir)
    sketch_table = Database.temporary(spark).table(coverage.COVERAGE_SKETCHES)
    sketch_table.append(coverage.build_coverage_sketches(archive.counts()))
    return coverage.estimate_coverage(sketch_table.read())


def _load_wide_facts(spark: SparkSession, sf_dir: str) -> WideFacts:
    archive = Archive(spark, sf_dir)
    return WideFacts(
        build_labelled_road_hours(archive.counts(), archive.weather_lines())
    )


def _load_geography(spark: SparkSession, sf_dir: str) -> DataFrame:
    archive = Archive(spark, sf_dir)
    return build_region_authority_dimension(archive.authorities(), archive.regions())
