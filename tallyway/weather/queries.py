"""Entry points that run the weather jobs against an archive directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tallyway.sources.archive import Archive
from tallyway.sources.catalog import Database
from tallyway.weather import borrowing, conditions, effects, matching, parsing, timeline


def parse_weather_reports(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the authority, time and description of every well-formed weather line."""
    return parsing.parse_reports(Archive(spark, sf_dir).weather_lines())


def quarantine_weather_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quarantine malformed weather lines with a rejection reason so they do not fail a load."""
    archive = Archive(spark, sf_dir)
    quarantine = Database.temporary(spark).table(parsing.WEATHER_QUARANTINE)
    quarantine.append(parsing.get_rejected_lines(archive.weather_lines()))
    return quarantine.read()


def weather_description_conflicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find descriptions parsed differently by the fact and dimension loads.

    Those missing from the dimension are flagged as `lost`.
    """
    return parsing.find_description_conflicts(Archive(spark, sf_dir).weather_lines())


def conform_weather_descriptions(
    spark: SparkSession, sf_dir: str, percent: float = 1
) -> DataFrame:
    """Map each description variant in the weather dimension to a common condition."""
    return conditions.conform_descriptions(
        Archive(spark, sf_dir).weather_lines(), percent
    )


def nearest_weather_per_count(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each count row with its authority's nearest report within a day and the time gap."""
    matched = matching.join_nearest_weather(*_load_counts_and_reports(spark, sf_dir))
    return matched.withColumn("gap_seconds", expr("abs(count_time - weather_time)"))


def prior_weather_per_count(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Join each count row to the latest report as of its count time, if less than a day old."""
    return matching.join_nearest_weather(
        *_load_counts_and_reports(spark, sf_dir), past_only=True
    )


def weather_within_a_day(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the report count and most frequent description within a day of each counted hour."""
    return timeline.summarise_surrounding_weather(
        *_load_counts_and_reports(spark, sf_dir)
    )


def weather_tolerance_coverage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return how many counts per authority would match a report at each candidate tolerance."""
    return matching.compute_tolerance_coverage(*_load_counts_and_reports(spark, sf_dir))


def weather_spells(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sessionise each authority's reports into periods of unchanged weather."""
    return timeline.sessionise_reports(parse_weather_reports(spark, sf_dir))


def weather_outages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find reporting gaps that leave counts unmatched, with the number of counts each affects."""
    return timeline.find_outages(*_load_counts_and_reports(spark, sf_dir))


def borrow_regional_weather(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Match counted hours without weather to the nearest report from elsewhere in their region."""
    authorities = Archive(spark, sf_dir).authorities()
    return borrowing.match_regional_fallback(
        *_load_counts_and_reports(spark, sf_dir), authorities
    )


def weather_effect_on_traffic(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare observed traffic with its baseline for each weather description and vehicle type."""
    return effects.compute_weather_effects(*_load_counts_and_reports(spark, sf_dir))


def rematch_late_weather(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Store each counted hour's match, merge in late reports, and return the hours that changed."""
    archive = Archive(spark, sf_dir)
    matches_table = Database.temporary(spark).table(matching.WEATHER_MATCHES)
    matching.store_matches(matches_table, *_load_counts_and_reports(spark, sf_dir))
    return matching.rematch_late_reports(
        matches_table, parsing.parse_reports(archive.late_weather_lines())
    )


def _load_counts_and_reports(
    spark: SparkSession, sf_dir: str
) -> tuple[DataFrame, DataFrame]:
    return Archive(spark, sf_dir).counts(), parse_weather_reports(spark, sf_dir)
