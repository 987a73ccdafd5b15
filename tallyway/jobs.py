"""Scheduled jobs that run against a persistent warehouse, exposed through `tallyway.cli`."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tallyway.plans import audit
from tallyway.plans.dimensions import KeyStrategy
from tallyway.plans.facts import LOADED_COLUMNS, FactRules
from tallyway.plans.incremental import Added, StarUpdate
from tallyway.plans.load import StarLoad
from tallyway.plans.sources import FactSources
from tallyway.plans.star import STAR_TABLES, Star
from tallyway.quality import count_files, validation
from tallyway.reports import star_reports, wear
from tallyway.reports.fact_totals import StoredFacts
from tallyway.runtime.scratch import ScratchFolder
from tallyway.sources.catalog import Table
from tallyway.sources.file_lines import read_files
from tallyway.sources.input_folder import COUNT_FILES, InputFolder
from tallyway.streaming import counts, weather
from tallyway.streaming.inbox import LandingZone
from tallyway.streaming.revisions import MonthlyTotals
from tallyway.streaming.sink import Sink

STAR_AUDITS = {"tables": audit.table_summary, "references": audit.key_usage}
FACT_REPORTS = {
    "vehicle-types": star_reports.by_vehicle_type,
    "weather-cube": star_reports.weather_cube,
    "weekly-profile": star_reports.weekly_profile,
}
REGIONAL_REPORTS = {
    "regional-rollup": star_reports.regional_rollup,
    "busiest-roads": star_reports.busiest_roads,
    "vehicle-mix": star_reports.vehicle_mix,
}
COUNT_REPORTS = {"pavement-wear": wear.pavement_wear}
REPORTS = (*STAR_AUDITS, *COUNT_REPORTS, *FACT_REPORTS, *REGIONAL_REPORTS)
STREAMS = (
    "ingest",
    "facts",
    "sliding-totals",
    "matches",
    "latest-weather",
    "monthly-totals",
)


@dataclass(frozen=True)
class FolderJobs:
    """Jobs that load an input folder into the star schema's database."""

    star: Star
    inputs: InputFolder
    rules: FactRules = FactRules()
    keys: KeyStrategy = KeyStrategy.SEQUENCE

    def load(self, tables: Collection[str] = ()) -> None:
        """Append to the given tables, or rebuild and load the whole star schema if none are given."""
        specs = {spec.name: spec for spec in STAR_TABLES}
        if unknown := set(tables) - set(specs):
            raise ValueError(f"unknown tables: {sorted(unknown)}")
        if tables:
            self._full_load().run(*(specs[name] for name in tables))
        else:
            self._full_load().run_all()

    def resume(self) -> list[str]:
        """Resume an interrupted full load and return the names of the tables it loaded."""
        return self._full_load().resume()

    def deliver(self) -> Added:
        """Incrementally load the folder's weather and counts. The result matches a full load."""
        with ScratchFolder(self.star.spark) as scratch:
            parsed = scratch.keep(
                self.inputs.counts().select("count_point_id", *LOADED_COLUMNS)
            )
            return self._with_weather().add_delivery(parsed)

    def deliver_raw(self) -> Added:
        """Load the valid lines of the folder's count files and quarantine the rest."""
        update = StarUpdate.open(self.star, self.keys)
        self.inputs.require_counts()
        with ScratchFolder(self.star.spark) as scratch:
            return update.add_count_lines(
                read_files(scratch, self.inputs.folder, COUNT_FILES)
            )

    def revise(self) -> DataFrame:
        """Apply the folder's revisions to all previously loaded counts and return the changes."""
        update = StarUpdate.open(self.star, self.keys)
        return self.star.labelled(update.apply_revisions(self.inputs.revisions()))

    def add_weather(self) -> None:
        """Recompute weather matches for the stored counts affected by the folder's weather lines."""
        StarUpdate.open(self.star, self.keys).add_weather(self.inputs.weather_lines())

    def ingest(self) -> Table:
        """Validate the raw count files line by line and return the table of accepted rows."""
        with ScratchFolder(self.star.spark) as scratch:
            lines = read_files(scratch, self.inputs.folder, COUNT_FILES)
            return count_files.ingest(self.star.database, lines)

    def validate(self) -> DataFrame:
        """Split counts into clean and quarantined rows and return the violation count per rule."""
        _, quarantined = validation.validate(
            self.star.database, self.inputs.counts(), self.inputs.authorities()
        )
        return (
            quarantined.read()
            .selectExpr("explode(rules) AS rule")
            .groupBy("rule")
            .count()
        )

    def stream(self, name: str, interval: str | None = None) -> list[StreamingQuery]:
        """Start one of `STREAMS` on the files that land in the folder; see `Sink` for `interval`.

        `facts` first loads a snapshot of the folder's weather at startup. `monthly-totals`
        bootstraps from the folder's counts on its first run only, then applies incoming revisions.
        """
        sink = Sink(self.star.database, interval)
        landing_zone = LandingZone(
            self.star.spark, self.inputs.folder, self.inputs.multiline
        )
        match name:
            case "ingest":
                return counts.ingest_distinct(sink, landing_zone.counts())
            case "facts":
                return counts.maintain_facts(
                    sink, landing_zone.counts(), self._with_weather()
                )
            case "sliding-totals":
                return counts.maintain_sliding_totals(sink, landing_zone.counts())
            case "matches":
                return weather.maintain_matches(
                    sink, landing_zone.counts(), landing_zone.weather_lines()
                )
            case "latest-weather":
                return weather.maintain_latest_weather(
                    sink, landing_zone.weather_lines()
                )
            case "monthly-totals":
                totals = MonthlyTotals(sink)
                totals.open(self.inputs.counts())
                return totals.follow(landing_zone.revisions())
        raise ValueError(f"unknown stream: {name}")

    def _full_load(self) -> StarLoad:
        return StarLoad(self.star, self.inputs, self.rules, self.keys, updatable=True)

    def _with_weather(self) -> StarUpdate:
        return StarUpdate.prepare(
            self.star, self.inputs.weather_lines(), self.rules, self.keys
        )


def report(star: Star, name: str) -> DataFrame:
    """Build one of `REPORTS` from the stored tables."""
    if name in STAR_AUDITS:
        return STAR_AUDITS[name](star)
    if name in COUNT_REPORTS:
        return COUNT_REPORTS[name](FactSources(star.database).current_counts())
    if name in FACT_REPORTS:
        return FACT_REPORTS[name](StoredFacts(star))
    return REGIONAL_REPORTS[name](StoredFacts(star), star.geography.read())
