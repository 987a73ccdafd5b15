"""Source data archived as Parquet, with one `<table>.parquet` file or folder per table."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from tallyway import schemas
from tallyway.sources.input_folder import INPUT_KINDS, InputFolder, write_input_folder

ARCHIVE_TABLES = {
    "traffic_counts": schemas.COUNTS,
    "weather_lines": schemas.WEATHER_LINES,
    "local_authorities": schemas.AUTHORITIES,
    "traffic_regions": schemas.REGIONS,
    "count_file_lines": schemas.FILE_LINES,
    "count_revisions": schemas.REVISIONS,
    "late_weather_lines": schemas.WEATHER_LINES,
    "permanent_counts": schemas.PERMANENT_COUNTS,
}


@dataclass(frozen=True)
class Archive:
    """Reads the tables in an archive folder with explicit schemas."""

    spark: SparkSession
    folder: str
    check_columns: bool = False

    def counts(self) -> DataFrame:
        return self._read("traffic_counts")

    def weather_lines(self) -> DataFrame:
        return self._read("weather_lines")

    def authorities(self) -> DataFrame:
        return self._read("local_authorities")

    def regions(self) -> DataFrame:
        return self._read("traffic_regions")

    def count_file_lines(self) -> DataFrame:
        return self._read("count_file_lines")

    def revisions(self) -> DataFrame:
        return self._read("count_revisions")

    def late_weather_lines(self) -> DataFrame:
        return self._read("late_weather_lines")

    def permanent_counts(self) -> DataFrame:
        return self._read("permanent_counts")

    def lay_out(
        self, folder: str, kinds: Collection[str] = tuple(INPUT_KINDS)
    ) -> InputFolder:
        """Export the selected datasets to `folder` as raw input files.

        Raises if a table is missing a column, which would otherwise be exported as all nulls.
        """
        source = replace(self, check_columns=True)
        return write_input_folder(self.spark, source, folder, kinds)

    def _read(self, table: str) -> DataFrame:
        path = f"{self.folder}/{table}.parquet"
        schema = ARCHIVE_TABLES[table]
        if self.check_columns:
            schemas.require_columns(schema, self.spark.read.parquet(path).columns, path)
        return self.spark.read.schema(schema).parquet(path)
