"""Streaming file sources for a landing folder."""

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from tallyway.schemas import COUNTS, REVISIONS
from tallyway.sources.input_folder import CSV_KINDS, csv_read_options

WEATHER_FILES = "weather*.txt"


@dataclass(frozen=True)
class LandingZone:
    """Streams files that are moved into a folder once complete.

    CSV columns must be in schema order. `bytes_per_batch` spreads a backlog over several
    micro-batches without skipping files. `multiline` works as in `InputFolder`. Set `gzipped` if
    the CSV files arrive compressed as `*.csv.gz`.
    """

    spark: SparkSession
    folder: str
    multiline: Collection[str] = ()
    bytes_per_batch: int = 64 * 2**30
    gzipped: bool = False

    def counts(self) -> DataFrame:
        return self._csv("counts", COUNTS)

    def revisions(self) -> DataFrame:
        return self._csv("revisions", REVISIONS)

    def weather_lines(self) -> DataFrame:
        return self._reader(WEATHER_FILES).text(self.folder)

    def parquet(self, schema: StructType) -> DataFrame:
        return self._reader("*.parquet").schema(schema).parquet(self.folder)

    def _csv(self, kind: str, schema: StructType) -> DataFrame:
        options = csv_read_options(kind in self.multiline)
        pattern = CSV_KINDS[kind] + (".gz" if self.gzipped else "")
        return self._reader(pattern).options(**options).schema(schema).csv(self.folder)

    def _reader(self, pattern: str) -> DataStreamReader:
        return self.spark.readStream.options(
            pathGlobFilter=pattern,
            maxBytesPerTrigger=self.bytes_per_batch,
            maxFileAge="36500d",
        )
