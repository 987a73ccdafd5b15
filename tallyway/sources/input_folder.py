"""Read and write the raw input folder: three CSV datasets and the weather text file."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import compress
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr
from pyspark.sql.types import StringType, StructField, StructType

from tallyway import schemas
from tallyway.runtime.metrics import write_with_metrics
from tallyway.runtime.parallel import run_concurrently

# Input file name patterns. Each may also match a folder of part files.
COUNT_FILES = "mainData*.csv"
AUTHORITY_FILES = "authorities*.csv"
REGION_FILES = "regions*.csv"
REVISION_FILES = "revisions*.csv"
WEATHER_FILE = "weather.txt"

# The inputs of a full load, keyed by reader method name.
INPUT_KINDS = {
    "counts": COUNT_FILES,
    "weather_lines": WEATHER_FILE,
    "authorities": AUTHORITY_FILES,
    "regions": REGION_FILES,
}

CSV_KINDS = {
    "counts": COUNT_FILES,
    "authorities": AUTHORITY_FILES,
    "regions": REGION_FILES,
    "revisions": REVISION_FILES,
}

# Maximum rows per output CSV file. Multiline CSV is not splittable, so one task reads each file.
ROWS_PER_FILE = 1_000_000

_CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

_FAST_GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}

# With Spark's default `nullValue`, a quoted empty string is read as null. Using a Unicode
# noncharacter instead keeps empty strings distinct from unquoted empty fields.
_NULL_MARKER = "\ufdd0"


class InputSource(Protocol):
    """The input interface for load jobs, implemented by `InputFolder` and `Archive`."""

    def counts(self) -> DataFrame: ...

    def weather_lines(self) -> DataFrame: ...

    def authorities(self) -> DataFrame: ...

    def regions(self) -> DataFrame: ...


@dataclass(frozen=True)
class InputFolder:
    """Reads raw input files with explicit schemas, avoiding a schema inference pass.

    CSV columns are resolved by header name, so they may be in any order and extra columns are
    ignored, but all files of a dataset must have the same header. A missing column fails the read;
    a value that cannot be parsed as its type becomes null. `multiline` lists the datasets, such as
    "counts", whose quoted values contain line breaks; their files are not splittable.
    """

    spark: SparkSession
    folder: str
    multiline: Collection[str] = ()

    def counts(self) -> DataFrame:
        return self._counts

    def weather_lines(self) -> DataFrame:
        return self.spark.read.text(f"{self.folder}/{WEATHER_FILE}")

    def authorities(self) -> DataFrame:
        return self._read_csv("authorities", schemas.AUTHORITIES)

    def regions(self) -> DataFrame:
        return self._read_csv("regions", schemas.REGIONS)

    def revisions(self) -> DataFrame:
        return self._read_csv("revisions", schemas.REVISIONS)

    def require_counts(self) -> None:
        """Raise unless the folder contains count files with all required columns."""
        self.counts()

    @cached_property
    def _counts(self) -> DataFrame:
        """Read the counts, listing files once so dimension and fact loads see the same input."""
        return self._read_csv("counts", schemas.COUNTS)

    def _read_csv(self, kind: str, schema: StructType) -> DataFrame:
        path = f"{self.folder}/{CSV_KINDS[kind]}"
        options = csv_read_options(kind in self.multiline)
        header = self.spark.read.options(**options).csv(path).columns
        source_columns = {name.lower(): name for name in header}
        schemas.require_columns(schema, source_columns, path)

        column_types = {source_columns[field.name]: field.dataType for field in schema}
        file_schema = StructType(
            [StructField(name, column_types.get(name, StringType())) for name in header]
        )
        df = self.spark.read.options(**options).schema(file_schema).csv(path)
        return df.selectExpr(
            *(f"{source_columns[name]} AS {name}" for name in schema.names)
        )


def csv_read_options(multiline: bool = False) -> dict[str, object]:
    """Return the CSV reader options. Each file's header is validated against the schema."""
    return _CSV_DIALECT | {
        "enforceSchema": False,
        "nullValue": _NULL_MARKER,
        "multiLine": multiline,
    }


def write_csv(
    df: DataFrame, path: str, rows_per_file: int = ROWS_PER_FILE, gzipped: bool = False
) -> bool:
    """Write `df` as CSV that round-trips, and return whether reading it requires `multiLine`."""
    string_columns = [name for name, sql_type in df.dtypes if sql_type == "string"]
    concat_expr = f"concat_ws('', {', '.join(string_columns)})"
    multiline_count = expr(
        rf"count_if(contains({concat_expr}, '\n') OR contains({concat_expr}, '\r'))"
    )
    # Cast to string to preserve microseconds, which the writer's default timestamp format drops.
    timestamp_columns = [
        name for name, sql_type in df.dtypes if sql_type == "timestamp_ntz"
    ]
    df = df.withColumns({name: col(name).cast("string") for name in timestamp_columns})
    options = (
        _CSV_DIALECT
        | {"maxRecordsPerFile": rows_per_file}
        | (_FAST_GZIP_OPTIONS if gzipped else {})
    )
    metrics = write_with_metrics(
        lambda output_df: output_df.write.options(**options).csv(path),
        df,
        {"broken": multiline_count},
    )
    return metrics["broken"] > 0


def write_input_folder(
    spark: SparkSession,
    source: InputSource,
    folder: str,
    kinds: Collection[str] = tuple(INPUT_KINDS),
) -> InputFolder:
    """Export the selected datasets of `source` as raw input files, e.g. to reload an archive."""

    def write_dataset(kind: str) -> bool:
        df = getattr(source, kind)()
        path = f"{folder}/{INPUT_KINDS[kind].replace('*', '')}"
        if path.endswith(".csv"):
            return write_csv(df, path)
        df.write.text(path)
        return False

    if unknown_kinds := set(kinds) - set(INPUT_KINDS):
        raise ValueError(f"unknown inputs: {sorted(unknown_kinds)}")
    multiline_flags = run_concurrently(
        spark, *(partial(write_dataset, kind) for kind in kinds)
    )
    return InputFolder(spark, folder, multiline=tuple(compress(kinds, multiline_flags)))
