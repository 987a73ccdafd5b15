"""Builders for small test inputs. All places, codes and reports are synthetic."""

from collections import Counter
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime

import pyarrow as pa
from pyspark import Accumulator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyway import schemas
from tallyway.schemas import AUTHORITY, VEHICLE_COLUMNS

# Default date (a Tuesday) and hour for rows built by `count`.
DAY = datetime(2021, 6, 15)
EIGHT_AM = DAY.replace(hour=8)


def to_epoch_seconds(timestamp: datetime) -> int:
    return int(timestamp.replace(tzinfo=UTC).timestamp())


def count(authority: str | None = "Z1", **overrides) -> dict:
    """Build a valid traffic count row in which the nth vehicle type has a count of n."""
    return {
        "count_point_id": 1,
        "direction_of_travel": "N",
        "year": DAY.year,
        "count_date": DAY,
        "hour": EIGHT_AM.hour,
        AUTHORITY: authority,
        "road_name": "X1",
        "road_category": "TM",
        "road_type": "Major",
        "start_junction_road_name": "P1",
        "end_junction_road_name": "P2",
        "easting": "1000",
        "northing": "2000",
        "latitude": "50.1",
        "longitude": "-20.2",
        "link_length_km": "1.6",
        "link_length_miles": "1.0",
        **{name: i for i, name in enumerate(VEHICLE_COLUMNS, 1)},
        "all_hgvs": 51,
        "all_motor_vehicles": 65,
    } | overrides


def make_revision(
    revision_id: int, received_day: int = 1, withdrawn: bool = False, **overrides
) -> dict:
    metadata = {
        "revision_id": revision_id,
        "received_at": datetime(2024, 1, received_day),
        "withdrawn": withdrawn,
    }
    return metadata | count(**overrides)


def report(
    timestamp: datetime = EIGHT_AM, description: str = "Rain", authority: str = "Z1"
) -> str:
    return f"Patrol log in district {authority} on {timestamp:%d/%m/%Y at %H:%M} gave: {description}"


def to_csv_line(values: Iterable) -> str:
    def format_field(value) -> str:
        text = "" if value is None else str(value)
        needs_quotes = value == "" or any(char in text for char in ',"\r\n')
        return '"' + text.replace('"', '""') + '"' if needs_quotes else text

    return ",".join(map(format_field, values))


def to_csv_text(rows: Sequence[dict]) -> str:
    lines = [rows[0].keys(), *(row.values() for row in rows)]
    return "".join(f"{to_csv_line(line)}\n" for line in lines)


def to_arrow_table(rows: Iterable, schema: StructType) -> pa.Table:
    """Build an Arrow table from dicts, tuples or, for a single-column schema, scalars."""

    def to_record(row) -> dict:
        if isinstance(row, dict):
            return row
        return dict(
            zip(schema.names, row if isinstance(row, tuple) else (row,), strict=True)
        )

    return pa.Table.from_pylist(
        [to_record(row) for row in rows], to_arrow_schema(schema)
    )


def make_df(spark: SparkSession, rows: Iterable, schema: StructType | str) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(to_arrow_table(rows, schema), schema)


def to_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect the rows into a Counter of tuples for order-independent comparison."""
    return Counter(
        tuple(row) for row in (df.select(*columns) if columns else df).collect()
    )


def with_read_counter(df: DataFrame) -> tuple[DataFrame, Accumulator]:
    """Return an equivalent DataFrame and an accumulator that counts the rows read from it."""
    rows_read = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    return df.mapInArrow(count_rows, df.schema), rows_read


@dataclass
class InMemoryInputs:
    """In-memory source data for warehouse loads."""

    spark: SparkSession
    count_rows: Sequence[dict] = (count(),)
    lines: Sequence[str] = (report(),)

    def counts(self) -> DataFrame:
        return make_df(self.spark, self.count_rows, schemas.COUNTS)

    def weather_lines(self) -> DataFrame:
        return make_df(self.spark, self.lines, schemas.WEATHER_LINES)

    def authorities(self) -> DataFrame:
        return make_df(self.spark, [("Z1", "1", "Ashmere", "R1")], schemas.AUTHORITIES)

    def regions(self) -> DataFrame:
        return make_df(self.spark, [("1", "North", "R1")], schemas.REGIONS)
