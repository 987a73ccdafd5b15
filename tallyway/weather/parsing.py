"""Parse free-text lines into weather reports.

The fields are at fixed positions, while the surrounding words vary. For example:

    Patrol log in district Z06000042 on 16/10/2019 at 08:34 gave the sky as: Steady rain
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, expr, lit
from pyspark.sql.types import LongType, StringType, StructType

from tallyway.functions.clock import DAY
from tallyway.functions.text import (
    parse_day_first_date,
    parse_seconds_of_day,
    trim_control_chars,
)
from tallyway.operators.reshape import with_columns_evaluated_once
from tallyway.runtime.scratch import ScratchFolder
from tallyway.schemas import fields
from tallyway.sources.catalog import TableSpec

# Zero-based positions of the report fields: three space-separated tokens and one
# colon-separated field (the first colon is part of the time).
AUTHORITY_TOKEN_INDEX = 4
DATE_TOKEN_INDEX = 6
TIME_TOKEN_INDEX = 8
DESCRIPTION_FIELD_INDEX = 2

REPORT_FIELDS = (
    fields(StringType(), "ons")
    + fields(LongType(), "weather_time")
    + fields(StringType(), "description")
)
REPORT_COLUMNS = tuple(field.name for field in REPORT_FIELDS)

WEATHER_QUARANTINE = TableSpec(
    "weather_quarantine",
    StructType(fields(StringType(), "value", "reason") + fields(LongType(), "copies")),
)

_REJECTION_REASON_SQL = """CASE
    WHEN _time_text IS NULL THEN 'too_short'
    WHEN _date IS NULL THEN 'bad_date'
    WHEN _seconds IS NULL THEN 'bad_time'
    WHEN description IS NULL THEN 'no_description'
END"""


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each line into report fields, with a rejection `reason` if it is malformed."""
    tokenised = lines.selectExpr(
        "value", f"split(value, ' ', {TIME_TOKEN_INDEX + 2}) AS _tokens"
    )
    colon_fields = f"split(value, ':', {DESCRIPTION_FIELD_INDEX + 2})"
    parsed = with_columns_evaluated_once(
        tokenised,
        {
            "ons": expr(f"get(_tokens, {AUTHORITY_TOKEN_INDEX})"),
            "description": expr(
                f"trim(get({colon_fields}, {DESCRIPTION_FIELD_INDEX}))"
            ),
            "_time_text": expr(f"get(_tokens, {TIME_TOKEN_INDEX})"),
            "_date": parse_day_first_date(f"get(_tokens, {DATE_TOKEN_INDEX})"),
            "_seconds": parse_seconds_of_day(f"get(_tokens, {TIME_TOKEN_INDEX})"),
        },
    )
    return parsed.selectExpr(
        "value",
        "ons",
        f"unix_date(_date) * {DAY}L + _seconds AS weather_time",
        "description",
        f"{_REJECTION_REASON_SQL} AS reason",
    )


def parse_reports(lines: DataFrame) -> DataFrame:
    """Return one report per well-formed line: authority code, UTC epoch seconds and description."""
    return parse_lines(lines).filter("reason IS NULL").select(*REPORT_COLUMNS)


def get_rejected_lines(lines: DataFrame) -> DataFrame:
    """Return each distinct malformed line with its rejection reason and occurrence count."""
    rejected = parse_lines(lines).filter("reason IS NOT NULL")
    return rejected.groupBy("value", "reason").agg(count("*").alias("copies"))


def dimension_description() -> Column:
    """Extract the weather dimension's description from any line: trimmed text after the last colon.

    Trailing colons are ignored. The result differs from the parsed report's description when that
    contains a colon or is padded with tabs; see `find_description_conflicts`.
    """
    stripped_line = "if(endswith(value, ':'), trim(TRAILING ':' FROM value), value)"
    return trim_control_chars(f"substring_index({stripped_line}, ':', -1)")


def get_distinct_descriptions(lines: DataFrame) -> DataFrame:
    """Return the distinct weather dimension descriptions in `lines`."""
    return lines.select(dimension_description().alias("description")).distinct()


def parse_reports_and_descriptions(
    scratch: ScratchFolder, lines: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Compute `parse_reports` and `get_distinct_descriptions` from a single materialised pass."""
    parsed = scratch.keep(
        parse_lines(lines).select(
            *REPORT_COLUMNS, "reason", dimension_description().alias("listed")
        )
    )
    reports = parsed.filter("reason IS NULL").select(*REPORT_COLUMNS)
    return reports, parsed.selectExpr("listed AS description").distinct()


def find_description_conflicts(lines: DataFrame) -> DataFrame:
    """Find descriptions that the fact load and the dimension load parse differently.

    `lost` is true when the report's description is missing from the dimension entirely, so the
    fact load cannot use those reports.
    """
    description_pairs = (
        parse_lines(lines)
        .filter("reason IS NULL")
        .select("description", dimension_description().alias("dimension_description"))
    )
    conflicts = (
        description_pairs.groupBy("description", "dimension_description")
        .agg(count("*").alias("reports"))
        .filter("description != dimension_description")
    )
    known_descriptions = get_distinct_descriptions(lines).withColumn("known", lit(True))
    return conflicts.join(known_descriptions, "description", "left").selectExpr(
        "description AS fact_description",
        "dimension_description",
        "reports",
        "known IS NULL AS lost",
    )
