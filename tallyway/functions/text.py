r"""Strict parsers for untrusted text. Malformed input returns null instead of raising an error.

Arguments are column names or SQL expressions. Patterns end in `\z`, because `$` would also accept
a trailing line separator.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr

INTEGER_PATTERN = "[+-]?[0-9]+"
UNSIGNED_DECIMAL_PATTERN = "[0-9]+([.][0-9]+)?"
DECIMAL_PATTERN = f"[+-]?{UNSIGNED_DECIMAL_PATTERN}"
HOUR_MINUTE_PATTERN = "([01][0-9]|2[0-3]):[0-5][0-9]"
TIMESTAMP_PATTERN = (
    f"[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}( {HOUR_MINUTE_PATTERN}:[0-5][0-9])?"
)

PATTERNS_BY_TYPE = {
    "int": INTEGER_PATTERN,
    "bigint": INTEGER_PATTERN,
    "double": DECIMAL_PATTERN,
    "timestamp_ntz": TIMESTAMP_PATTERN,
}


def strict_cast(text: str, sql_type: str, pattern: str | None = None) -> Column:
    """Cast `text` to `sql_type` if it fully matches `pattern` (default: from `PATTERNS_BY_TYPE`).

    Spark's built-in cast also accepts padded text, exponents and partial dates.
    """
    pattern = pattern or PATTERNS_BY_TYPE[sql_type]
    return expr(
        rf"if({text} RLIKE r'^{pattern}\z', try_cast({text} AS {sql_type}), NULL)"
    )


def parse_day_first_date(text: str) -> Column:
    """Parse a valid, zero-padded dd/MM/yyyy string as a date."""
    iso_date = f"concat_ws('-', substr({text}, 7, 4), substr({text}, 4, 2), substr({text}, 1, 2))"
    pattern = "[0-9]{2}/[0-9]{2}/[0-9]{4}"
    return expr(
        rf"CASE WHEN {text} RLIKE r'^{pattern}\z' THEN try_cast({iso_date} AS DATE) END"
    )


def parse_seconds_of_day(text: str) -> Column:
    """Parse a zero-padded HH:mm string (00:00 to 23:59) as seconds since midnight."""
    hours, minutes = (
        f"try_cast(substr({text}, {start}, 2) AS INT)" for start in (1, 4)
    )
    return expr(
        rf"CASE WHEN {text} RLIKE r'^{HOUR_MINUTE_PATTERN}\z' THEN {hours} * 3600 + {minutes} * 60 END"
    )


def trim_control_chars(text: str) -> Column:
    """Strip leading and trailing characters up to U+0020, including tabs but not no-break spaces.

    Nearly all padding is spaces, so the regex only runs when a plain `trim` is not enough.
    """
    trimmed = f"trim({text})"
    padding_pattern = r"^[\x00-\x20]++|(?<![\x00-\x20])[\x00-\x20]++\z"
    return expr(
        f"CASE WHEN {trimmed} > ' ' AND substr({trimmed}, -1) > ' ' THEN {trimmed}"
        f" ELSE regexp_replace({trimmed}, r'{padding_pattern}', '') END"
    )
