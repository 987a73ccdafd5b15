"""Cleaning rules for count rows, limited to unambiguous repairs.

The load jobs compare strings exactly, so `n ` and `N` are different directions, and a lower-case
authority code matches no weather report. Apply these repairs first so that such rows match.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    expr,
    initcap,
    lit,
    lower,
    nullif,
    struct,
    translate,
    trim,
    upper,
    when,
    year,
)

from tallyway.functions.measures import row_sum, null_if_negative
from tallyway.functions.text import UNSIGNED_DECIMAL_PATTERN
from tallyway.schemas import (
    AUTHORITY,
    COUNT_COLUMNS,
    LENGTH_COLUMNS,
    TOTAL_COMPONENTS,
    VEHICLE_COLUMNS,
)

UPPER_CASE_CODES = ("direction_of_travel", AUTHORITY, "road_category")
ROAD_NAMES = ("road_name", "start_junction_road_name", "end_junction_road_name")

# A road name is either a class and a number, such as X3, or the placeholder for unnumbered roads.
ROAD_NUMBER_PATTERN = r"^[A-Za-z]{1,2}[0-9]+\z"
UNNUMBERED = "Unnumbered"


def standardise(counts_df: DataFrame) -> DataFrame:
    """Standardise each row and add `repairs`, a comma-separated list of applied rules or null."""
    rules = _build_repair_rules()
    for name, updates in rules.items():
        is_changed = ~struct(*updates).eqNullSafe(struct(*updates.values()))
        counts_df = counts_df.withColumns(
            updates | {f"_{name}": when(is_changed, name)}
        )
    applied_rules = concat_ws(",", *(f"_{name}" for name in rules))
    return counts_df.select(
        *COUNT_COLUMNS, nullif(applied_rules, lit("")).alias("repairs")
    )


def _build_repair_rules() -> dict[str, dict[str, Column]]:
    """Map each repair rule's name to its column updates, in the order the rules are applied."""
    code_updates = {name: upper(_trim_to_null(name)) for name in UPPER_CASE_CODES}
    adjusted_date = (
        "date_add(CAST(count_date AS DATE), CAST(floor(coalesce(hour, 0) / 24) AS INT))"
    )
    # An hour outside 0 to 23 is only plausible if it rolls over into the previous or next day.
    can_roll_over = "count_date IS NOT NULL AND hour BETWEEN -24 AND 47"
    return {
        "codes": code_updates | {"road_type": initcap(_trim_to_null("road_type"))},
        "names": {name: _normalise_road_name(name) for name in ROAD_NAMES},
        "time": {
            "count_date": expr(
                f"CAST(if({can_roll_over}, {adjusted_date}, CAST(count_date AS DATE)) AS TIMESTAMP_NTZ)"
            ),
            "hour": expr(f"if({can_roll_over}, pmod(hour, 24), hour)"),
        },
        "year": {"year": coalesce(year("count_date"), "year")},
        "lengths": {name: _normalise_decimal(name) for name in LENGTH_COLUMNS},
        "negative_counts": {
            name: null_if_negative(name)
            for name in (*VEHICLE_COLUMNS, *TOTAL_COMPONENTS)
        },
        "totals": {
            total: coalesce(total, row_sum(components).try_cast("int"))
            for total, components in TOTAL_COMPONENTS.items()
        },
    }


def _trim_to_null(column: str) -> Column:
    return nullif(trim(column), lit(""))


def _normalise_road_name(column: str) -> Column:
    """Upper-case road numbers and normalise the case of the `Unnumbered` placeholder.

    Free-text junction names keep their case, because the correct one cannot be inferred.
    """
    trimmed = _trim_to_null(column)
    road_number = when(trimmed.rlike(ROAD_NUMBER_PATTERN), upper(trimmed))
    return road_number.when(lower(trimmed) == UNNUMBERED.lower(), UNNUMBERED).otherwise(
        trimmed
    )


def _normalise_decimal(column: str) -> Column:
    """Convert decimal commas (`1,5` to `1.5`) and set invalid values, such as `n/a`, to null."""
    normalised = translate(trim(column), ",", ".")
    return when(normalised.rlike(rf"^{UNSIGNED_DECIMAL_PATTERN}\z"), normalised)
