"""Map the long tail of weather descriptions to a small set of common conditions."""

from decimal import Decimal
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit, when

from tallyway.runtime.scratch import ScratchFolder
from tallyway.weather.parsing import dimension_description


def conform_descriptions(lines: DataFrame, percent: float = 1) -> DataFrame:
    """Return each weather dimension description with its `lines` count and `weather_condition`.

    Descriptions are normalised to lowercase tokens of ASCII letters and digits. A normalised form
    that accounts for at least `percent` percent of all lines is a condition, so there are at most
    100 / `percent` conditions. A description maps to the condition it contains as consecutive
    tokens, or null if there is none. Multiple matches are ranked by most tokens, then most lines,
    then lexicographic order.
    """
    if percent <= 0:
        raise ValueError("a condition must hold a positive share of the lines")
    normalised_form = expr(
        "lower(trim(regexp_replace(description, '[^A-Za-z0-9]+', ' ')))"
    )
    line_counts = lines.groupBy(dimension_description().alias("description")).agg(
        count("*").alias("lines")
    )
    descriptions, metrics = ScratchFolder.until_exit(lines.sparkSession).keep_measured(
        line_counts.withColumn("form", normalised_form),
        total=expr("coalesce(sum(lines), 0)"),
    )
    min_lines = ceil(Decimal(str(percent)) * metrics["total"] / 100)
    form_counts = (
        descriptions.filter("form != ''")
        .groupBy("form")
        .agg(F.sum("lines").alias("lines"))
    )
    common_forms = form_counts.filter(col("lines") >= min_lines).collect()
    common_forms.sort(key=lambda row: (-row.form.count(" "), -row.lines, row.form))

    padded_form = expr("concat(' ', form, ' ')")
    match_exprs = (
        when(padded_form.contains(f" {row.form} "), row.form) for row in common_forms
    )
    condition = coalesce(*match_exprs, lit(None).cast("string"))
    return descriptions.select(
        "description", "lines", condition.alias("weather_condition")
    )
