"""Gap filling, outlier detection and stuck counter detection for the hourly series."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lead, lit, median

from tallyway.flows import hourly
from tallyway.flows.hourly import SITE_DAY_KEYS
from tallyway.operators.runs import find_runs
from tallyway.schemas import SITE_KEY

# Hours that fail this predicate can only form runs of length 1, so they are dropped before sorting.
_MAY_REPEAT = "hour IN (0, 23) OR flow IN (get(flows, hour - 1), get(flows, hour + 1))"


def interpolate_hours(counts: DataFrame) -> DataFrame:
    """Return every hour from a day's first flow to its last, with gaps linearly interpolated."""
    day_window = Window.partitionBy(*SITE_DAY_KEYS).orderBy("hour")
    segments = hourly.hourly_flows(counts).withColumns(
        {
            "span": coalesce(lead("hour").over(day_window) - col("hour"), lit(1)),
            "rise": coalesce(lead("flow").over(day_window) - col("flow"), lit(0)),
        }
    )
    return segments.selectExpr(
        "*", "explode(sequence(0, span - 1)) AS step"
    ).selectExpr(
        *SITE_DAY_KEYS,
        "hour + step AS hour",
        "flow + CAST(rise AS DOUBLE) * step / span AS flow",
        "step > 0 AS filled",
    )


def outliers(counts: DataFrame, spreads: float = 10, min_flows: int = 12) -> DataFrame:
    """Return flows more than `spreads` median absolute deviations (MAD) from their site's median.

    Sites with fewer than `min_flows` flows or a MAD of zero are skipped.
    """
    site_window = Window.partitionBy(*SITE_KEY)
    deviation = F.abs(col("flow") - col("median_flow"))
    return (
        hourly.hourly_flows(counts)
        .withColumns(
            {
                "median_flow": median("flow").over(site_window),
                "n": count("*").over(site_window),
            }
        )
        .withColumn("spread", median(deviation).over(site_window))
        .filter(f"n >= {min_flows} AND spread > 0")
        .filter(deviation > spreads * col("spread"))
        .drop("n")
    )


def stuck_runs(counts: DataFrame, min_hours: int = 4) -> DataFrame:
    """Return runs of at least `min_hours` consecutive hours with the same total at a site."""
    flows = hourly.hourly_flows(counts, _MAY_REPEAT if min_hours > 1 else "true")
    flows = flows.withColumn("number", hourly.epoch_hour())
    return (
        find_runs(flows, SITE_KEY, "number", "flow", max_step=1)
        .filter(f"run_points >= {min_hours}")
        .select(
            *SITE_KEY,
            *hourly.split_epoch_hour("run_start"),
            col("run_points").cast("int").alias("hours"),
            "flow",
        )
    )
