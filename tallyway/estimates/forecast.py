"""Forecast hourly flows from historical counts.

Log flow is modelled as a calendar effect plus the level of its slot (a site and hour of day).
Levels use hierarchical shrinkage: a slot with little or no history is shrunk towards its site, the
site towards its count point, the point towards its road and the road towards its category, so
unseen count points also get a prediction.

Log flows are summed as fixed-point integers (millionths). Integer sums are order-independent, so
the same input gives bit-identical predictions.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, try_divide, when

from tallyway.flows.hourly import DAYTIME, SITE_DAY_KEYS, SITE_HOUR_KEYS, hourly_flows
from tallyway.operators.joins import join_null_safe
from tallyway.runtime.scratch import ScratchFolder
from tallyway.schemas import SITE_KEY

FIXED_POINT_SCALE = 1_000_000

# Hierarchy levels from coarse to fine. Maps the grouping column added at each level to its prior
# weight: the number of observations at which a group's mean and its parent are weighted equally.
LEVEL_PRIOR_WEIGHTS = {
    "road_category": 12,
    "road_name": 100,
    "count_point_id": 1,
    "direction_of_travel": 6,
    "hour": 0.5,
}

# Calendar feature -> (number of buckets, SQL expression for a flow's zero-based bucket).
CALENDAR_FEATURES = {
    "hour_of_week": (7 * 24, "weekday(count_day) * 24 + hour"),
    "month": (12, "month(count_day) - 1"),
}
CALENDAR_PRIOR_FLOWS = 5


def predict_flows(counts_df: DataFrame, cutoff_date: date) -> DataFrame:
    """Return hourly flows from `cutoff_date` on, with a `predicted_flow` trained on earlier days."""
    scratch = ScratchFolder.until_exit(counts_df.sparkSession)
    flows_df = scratch.keep(_add_log_flows(hourly_flows(counts_df), cutoff_date))
    flows_df = flows_df.withColumn("calendar", _fit_calendar_effect(flows_df))

    roads_df = counts_df.groupBy("count_point_id").agg(
        F.min("road_category").alias("road_category"),
        F.min("road_name").alias("road_name"),
    )
    slots_df, metrics = scratch.keep_measured(
        flows_df.groupBy(*SITE_HOUR_KEYS)
        .agg(
            expr("count(known) AS n"),
            expr("coalesce(sum(known - calendar), 0) AS total"),
        )
        .join(roads_df, "count_point_id"),
        level=expr("coalesce(try_divide(sum(total), sum(n)), 0)"),
    )
    prediction_sql = f"greatest(expm1((level + calendar) / {FIXED_POINT_SCALE}), 0) AS predicted_flow"
    holdout_df = flows_df.filter("known IS NULL").join(
        _estimate_slot_levels(slots_df, metrics["level"]), list(SITE_HOUR_KEYS)
    )
    return holdout_df.selectExpr(*SITE_DAY_KEYS, "hour", "flow", prediction_sql)


def _add_log_flows(flows_df: DataFrame, cutoff_date: date) -> DataFrame:
    """Add `known`, the log flow of training rows, and `lift`, its deviation from the site mean.

    The site mean uses only daytime hours, so that sites with 24-hour counts remain comparable.
    """
    log_flow = expr(f"CAST(log1p(flow) * {FIXED_POINT_SCALE} AS BIGINT)")
    daytime_log_flow = when(col("hour").between(DAYTIME[0], DAYTIME[-1]), col("known"))
    site_window = Window.partitionBy(*SITE_KEY)
    site_mean = try_divide(
        F.sum(daytime_log_flow).over(site_window),
        count(daytime_log_flow).over(site_window),
    )
    return flows_df.withColumn(
        "known", when(col("count_day") < cutoff_date, log_flow)
    ).withColumn("lift", col("known") - site_mean.cast("long"))


def _fit_calendar_effect(flows_df: DataFrame) -> Column:
    """Fit the calendar effects sequentially and return their sum as a column.

    Each effect is the shrunken mean of the residual lift after the previous effects. Fitting runs on
    the driver, over an aggregate with one row per bucket combination (at most 2016 rows).
    """
    bucket_cols = [
        expr(bucket_sql).alias(name)
        for name, (_, bucket_sql) in CALENDAR_FEATURES.items()
    ]
    agg_exprs = [count("lift").alias("n"), F.sum("lift").alias("total")]
    cells = [
        row.asDict()
        for row in flows_df.dropna().groupBy(*bucket_cols).agg(*agg_exprs).collect()
    ]
    terms = []
    for name, (num_buckets, bucket_sql) in CALENDAR_FEATURES.items():
        totals, weights = [0] * num_buckets, [CALENDAR_PRIOR_FLOWS] * num_buckets
        for cell in cells:
            totals[cell[name]] += cell["total"]
            weights[cell[name]] += cell["n"]
        effects = [total // weight for total, weight in zip(totals, weights)]
        for cell in cells:
            cell["total"] -= cell["n"] * effects[cell[name]]
        terms.append(f"array{tuple(effects)}[{bucket_sql}]")
    return expr(" + ".join(terms))


def _estimate_slot_levels(slots_df: DataFrame, global_mean: float) -> DataFrame:
    """Shrink each group's mean towards its parent's level, in `LEVEL_PRIOR_WEIGHTS` order."""
    keys: list[str] = []
    levels_df = None
    for column, prior_weight in LEVEL_PRIOR_WEIGHTS.items():
        groups_df = slots_df.groupBy(*keys, column).agg(
            F.sum("n").alias("n"), F.sum("total").alias("total")
        )
        if levels_df is None:
            groups_df = groups_df.withColumn("level", lit(global_mean))
        else:
            groups_df = join_null_safe(groups_df, levels_df, keys)
        keys = [*keys, column]
        levels_df = groups_df.selectExpr(
            *keys, f"(total + {prior_weight}D * level) / (n + {prior_weight}D) AS level"
        )
    return levels_df
