"""Estimate annual average daily flow (AADF): the mean vehicles per day at a count point in a year.

1. Expand each counted day to 24 hours using per-vehicle-type hour shares, estimated from days with
   full 24-hour coverage.
2. Deseasonalise by dividing by month and day-of-week factors, estimated from sites counted on
   multiple days.
3. Average each site's days within a year to get its annual flow.
4. Extrapolate years without a count from the site's nearest counted year, using the regional growth
   of that vehicle type. Growth is estimated from sites counted in two consecutive years.
5. Sum the directions of each count point. A direction is extrapolated only to complete the pair of
   opposite directions counted nearest in time. A point with no valid count for a vehicle type falls
   back to the regional mean, then to the national mean.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    collect_list,
    count,
    desc,
    exp,
    explode,
    expr,
    first,
    lag,
    lit,
    row_number,
    struct,
    translate,
    trim,
    upper,
    year,
)

from tallyway.flows.hourly import HAS_SITE_AND_HOUR, HOURS, SITE_DAY_KEYS
from tallyway.functions.measures import null_if_negative
from tallyway.operators.joins import join_null_safe, look_up
from tallyway.operators.ranking import first_per_group
from tallyway.operators.reshape import unpivot_measures
from tallyway.operators.sieve import BloomFilter
from tallyway.runtime.parallel import run_concurrently
from tallyway.runtime.scratch import ScratchFolder
from tallyway.runtime.sizing import small_tasks
from tallyway.schemas import AUTHORITY, SITE_KEY, VEHICLE_COLUMNS

# Shrinkage weights: the sample size at which an estimate and its coarser prior are weighted equally.
PRIOR_VEHICLES_FOR_HOUR_SHARES = 200
PRIOR_DAYS_FOR_SEASONS = 5
PRIOR_SITES_FOR_GROWTH = 30

# Seasonal dimension -> (number of buckets, SQL expression for a day's bucket).
SEASONAL_DIMENSIONS = {
    "month": (12, "month(count_day)"),
    "weekday": (7, "weekday(count_day)"),
}

_VEHICLE_TYPE_COL = "vehicle_type"
_REGION_COL = "region_ons_code"


def estimate_annual_daily_flows(
    counts_df: DataFrame,
    authorities_df: DataFrame,
    first_year: int | None = None,
    last_year: int | None = None,
) -> DataFrame:
    """Estimate `annual_daily_flow` for every count point, vehicle type and year in a range.

    The range defaults to the first through the last year with any counts. `days_counted` is the
    maximum number of days counted in any one direction that year. `method` is `counted`, `grown` if
    a direction was extrapolated from another year, or `typical` for the fallback mean (step 5).
    """
    spark = counts_df.sparkSession
    scratch = ScratchFolder.until_exit(spark)
    with small_tasks(spark):
        points_df, (daily_df, metrics) = run_concurrently(
            spark,
            lambda: scratch.keep(_get_point_regions(counts_df, authorities_df)),
            lambda: scratch.keep_measured(
                _estimate_full_day_flows(scratch, counts_df),
                years=expr("collect_set(year(count_day))"),
            ),
        )
        site_flows_df = scratch.keep(
            look_up(
                _compute_deseasonalised_site_flows(daily_df),
                points_df,
                ["count_point_id"],
            )
        )
    first_year = min(metrics["years"], default=1) if first_year is None else first_year
    last_year = max(metrics["years"], default=0) if last_year is None else last_year
    # Include counted years outside the requested range, since growth is chained through them too.
    years = lit(sorted({*metrics["years"], *range(first_year, last_year + 1)})).cast(
        "array<int>"
    )
    grid_df = points_df.withColumn("year", explode(years)).withColumn(
        _VEHICLE_TYPE_COL, explode(lit(list(VEHICLE_COLUMNS)))
    )
    growth_index_df = _compute_growth_index(
        site_flows_df, grid_df.drop("count_point_id").distinct()
    )
    with small_tasks(spark):
        point_flows_df = scratch.keep(
            _extrapolate_point_flows(site_flows_df, growth_index_df)
        )

    regional_keys = [_REGION_COL, "year", _VEHICLE_TYPE_COL]
    national_keys = ["year", _VEHICLE_TYPE_COL]
    result_df = grid_df.join(
        point_flows_df.drop(_REGION_COL), ["count_point_id", *national_keys], "left"
    )
    for name, keys in (("regional", regional_keys), ("national", national_keys)):
        means_df = point_flows_df.groupBy(*keys).agg(avg("flow").alias(name))
        result_df = join_null_safe(result_df, means_df, keys, "left")
    return result_df.filter(col("year").between(first_year, last_year)).selectExpr(
        "count_point_id",
        "year",
        _VEHICLE_TYPE_COL,
        "coalesce(flow, regional, national, 0) AS annual_daily_flow",
        "coalesce(days_counted, 0) AS days_counted",
        "if(flow IS NULL, 'typical', if(grown, 'grown', 'counted')) AS method",
    )


def _get_point_regions(counts_df: DataFrame, authorities_df: DataFrame) -> DataFrame:
    """Map each count point to the region of its most frequent local authority."""
    authority_counts_df = counts_df.groupBy("count_point_id", AUTHORITY).agg(
        count(AUTHORITY).alias("votes")
    )
    regions_df = authorities_df.groupBy(
        col("local_authority_ons_code").alias(AUTHORITY)
    ).agg(F.min(_REGION_COL).alias(_REGION_COL))
    top_authority_df = first_per_group(
        authority_counts_df, ["count_point_id"], [desc("votes"), AUTHORITY]
    )
    return join_null_safe(top_authority_df, regions_df, [AUTHORITY], "left").select(
        "count_point_id", _REGION_COL
    )


def _average_hourly_counts(counts_df: DataFrame) -> DataFrame:
    """Average the valid counts per site, day and hour, shuffling only candidate duplicates.

    Directions are normalised first; otherwise `n` and `N` would be summed as separate directions.
    """
    keys = (*SITE_DAY_KEYS, "hour")
    cleaned_df = (
        counts_df.filter(HAS_SITE_AND_HOUR)
        .withColumn("direction_of_travel", upper(trim("direction_of_travel")))
        .withColumn("count_day", col("count_date").cast("date"))
        .select(
            *keys,
            *(
                null_if_negative(name).cast("double").alias(name)
                for name in VEHICLE_COLUMNS
            ),
        )
    )
    bloom_filter = BloomFilter.of_repeats(cleaned_df, keys)
    mean_exprs = (avg(name).alias(name) for name in VEHICLE_COLUMNS)
    return bloom_filter.rest(cleaned_df).unionByName(
        bloom_filter.suspects(cleaned_df).groupBy(*keys).agg(*mean_exprs)
    )


def _estimate_full_day_flows(scratch: ScratchFolder, counts_df: DataFrame) -> DataFrame:
    """Estimate the 24-hour `flow` per site, day and vehicle type."""
    hourly_df = scratch.keep(_average_hourly_counts(counts_df))
    full_day_exprs = (
        expr(
            f"try_divide(sum({name}), sum(nvl2({name}, share_of.{name}, 0))) AS {name}"
        )
        for name in VEHICLE_COLUMNS
    )
    daily_df = (
        hourly_df.join(broadcast(_compute_hour_shares(hourly_df)), "hour")
        .groupBy(*SITE_DAY_KEYS)
        .agg(*full_day_exprs)
    )
    return unpivot_measures(daily_df, SITE_DAY_KEYS, value="flow").dropna(subset="flow")


def _compute_hour_shares(hourly_df: DataFrame) -> DataFrame:
    """Return one row per hour with a `share_of` struct of its daily share per vehicle type.

    The overall hourly means act as a prior, which dominates when few days have 24-hour coverage.
    """
    full_days_df = (
        hourly_df.groupBy(*SITE_DAY_KEYS).count().filter(f"count = {len(HOURS)}")
    )
    candidates_df = BloomFilter.of(full_days_df.select(*SITE_DAY_KEYS)).suspects(
        hourly_df
    )
    full_day_hours_df = look_up(candidates_df, full_days_df, SITE_DAY_KEYS)
    mean_template = "nvl(avg({0}) FILTER (WHERE count IS NULL), 0) + 1E-6 AS mean_{0}"
    hour_totals_df = (
        hourly_df.unionByName(full_day_hours_df, allowMissingColumns=True)
        .groupBy("hour")
        .agg(
            *(
                expr(f"sum(nvl2(count, nvl({name}, 0), 0)) AS {name}")
                for name in VEHICLE_COLUMNS
            ),
            *(expr(mean_template.format(name)) for name in VEHICLE_COLUMNS),
        )
    )
    prior_weight = PRIOR_VEHICLES_FOR_HOUR_SHARES
    over_all_hours = "OVER (PARTITION BY hour IS NULL)"
    shares_sql = ", ".join(
        f"({name} + {prior_weight} * mean_{name} / sum(mean_{name}) {over_all_hours})"
        f" / (sum({name}) {over_all_hours} + {prior_weight}) AS {name}"
        for name in VEHICLE_COLUMNS
    )
    return hour_totals_df.selectExpr("hour", f"struct({shares_sql}) AS share_of")


def _compute_deseasonalised_site_flows(daily_df: DataFrame) -> DataFrame:
    """Compute the mean seasonally adjusted daily `flow` per site, vehicle type and counted year."""
    series_window = Window.partitionBy(*SITE_KEY, _VEHICLE_TYPE_COL)
    bucket_cols = {
        name: expr(bucket_sql) for name, (_, bucket_sql) in SEASONAL_DIMENSIONS.items()
    }
    flows_df = daily_df.repartition("count_point_id").withColumns(bucket_cols)
    seasonal_stats_df = (
        flows_df.withColumns(
            {
                "usual": avg("flow").over(series_window),
                "n": count("*").over(series_window),
            }
        )
        .filter("n >= 2")
        .groupBy(_VEHICLE_TYPE_COL, *SEASONAL_DIMENSIONS)
        .agg(
            F.sum("flow").alias("flow"),
            F.sum("usual").alias("usual"),
            count("*").alias("n"),
        )
    )
    for name, (num_buckets, _) in SEASONAL_DIMENSIONS.items():
        ratio_sql = "coalesce(try_divide(sum(flow), sum(usual)), 1)"
        lift = expr(
            f"({ratio_sql} - 1) * sum(n) / (sum(n) + {PRIOR_DAYS_FOR_SEASONS}) AS lift"
        )
        mean_lift_sql = (
            f"sum(lift) OVER (PARTITION BY {_VEHICLE_TYPE_COL}) / {num_buckets}"
        )
        factors_df = (
            seasonal_stats_df.groupBy(_VEHICLE_TYPE_COL, name)
            .agg(lift)
            .selectExpr(
                _VEHICLE_TYPE_COL, name, f"(1 + lift) / (1 + {mean_lift_sql}) AS factor"
            )
        )
        flows_df = flows_df.join(
            broadcast(factors_df), [_VEHICLE_TYPE_COL, name], "left"
        )
        flows_df = flows_df.withColumn("flow", expr("flow / coalesce(factor, 1)")).drop(
            "factor"
        )
    return flows_df.groupBy(
        *SITE_KEY, _VEHICLE_TYPE_COL, year("count_day").alias("year")
    ).agg(avg("flow").alias("flow"), count("*").alias("days_counted"))


def _compute_growth_index(site_flows_df: DataFrame, grid_df: DataFrame) -> DataFrame:
    """Compute `index` per region and vehicle type: a map of year to traffic relative to the first."""
    site_window = Window.partitionBy(*SITE_KEY, _VEHICLE_TYPE_COL).orderBy("year")
    year_pairs_df = (
        site_flows_df.withColumn(
            "before", lag(struct("year", "flow")).over(site_window)
        )
        .filter("before.year = year - 1")
        .selectExpr(
            _REGION_COL,
            "year",
            _VEHICLE_TYPE_COL,
            "flow AS now",
            "before.flow AS then",
            "1 AS sites",
        )
    )
    totals_df = (
        year_pairs_df.unionByName(grid_df, allowMissingColumns=True)
        .groupBy(_REGION_COL, _VEHICLE_TYPE_COL, "year")
        .agg(
            *(
                expr(f"nvl(sum({name}), 0) AS {name}")
                for name in ("now", "then", "sites")
            )
        )
    )
    over_all_regions = f"OVER (PARTITION BY {_VEHICLE_TYPE_COL}, year)"
    regional_growth_sql = "ln((1 + now) / (1 + then))"
    national_growth_sql = (
        f"ln((1 + sum(now) {over_all_regions}) / (1 + sum(then) {over_all_regions}))"
    )
    prior_weight = PRIOR_SITES_FOR_GROWTH
    growth = expr(
        f"(sites * {regional_growth_sql} + {prior_weight} * {national_growth_sql}) / (sites + {prior_weight})"
    )
    cumulative_window = Window.partitionBy(_REGION_COL, _VEHICLE_TYPE_COL).orderBy(
        "year"
    )
    return (
        totals_df.withColumn("growth", growth)
        .withColumn("level", exp(F.sum("growth").over(cumulative_window)))
        .groupBy(_REGION_COL, _VEHICLE_TYPE_COL)
        .agg(expr("map_from_entries(collect_list(struct(year, level))) AS index"))
    )


def _extrapolate_point_flows(
    site_flows_df: DataFrame, growth_index_df: DataFrame
) -> DataFrame:
    """Extrapolate each site to every year in the index, then sum directions per count point.

    Counted years are shuffled by count point once, before extrapolation. The index is small enough
    to broadcast, with one row per region and vehicle type.
    """
    repartitioned_df = site_flows_df.repartition("count_point_id")
    histories_df = repartitioned_df.groupBy(
        *SITE_KEY, _REGION_COL, _VEHICLE_TYPE_COL
    ).agg(collect_list(struct("year", "flow", "days_counted")).alias("one_per_year"))
    nearest_year_sql = "array_min(transform(one_per_year, c -> struct(abs(c.year - year), c AS source)))"
    year_gap_window = Window.partitionBy(
        "count_point_id", "year", _VEHICLE_TYPE_COL
    ).orderBy(expr("abs(source.year - year)"), "source.year", "direction_of_travel")
    axis = translate("direction_of_travel", "SW", "NE")
    in_nearest_pair = (row_number().over(year_gap_window) <= 2) & (
        axis == first(axis).over(year_gap_window)
    )
    return (
        join_null_safe(
            histories_df, broadcast(growth_index_df), [_REGION_COL, _VEHICLE_TYPE_COL]
        )
        .selectExpr("*", "explode(index) AS (year, level)")
        .withColumn("source", expr(f"{nearest_year_sql}.source"))
        .withColumn("in_nearest_pair", in_nearest_pair)
        .filter("source.year = year OR in_nearest_pair")
        .groupBy("count_point_id", _REGION_COL, "year", _VEHICLE_TYPE_COL)
        .agg(
            expr("sum(source.flow * level / index[source.year]) AS flow"),
            expr("max(if(source.year = year, source.days_counted, 0)) AS days_counted"),
            expr("bool_or(source.year != year) AS grown"),
        )
    )
