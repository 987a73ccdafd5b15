"""Expand partially counted days to full-day flows.

Each hourly flow is modelled as the full-day flow times an hour share common to all days. The shares
are fitted so that modelled and observed totals match for every day and every hour, which is the
maximum-likelihood fit of a Poisson model.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    coalesce,
    col,
    explode,
    expr,
    getbit,
    lit,
    transform,
    try_divide,
)

from tallyway.flows import hourly
from tallyway.flows.hourly import HOURS, SITE_DAY_KEYS
from tallyway.runtime.scratch import ScratchFolder

# The fit has converged when the relative error of every hour's modelled total is within this bound.
RELATIVE_TOLERANCE = 1e-9
MAX_ITERATIONS = 200


def expand_to_full_days(counts_df: DataFrame) -> DataFrame:
    """Return the counted hours, counted flow and estimated `full_day_flow` per site and day."""
    scratch = ScratchFolder.until_exit(counts_df.sparkSession)
    bitmask_sql = " + ".join(
        f"if(flows[{hour}] IS NULL, 0, {1 << hour})" for hour in HOURS
    )
    hour_totals_sql = ", ".join(f"coalesce(sum(flows[{hour}]), 0)" for hour in HOURS)
    daily_df, metrics = scratch.keep_measured(
        hourly.aggregate_site_days(counts_df).withColumns(
            {"pattern": expr(bitmask_sql), "counted_flow": hourly.counted_flow()}
        ),
        per_hour=expr(f"array({hour_totals_sql})"),
    )
    patterns_df = scratch.keep(
        daily_df.groupBy("pattern")
        .agg(F.sum("counted_flow").alias("flow"))
        .filter("flow > 0")
    )
    shares = fit_hour_shares(patterns_df, np.array(metrics["per_hour"], dtype=float))

    full_day_share = _sum_covered_shares(lit(2 ** len(HOURS) - 1), shares)
    expansion_factor = try_divide(
        full_day_share, _sum_covered_shares(col("pattern"), shares)
    )
    return daily_df.select(
        *SITE_DAY_KEYS,
        bit_count("pattern").alias("hours_counted"),
        "counted_flow",
        coalesce(col("counted_flow") * expansion_factor, lit(0.0)).alias(
            "full_day_flow"
        ),
    )


def fit_hour_shares(patterns_df: DataFrame, hour_totals: np.ndarray) -> np.ndarray:
    """Fit the 24 hour shares from the total `flow` per `pattern` and the total per hour.

    `pattern` is a bitmask of the counted hours. Iterative proportional fitting converges slowly when
    few days link two groups of hours, so this uses Newton's method on the log shares. Each iteration
    runs one aggregation returning at most 24 x 24 rows. A step that lowers the likelihood is halved.
    """
    has_traffic = hour_totals > 0
    if not has_traffic.any():
        return np.zeros(len(HOURS))
    fit = _Fit.at(hour_totals / hour_totals.sum(), patterns_df, hour_totals)
    damping = 1.0
    for _ in range(MAX_ITERATIONS):
        residuals = (hour_totals - fit.modelled)[has_traffic]
        if np.abs(residuals / hour_totals[has_traffic]).max() <= RELATIVE_TOLERANCE:
            return fit.shares
        scale = 1 / np.sqrt(fit.modelled[has_traffic])
        scaled_hessian = fit.curvature[np.ix_(has_traffic, has_traffic)] * np.outer(
            scale, scale
        )
        step = (
            scale * np.linalg.lstsq(scaled_hessian, scale * residuals, rcond=1e-13)[0]
        )
        shares = fit.shares.copy()
        shares[has_traffic] *= np.exp(damping * step / max(1.0, np.abs(step).max() / 2))
        candidate_fit = _Fit.at(shares / shares.sum(), patterns_df, hour_totals)
        if candidate_fit.likelihood >= fit.likelihood - 1e-12 * hour_totals.sum():
            fit, damping = candidate_fit, 1.0
        else:
            damping /= 2
    raise ArithmeticError(f"the hour shares did not settle in {MAX_ITERATIONS} passes")


@dataclass(frozen=True)
class _Fit:
    """Modelled hourly totals, log-likelihood and negative Hessian for a set of hour shares."""

    shares: np.ndarray
    modelled: np.ndarray
    curvature: np.ndarray
    likelihood: float

    @classmethod
    def at(
        cls, shares: np.ndarray, patterns_df: DataFrame, hour_totals: np.ndarray
    ) -> "_Fit":
        counted_hours_sql = (
            f"filter(sequence(0, {HOURS[-1]}), hour -> getbit(pattern, hour) = 1)"
        )
        pair_sums = (
            patterns_df.withColumn(
                "covered", _sum_covered_shares(col("pattern"), shares)
            )
            .withColumn("hours", expr(counted_hours_sql))
            .withColumn("first", explode("hours"))
            .withColumn("second", explode("hours"))
            .groupBy("first", "second")
            .agg(
                expr("sum(flow / (covered * covered))"),
                expr("sum(flow * ln(covered) / pow(array_size(hours), 2))"),
            )
            .collect()
        )
        cooccurrence = np.zeros((len(HOURS), len(HOURS)))
        for first_hour, second_hour, weight, _ in pair_sums:
            cooccurrence[first_hour, second_hour] = (
                weight * shares[first_hour] * shares[second_hour]
            )
        modelled_totals = cooccurrence.sum(axis=1)
        has_traffic = hour_totals > 0
        log_likelihood = hour_totals[has_traffic] @ np.log(shares[has_traffic]) - sum(
            row[-1] for row in pair_sums
        )
        return cls(
            shares,
            modelled_totals,
            np.diag(modelled_totals) - cooccurrence,
            log_likelihood,
        )


def _sum_covered_shares(bitmask: Column, shares: np.ndarray) -> Column:
    """Sum the shares of the hours set in `bitmask`."""
    shares_array = expr(
        f"array({', '.join(f'{share!r}D' for share in shares.tolist())})"
    )
    covered_shares = transform(
        shares_array, lambda share, hour: share * getbit(bitmask, hour)
    )
    return aggregate(covered_shares, lit(0.0), lambda acc, share: acc + share)
