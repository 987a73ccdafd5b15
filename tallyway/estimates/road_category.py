"""Predict a count point's road category from its traffic.

The model is a linear discriminant on the logarithms of the point's mean daytime counts per vehicle
type. Points are hashed into folds by id, and each fold is predicted by a model trained on the other
folds, so an out-of-fold prediction is an independent check on the reported category.

A discriminant needs only sums and sums of products. One aggregation therefore trains the models for
all folds, and because the features are integers, its result does not depend on row order.
"""

from collections import defaultdict

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    expr,
    lit,
    pmod,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, DoubleType, LongType, StringType, StructType

from tallyway.flows.hourly import DAYTIME
from tallyway.operators.ranking import first_per_group, top_n_per_group
from tallyway.runtime.scratch import ScratchFolder
from tallyway.schemas import VEHICLE_COLUMNS, fields
from tallyway.sources.constants import create_inline_table

NUM_FOLDS = 10

# Features are fixed-point logarithms. The ridge penalty keeps the fit stable for constant features.
FIXED_POINT_SCALE = 1000
RIDGE_PENALTY = 1e-3 * FIXED_POINT_SCALE**2

_CATEGORY_WEIGHTS_SCHEMA = StructType(
    fields(StringType(), "category") + fields(ArrayType(DoubleType()), "weights")
)
_FOLD_MODELS_SCHEMA = StructType(
    fields(LongType(), "fold") + fields(ArrayType(_CATEGORY_WEIGHTS_SCHEMA), "model")
)


def predict_categories(
    counts: DataFrame, points_per_category: int = 1000, points_per_fold: int = 10_000
) -> DataFrame:
    """Return each count point's most frequent `road_category` and its `predicted_category`.

    Every point is scored. Training uses a stratified sample of up to `points_per_category` points
    per category and fold, weighted by stratum size and capped at `points_per_fold` per fold. The
    cap is filled round-robin across categories, so common ones never displace rare ones.
    """
    spark = counts.sparkSession
    points = ScratchFolder.until_exit(spark).keep(_build_point_features(counts))
    moments = _compute_moments(points, points_per_category, points_per_fold)
    models = [(fold, _fit_discriminant(moments, fold)) for fold in range(NUM_FOLDS)]
    models_df = create_inline_table(spark, models, _FOLD_MODELS_SCHEMA)

    score_sql = " + ".join(
        f"c.weights[{i}] * features[{i}]" for i in range(len(VEHICLE_COLUMNS) + 1)
    )
    scores_sql = f"transform(model, c -> struct({score_sql}, c.category AS name))"
    predicted = expr(f"array_max({scores_sql}).name")
    if not all(model for _, model in models):
        predicted = coalesce(predicted, _get_fallback_category(points))
    return points.join(broadcast(models_df), "fold").select(
        "count_point_id", "road_category", predicted.alias("predicted_category")
    )


def _build_point_features(counts: DataFrame) -> DataFrame:
    """Return each point's fold, category and features. The first feature is the intercept, 1."""
    is_daytime = f"hour BETWEEN {DAYTIME[0]} AND {DAYTIME[-1]}"
    means = (
        f"coalesce(avg({name}) FILTER (WHERE {name} >= 0 AND {is_daytime}),"
        f" avg({name}) FILTER (WHERE {name} >= 0), 0)"
        for name in VEHICLE_COLUMNS
    )
    log_means = ", ".join(
        f"CAST(ln(0.05 + {mean}) * {FIXED_POINT_SCALE} AS BIGINT)" for mean in means
    )
    features = counts.groupBy("count_point_id").agg(
        expr(f"array(1L, {log_means}) AS features")
    )
    category_counts = (
        counts.dropna(subset="road_category")
        .groupBy("count_point_id", "road_category")
        .count()
    )
    categories = first_per_group(
        category_counts, ["count_point_id"], [desc("count"), "road_category"]
    )
    return features.join(categories.drop("count"), "count_point_id", "left").withColumn(
        "fold", pmod(xxhash64("count_point_id"), lit(NUM_FOLDS))
    )


def _compute_moments(
    points: DataFrame, points_per_category: int, points_per_fold: int
) -> dict[tuple[int, str], np.ndarray]:
    """Estimate the sum of feature outer products per fold and category from a stratified sample."""
    stratum_keys = ["fold", "road_category"]
    labelled = points.dropna(subset="road_category")
    sample_order = [xxhash64(lit("lot"), "count_point_id"), "count_point_id"]
    sampled = top_n_per_group(
        labelled, stratum_keys, sample_order, points_per_category
    ).withColumnRenamed("rank", "turn")

    num_features = len(VEHICLE_COLUMNS) + 1
    upper_indices = np.triu_indices(num_features)
    products = ", ".join(
        f"sum(features[{i}] * features[{j}])" for i, j in zip(*upper_indices)
    )
    sums = (
        top_n_per_group(sampled, ["fold"], ["turn", *sample_order], points_per_fold)
        .groupBy(*stratum_keys)
        .agg(count("*").alias("drawn"), expr(f"array({products}) AS products"))
        .join(
            labelled.groupBy(*stratum_keys).agg(count("*").alias("points")),
            stratum_keys,
        )
    )
    moments = {}
    for row in sums.collect():
        matrix = np.zeros((num_features, num_features))
        matrix[upper_indices] = matrix.T[upper_indices] = row.products
        moments[row.fold, row.road_category] = matrix * row.points / row.drawn
    return dict(sorted(moments.items()))


def _fit_discriminant(
    moments: dict[tuple[int, str], np.ndarray], held_out_fold: int
) -> list[dict]:
    """Fit each category's discriminant weights on all folds except `held_out_fold`."""
    category_moments = defaultdict(float)
    for (fold, category), matrix in moments.items():
        if fold != held_out_fold:
            category_moments[category] = category_moments[category] + matrix
    if not category_moments:
        return []

    stacked = np.stack(list(category_moments.values()))
    sizes = stacked[:, 0, 0]
    means = stacked[:, 0, 1:] / sizes[:, None]
    scatter = stacked[:, 1:, 1:].sum(axis=0) - (means.T * sizes) @ means
    covariance = scatter / sizes.sum() + RIDGE_PENALTY * np.eye(len(scatter))
    weights = np.linalg.solve(covariance, means.T).T
    intercepts = np.log(sizes) - (weights * means).sum(axis=1) / 2
    return [
        {"category": category, "weights": [intercept, *coefficients]}
        for category, intercept, coefficients in zip(
            category_moments, intercepts, weights
        )
    ]


def _get_fallback_category(points: DataFrame) -> Column:
    """Return another point's category, for a fold that has all labelled points and so no model."""
    labelled = points.dropna(subset="road_category").orderBy("count_point_id").take(2)
    candidates = (
        when(col("count_point_id") != point.count_point_id, point.road_category)
        for point in labelled
    )
    return coalesce(*candidates, lit(None))
