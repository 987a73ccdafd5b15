"""Cluster sites by their daytime traffic profile."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, count, expr

from tallyway.flows.hourly import DAYTIME, aggregate_site_days
from tallyway.runtime.parallel import run_concurrently
from tallyway.runtime.scratch import ScratchFolder
from tallyway.schemas import SITE_KEY


def build_daytime_profiles(counts_df: DataFrame) -> DataFrame:
    """Build each site's `profile`: the median flow per daytime hour, normalised to sum to 1.

    Sites with zero traffic, or missing any of the twelve hours, are excluded.
    """
    medians_sql = ", ".join(f"median(flows[{hour}])" for hour in DAYTIME)
    total_sql = " + ".join(f"medians[{i}]" for i in range(len(DAYTIME)))
    return (
        aggregate_site_days(counts_df)
        .repartition(*SITE_KEY)
        .groupBy(*SITE_KEY)
        .agg(expr(f"array({medians_sql}) AS medians"))
        .withColumn("total", expr(total_sql))
        .filter("total > 0")
        .selectExpr(
            *SITE_KEY, "transform(medians, median -> median / total) AS profile"
        )
    )


def cluster_profiles(
    counts_df: DataFrame, num_clusters: int = 5, num_restarts: int = 3, seed: int = 42
) -> DataFrame:
    """Return each site's k-means `cluster` and the `distance` from its profile to the centroid.

    K-means can converge to a poor local optimum, so it is fitted `num_restarts` times and the model
    with the lowest training cost is used.
    """
    spark = counts_df.sparkSession
    profiles_df, metrics = ScratchFolder.until_exit(spark).keep_measured(
        build_daytime_profiles(counts_df), sites=count("*")
    )
    if not metrics["sites"]:
        return profiles_df.selectExpr(*SITE_KEY, "0 AS cluster", "0D AS distance")

    features_df = profiles_df.withColumn("features", array_to_vector("profile"))
    estimators = (
        KMeans(k=num_clusters, seed=seed + n, predictionCol="cluster")
        for n in range(num_restarts)
    )
    models = run_concurrently(
        spark, *(partial(estimator.fit, features_df) for estimator in estimators)
    )
    clustered_df = min(models, key=lambda model: model.summary.trainingCost).transform(
        features_df
    )

    indices = range(len(DAYTIME))
    centroids_df = clustered_df.groupBy("cluster").agg(
        expr(f"array({', '.join(f'avg(profile[{i}])' for i in indices)}) AS mean")
    )
    squared_distance_sql = " + ".join(
        f"pow(profile[{i}] - mean[{i}], 2)" for i in indices
    )
    return clustered_df.join(broadcast(centroids_df), "cluster").selectExpr(
        *SITE_KEY, "cluster", f"sqrt({squared_distance_sql}) AS distance"
    )
