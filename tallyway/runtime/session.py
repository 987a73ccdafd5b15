"""Spark session configuration for the CLI."""

from pyspark.sql import SparkSession

# Results never depend on these settings, nor on the session's time zone or ANSI mode.
RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Count data compresses about 10x in a shuffle, so even a small partition justifies a task.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # Rows are already clustered by period when written, so the sort by period can be skipped.
    "spark.sql.maxConcurrentOutputFileWriters": "8",
    # Recording the Python call site of every column doubles the time to build wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def session_builder(
    app_name: str = "tallyway", hive: bool = False
) -> SparkSession.Builder:
    """Return a builder with the recommended settings, leaving master and resources to spark-submit.

    If `hive` is true, tables are registered in the cluster's Hive metastore.
    """
    builder = SparkSession.builder.appName(app_name).config(map=RECOMMENDED_SETTINGS)
    return builder.enableHiveSupport() if hive else builder
