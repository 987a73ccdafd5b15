"""Entry points that run the road network queries on an archive folder."""

from pyspark.sql import DataFrame, SparkSession

from tallyway.network.junctions import compute_motorway_distances
from tallyway.network.points import find_nearest_major_points
from tallyway.network.roads import RoadGraph
from tallyway.sources.archive import Archive


def road_network_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group roads into connected components to reveal isolated networks and misspelt names."""
    return RoadGraph.of(Archive(spark, sf_dir).counts()).networks()


def road_importance_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each road's centrality in the network, to help prioritise traffic counts."""
    return RoadGraph.of(Archive(spark, sf_dir).counts()).importance()


def distance_to_motorway(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the shortest distance along counted links from every junction to a motorway."""
    return compute_motorway_distances(Archive(spark, sf_dir).counts())


def nearest_major_count_point(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Match each minor-road count point to the nearest major-road point within two kilometres."""
    return find_nearest_major_points(Archive(spark, sf_dir).counts())
