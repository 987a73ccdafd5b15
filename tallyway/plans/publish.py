"""Export denormalized facts as ORC files for consumers without warehouse access."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr, quarter, struct
from pyspark.sql.types import IntegerType, LongType, StringType, StructType

from tallyway.functions.clock import utc_date
from tallyway.plans.star import Star
from tallyway.runtime.files import ClusterPath
from tallyway.runtime.sizing import small_tasks
from tallyway.schemas import AUTHORITY, ROAD_COLUMNS, fields
from tallyway.sources.catalog import ORC_OPTIONS, PERIOD_BUCKETS

PUBLISHED_FACTS = StructType(
    fields(StringType(), "direction_of_travel", AUTHORITY)
    + fields(IntegerType(), "vehicle_count")
    + fields(LongType(), "d_time_id")
    + fields(StringType(), "description", *ROAD_COLUMNS)
    + fields(LongType(), "d_vehicle_type_id")
    + fields(StringType(), "vehicle_type")
    + fields(IntegerType(), "year")
)


@dataclass(frozen=True)
class PublishedDataset:
    """An ORC dataset partitioned by the calendar year of the count time."""

    spark: SparkSession
    folder: str

    def publish(self, labelled_facts: DataFrame, year: int | None = None) -> None:
        """Overwrite the year partitions present in the facts, or only `year`. Others are kept."""
        df = labelled_facts.withColumn("year", F.year(utc_date("d_time_id")))
        if year is not None:
            df = df.filter(col("year") == year)
        df = df.withColumn("quarter", quarter(utc_date("d_time_id")))
        rebalanced = df.hint("rebalance", PERIOD_BUCKETS, "year", "quarter")
        writer = (
            rebalanced.select(*PUBLISHED_FACTS.names)
            .write.partitionBy("year")
            .mode("overwrite")
        )
        with small_tasks(self.spark):
            writer.options(partitionOverwriteMode="dynamic", **ORC_OPTIONS).orc(
                self.folder
            )

    def publish_stored(self, star: Star, year: int | None = None) -> None:
        """Publish a loaded star schema. If `year` is given, only that year's partitions are read."""
        periods = None if year is None else star.database.period.numbers_in(year)
        self.publish(star.named_facts(periods))

    def read(self) -> DataFrame:
        return self.spark.read.schema(PUBLISHED_FACTS).orc(self.folder)

    def latest_year(self) -> int | None:
        return max(
            ClusterPath(self.spark, self.folder).partitions("year"), default=None
        )

    def monthly_summary(self) -> DataFrame:
        """Count fact rows, distinct roads, distinct descriptions and vehicles per year and month."""
        month = F.month(utc_date("d_time_id")).alias("month")
        return (
            self.read()
            .groupBy("year", month, *ROAD_COLUMNS, "description")
            .agg(
                count("*").alias("fact_rows"), F.sum("vehicle_count").alias("vehicles")
            )
            .groupBy("year", "month")
            .agg(
                F.sum("fact_rows").alias("fact_rows"),
                count_distinct(struct(*ROAD_COLUMNS)).alias("roads"),
                count_distinct("description").alias("descriptions"),
                expr("coalesce(sum(vehicles), 0) AS vehicle_total"),
            )
        )
