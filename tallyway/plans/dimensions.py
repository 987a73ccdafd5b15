"""Build the five dimensions and load dimension tables incrementally."""

from collections.abc import Sequence
from enum import Enum

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, dayofmonth, lit, month

from tallyway.functions.clock import count_time, day_of_week, utc_date
from tallyway.functions.keys import content_key, generate_surrogate_key
from tallyway.operators.joins import anti_join
from tallyway.plans.star import D_REGION_AUTHORITY, D_VEHICLE_TYPE
from tallyway.runtime.scratch import ScratchFolder
from tallyway.schemas import ROAD_COLUMNS, VEHICLE_COLUMNS
from tallyway.sources.catalog import Table
from tallyway.sources.constants import create_inline_table


class KeyStrategy(Enum):
    """How surrogate keys are generated for roads and weather descriptions.

    Sequence ids cannot collide. Content ids are stable across warehouses, but as 60-bit hashes
    they become likely to collide at about a billion rows, and a collision fails the load.
    """

    SEQUENCE = "sequence"
    CONTENT = "content"


def build_region_authority_dimension(
    authorities: DataFrame, regions: DataFrame
) -> DataFrame:
    """Join authorities to regions. Duplicate codes fan out and unmatched codes are dropped."""
    return authorities.join(regions, "region_ons_code").select(
        *D_REGION_AUTHORITY.schema.names
    )


def build_time_dimension(counts: DataFrame) -> DataFrame:
    """Return one row per count date and hour, keyed by epoch seconds.

    Month, day and day of week are derived from that timestamp. Hour and year come from the source;
    if years conflict, the minimum is kept so that the result does not depend on row order.
    """
    day = utc_date("d_time_id")
    return (
        counts.dropna(subset=["count_date", "hour"])
        .groupBy("count_date", "hour")
        .agg(F.min("year").alias("year"))
        .withColumn("d_time_id", count_time())
        .select(
            "d_time_id",
            "year",
            month(day).alias("month"),
            dayofmonth(day).alias("day"),
            "hour",
            day_of_week(day).alias("dayofweek"),
        )
    )


def build_road_dimension(counts: DataFrame) -> DataFrame:
    """Return the distinct road segments, treating nulls as equal."""
    return counts.select(*ROAD_COLUMNS).distinct()


def vehicle_types(spark: SparkSession) -> DataFrame:
    """Return the eleven vehicle types, numbered from 1 in column order."""
    return create_inline_table(
        spark, list(enumerate(VEHICLE_COLUMNS, 1)), D_VEHICLE_TYPE.schema
    )


def with_hash_ids(members: DataFrame, id_column: str) -> DataFrame:
    """Add content hash ids to distinct `members`. Evaluating the result fails on a collision."""
    with_ids = members.select(content_key(*members.columns).alias(id_column), "*")
    return _fail_on_id_collision(with_ids, id_column)


def extend(
    dimension: Table, members: DataFrame, keys: KeyStrategy = KeyStrategy.SEQUENCE
) -> int:
    """Append the `members` missing from the dimension and return the number of rows added.

    `members` must be distinct. Existing rows are never modified, so their ids are stable and the
    operation is idempotent.
    """
    id_column, *attributes = dimension.columns
    existing = dimension.read_for_update()
    new_members = anti_join(members, existing, attributes)
    if keys is KeyStrategy.SEQUENCE:
        with_ids = new_members.withColumn(
            id_column, generate_surrogate_key(existing.agg(F.max(id_column)).scalar())
        )
    else:
        with_ids = _assign_new_hash_ids(new_members, existing, id_column, attributes)
    return dimension.append(with_ids, added=count("*"))["added"]


def upsert_time_dimension(dimension: Table, counts: DataFrame) -> int:
    """Upsert the time dimension so that it matches a full load for the timestamps in `counts`.

    `counts` must contain every row ever delivered for those timestamps, since a later row may
    express the same timestamp differently or have a smaller year. Returns the net rows added.
    """
    with ScratchFolder(dimension.spark) as scratch:
        expected = scratch.keep(build_time_dimension(counts))
        existing = dimension.read_for_update().join(expected, "d_time_id", "left_semi")
        combined = expected.withColumn("sign", lit(1)).unionByName(
            existing.withColumn("sign", lit(-1))
        )
        diff = combined.groupBy(*dimension.columns).agg(F.sum("sign").alias("lacking"))
        stale_count, net_added = diff.selectExpr(
            "count_if(lacking < 0)", "sum(lacking)"
        ).first()
        if stale_count:
            dimension.exchange(expected.select("d_time_id"), expected, [0])
        elif net_added:
            dimension.append(expected.exceptAll(existing))
    return net_added or 0


def _assign_new_hash_ids(
    new_members: DataFrame,
    existing: DataFrame,
    id_column: str,
    attributes: Sequence[str],
) -> DataFrame:
    """Add content hash ids to `new_members`, checking for collisions among new and existing ids."""
    with_ids = new_members.withColumns(
        {id_column: content_key(*attributes), "_unseen": lit(True)}
    )
    combined = with_ids.unionByName(
        existing.select(id_column), allowMissingColumns=True
    )
    return _fail_on_id_collision(combined, id_column).filter("_unseen")


def _fail_on_id_collision(df: DataFrame, id_column: str) -> DataFrame:
    """Assert that ids are unique. The check is a filter, so column pruning cannot remove it."""
    rows_per_id = count("*").over(Window.partitionBy(id_column))
    unique_check = f"assert_true(_holders = 1, concat('two rows share the {id_column} ', {id_column}))"
    return (
        df.withColumn("_holders", rows_per_id)
        .filter(f"{unique_check} IS NULL")
        .drop("_holders")
    )
