"""Apply late-arriving corrections, additions and withdrawals to counts."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_set, desc, expr, lit, year
from pyspark.sql.types import LongType, StructType

from tallyway.operators.joins import join_null_safe, join_skewed, semi_join
from tallyway.operators.ranking import first_per_group
from tallyway.runtime.scratch import ScratchFolder
from tallyway.runtime.sizing import small_tasks
from tallyway.schemas import AUTHORITY, COUNTS, OBSERVATION_KEY, REVISION_HEADER, fields
from tallyway.sources.catalog import DELETE_FLAG, Table, TableSpec

STORED_COUNTS = TableSpec(
    "counts",
    StructType(COUNTS.fields + fields(LongType(), "revision_id")),
    time_column="count_date",
    hot_keys=True,
)

# Log of every revision merged into the stored counts, including withdrawals. Header and key only.
MERGED_REVISIONS = TableSpec(
    "merged_revisions",
    StructType(REVISION_HEADER + [COUNTS[name] for name in OBSERVATION_KEY]),
    time_column="count_date",
)


def get_latest_revisions(revisions: DataFrame) -> DataFrame:
    """Return the most recently received revision per observation, breaking ties by highest id."""
    return first_per_group(
        revisions, OBSERVATION_KEY, [desc("received_at"), desc("revision_id")]
    )


def apply_revisions(counts: DataFrame, latest_revisions: DataFrame) -> DataFrame:
    """Replace or delete rows of the stored counts according to each observation's latest revision."""
    unchanged = join_skewed(
        counts, latest_revisions.select(*OBSERVATION_KEY), OBSERVATION_KEY, "left_anti"
    )
    return unchanged.unionByName(
        latest_revisions.filter("NOT withdrawn").select(*counts.columns)
    )


def store_counts(table: Table, counts: DataFrame) -> None:
    """Append unrevised counts to a `STORED_COUNTS` table with a null `revision_id`."""
    table.append(counts.withColumn("revision_id", lit(None).cast("long")))


def merge_revisions(table: Table, revisions: DataFrame) -> None:
    """Merge revisions into a table as in `apply_revisions`, rewriting only partitions that lose rows.

    A revision superseded by one from an earlier merge is ignored, so they may arrive in any order.
    Revisions are logged first, and an interrupted merge selects the same ones again when rerun.
    """
    merge_log = table.database.table(MERGED_REVISIONS)
    with small_tasks(table.spark), ScratchFolder(table.spark) as scratch:
        latest_in_batch, metrics = scratch.keep_measured(
            get_latest_revisions(revisions), periods=collect_set(merge_log.period())
        )
        merge_log.append_unseen(latest_in_batch)
        latest_overall = get_latest_revisions(merge_log.read(metrics["periods"]))
        changes = semi_join(latest_in_batch, latest_overall, merge_log.columns)
        table.merge(
            changes.withColumnRenamed("withdrawn", DELETE_FLAG), OBSERVATION_KEY
        )


def compute_revision_impact(counts: DataFrame, revisions: DataFrame) -> DataFrame:
    """Aggregate the effect of the latest revisions on the counts, by revision authority and count year.

    Observations are `corrected`, `added` or `withdrawn`; withdrawing an unknown one is `void`.
    Vehicle totals sum `all_motor_vehicles`, excluding null and negative values. The delay is the
    number of days from the count date until its latest revision was received.
    """
    vehicles_expr = "greatest(all_motor_vehicles, 0)"
    original_totals = counts.groupBy(*OBSERVATION_KEY).agg(
        expr(f"sum({vehicles_expr}) AS replaced")
    )
    return (
        join_null_safe(
            get_latest_revisions(revisions), original_totals, OBSERVATION_KEY, "left"
        )
        .groupBy(AUTHORITY, year("count_date").alias("year"))
        .agg(
            expr("count_if(NOT withdrawn AND replaced IS NOT NULL) AS corrected"),
            expr("count_if(NOT withdrawn AND replaced IS NULL) AS added"),
            expr("count_if(withdrawn AND replaced IS NOT NULL) AS withdrawn"),
            expr("count_if(withdrawn AND replaced IS NULL) AS void"),
            expr("sum(coalesce(replaced, 0)) AS vehicles_removed"),
            expr(f"sum(if(withdrawn, 0, {vehicles_expr})) AS vehicles_added"),
            expr("avg(datediff(received_at, count_date)) AS mean_delay_days"),
        )
    )
