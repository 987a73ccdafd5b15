"""Create, append to and merge into ORC tables in the session catalog."""

from __future__ import annotations

import atexit
import json
import logging
import uuid
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, count, expr, lit, quarter
from pyspark.sql.types import LongType, StructType

from tallyway.functions.clock import utc_date
from tallyway.operators.joins import join_null_safe, join_skewed, semi_join
from tallyway.operators.sieve import USEFUL_KEYS, BloomFilter
from tallyway.runtime.files import ClusterPath, ManagedFolder
from tallyway.runtime.metrics import write_with_metrics
from tallyway.runtime.parallel import run_concurrently
from tallyway.runtime.scratch import ScratchFolder
from tallyway.runtime.sizing import (
    get_size_in_bytes,
    create_small_task_session,
    small_tasks,
)
from tallyway.sources.periods import DEFAULT_PERIOD, PERIOD_COLUMN, Period

logger = logging.getLogger(__name__)

DELETE_FLAG = "_delete"

# Number of shuffle partitions that periods are hashed into, high enough to make collisions rare.
# AQE then coalesces the small partitions and splits the large ones.
PERIOD_BUCKETS = 1021

# A partition is fragmented if its file count exceeds this allowance plus one file per MiB.
MAX_EXTRA_FILES = 8

# ORC builds dictionaries about 20% faster with a hash table than with its default tree.
ORC_OPTIONS = {"orc.dictionary.implementation": "hash"}

# Partitions are truncated concurrently, so no job may read or clean up the output committer's
# shared temporary folder.
_TRUNCATE_OPTIONS = {
    "partitionOverwriteMode": "static",
    "mapreduce.fileoutputcommitter.algorithm.version": "2",
    "mapreduce.fileoutputcommitter.cleanup.skipped": "true",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
}

# The two states of the marker file that distinguishes a cleared table from one that was written
# with zero rows.
_CLEARED = "cleared"
_REFILLED = "refilled"

# The marker file of a rewrite is renamed after each phase to record progress.
_PENDING_MARKER = "pending.json"
_TRUNCATED_MARKER = "emptied.json"
_APPLIED_MARKER = "applied.json"


@dataclass(frozen=True)
class TableSpec:
    """A table's name and schema.

    If `time_column` (a date, a timestamp or epoch seconds) is set, the table is partitioned by the
    period of that column. Set `hot_keys` if the merge keys may be skewed, with an unbounded number
    of rows per key.
    """

    name: str
    schema: StructType
    time_column: str | None = None
    hot_keys: bool = False


class StagedBatch(NamedTuple):
    """A materialized batch for a table, with its row count and the periods it covers."""

    rows: DataFrame
    size: int
    periods: list[int]


class Database:
    """A catalog database whose tables are stored under one folder.

    A later application that uses the same `location` rediscovers the tables, with or without a
    metastore. The `period` is persisted there on first use and overrides any later value.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str = "dw",
        location: str | None = None,
        period: Period = DEFAULT_PERIOD,
    ):
        if not name.isidentifier():
            raise ValueError(f"not a database name: {name!r}")
        self.spark = spark
        self.name = name
        requested_uri = ClusterPath(spark, location).uri if location else None
        location_clause = "LOCATION :location" if requested_uri else ""
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {name} {location_clause}",
            {"location": requested_uri or ""},
        )
        self.folder = ClusterPath(spark, spark.catalog.getDatabase(name).locationUri)
        if requested_uri not in (None, self.folder.uri):
            raise ValueError(f"database {name} already lies in {self.folder.uri}")

        period_file = self.folder / "_period"
        if not period_file.exists():
            period_file.write_text(period.value)
        self.period = Period(period_file.read_text())

    @classmethod
    def temporary(
        cls, spark: SparkSession, period: Period = DEFAULT_PERIOD
    ) -> Database:
        """Create an empty database that is removed when the application exits."""
        name = f"scratch_{uuid.uuid4().hex}"
        location = ScratchFolder.until_exit(spark).folder.uri
        database = cls(spark, name, location, period)
        if spark.conf.get("spark.sql.catalogImplementation") != "in-memory":
            atexit.register(database._unregister)
        return database

    def table(self, spec: TableSpec) -> Table:
        """Return the table for `spec`, creating it if it does not exist."""
        table = Table(self, spec)
        table.create()
        return table

    def _unregister(self) -> None:
        if SparkSession.getActiveSession() is not None:
            self.spark.sql(f"DROP DATABASE IF EXISTS {self.name} CASCADE")


class Table:
    """A table in a `Database`. Supports multiple readers but only a single writer."""

    def __init__(self, database: Database, spec: TableSpec):
        self.database = database
        self.spark = database.spark
        self.spec = spec
        self.name = f"{database.name}.{spec.name}"
        self.columns = spec.schema.names
        self._period = database.period
        self._folder = database.folder / spec.name
        self._journal = database.folder / f"_journal/{spec.name}"

    def create(self) -> None:
        """Register the table. An existing folder is reused only if created for this table."""
        if self.spark.catalog.tableExists(self.name):
            return
        folder_existed = self._folder.exists()
        created_marker = self._journal / "created"
        if not created_marker.exists():
            if folder_existed:
                raise FileExistsError(
                    f"{self._folder.uri} exists and is no table of this database"
                )
            created_marker.write_text("")
        self._folder.make_folder()
        partition_clause = (
            f"PARTITIONED BY ({PERIOD_COLUMN} BIGINT)" if self.spec.time_column else ""
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} ({self.spec.schema.toDDL()})"
            f" USING ORC OPTIONS ({_format_sql_options(ORC_OPTIONS)}) {partition_clause} LOCATION :location",
            {"location": self._folder.uri},
        )
        if folder_existed and partition_clause:
            self.spark.catalog.recoverPartitions(self.name)

    def drop(self) -> None:
        """Drop the table and its data, if it exists."""
        if (self._journal / "created").exists():
            self.create()
            self.clear()
        self.spark.sql(f"DROP TABLE IF EXISTS {self.name}")

    def read(self, periods: Collection[int] | None = None) -> DataFrame:
        """Read the table, optionally pruned to the partitions in `periods`."""
        return self._within(self.spark.table(self.name), periods)

    def read_in_small_tasks(self, periods: Collection[int] | None = None) -> DataFrame:
        """Read with small input splits, for data shuffled outside a `small_tasks` block."""
        df = self._within(
            create_small_task_session(self.spark).table(self.name), periods
        )
        # A union inherits the session of its left side, so this rebinds `df` to `self.spark`.
        return self.read().limit(0).unionByName(df)

    def read_for_update(self, periods: Collection[int] | None = None) -> DataFrame:
        """Read the table from the writer job, first recovering any interrupted merge.

        If `is_blank`, returns an empty relation so the optimizer can eliminate joins against it.
        """
        self._recover()
        return self.read().limit(0) if self.is_blank() else self.read(periods)

    def read_for_look_up(self) -> DataFrame:
        """Read the table with a join hint to avoid sorts: broadcast if small, else shuffle hash."""
        _, size_bytes = self._folder.files_and_bytes()
        can_broadcast = size_bytes <= get_size_in_bytes(
            self.spark, "spark.sql.autoBroadcastJoinThreshold"
        )
        return self.read().hint("broadcast" if can_broadcast else "shuffle_hash")

    def period(self, time: str | None = None) -> Column:
        """Return the partition value for `time` (default: the time column); 0 if unpartitioned."""
        return (
            self._period.number(self._date(time)) if self.spec.time_column else lit(0)
        )

    def periods_of(self, df: DataFrame) -> set[int]:
        """Collect the distinct periods in `df`. The result size is bounded by the date range."""
        return set(df.agg(collect_set(self.period())).first()[0])

    def written_periods(self) -> set[int]:
        """List the periods that may contain data from the partition folders, without a scan."""
        self._recover()
        return (
            set(self._folder.partitions(PERIOD_COLUMN))
            if self.spec.time_column
            else {0}
        )

    def arrange(self, df: DataFrame) -> DataFrame:
        """Rebalance `df` by period into evenly sized tasks to avoid writing small files.

        Yearly periods are further split by quarter, as a few years would leave most cores idle.
        """
        if not self.spec.time_column:
            return df
        keys = {PERIOD_COLUMN: self.period(), "_quarter": quarter(self._date())}
        return df.withColumns(keys).hint("rebalance", PERIOD_BUCKETS, *keys).drop(*keys)

    def append(
        self, df: DataFrame, arranged: bool = False, **metrics: Column
    ) -> dict[str, Any]:
        """Append `df` and return the aggregate `metrics` computed over it.

        Columns are selected by name in table order because `insertInto` resolves them by position.
        Set `arranged` if `df` was already rebalanced with `arrange`.
        """
        self._recover()
        df = self._in_table_order(df if arranged else self.arrange(df))
        self._mark_refilled()
        with small_tasks(self.spark):
            metric_values = write_with_metrics(
                lambda output_df: output_df.write.insertInto(self.name), df, metrics
            )
        self.spark.catalog.refreshTable(self.name)
        return metric_values

    def append_unseen(self, df: DataFrame) -> None:
        """Deduplicate `df` and append the rows that are not already in the table. Idempotent.

        Bloom filters pre-filter new and existing rows, so only possible duplicates are compared.
        """
        with small_tasks(self.spark), ScratchFolder(self.spark) as scratch:
            self.append_unseen_batch(self.keep_batch(scratch, df))

    def keep_batch(self, scratch: ScratchFolder, df: DataFrame) -> StagedBatch:
        """Cast `df` to the table schema and materialize it in `scratch`."""
        staged_df, metrics = scratch.keep_measured(
            self._typed(df), size=count("*"), periods=collect_set(self.period())
        )
        return StagedBatch(staged_df, **metrics)

    def append_unseen_batch(self, batch: StagedBatch) -> None:
        """Deduplicate and append an already staged batch. See `append_unseen`."""
        self._recover()
        batch_df = batch.rows
        with small_tasks(self.spark), ScratchFolder(self.spark) as scratch:
            combined_df = batch_df.withColumn("_unseen", lit(True))
            if not self.is_blank():
                existing_df = self.read(batch.periods)
                if batch.size <= USEFUL_KEYS:
                    existing_df = scratch.keep(
                        BloomFilter.of(batch_df).suspects(existing_df)
                    )
                combined_df = combined_df.unionByName(
                    existing_df.withColumn("_unseen", lit(False))
                )
            bloom_filter = BloomFilter.of_repeats(combined_df, self.columns)
            candidate_groups = bloom_filter.suspects(combined_df).groupBy(*self.columns)
            deduplicated_df = candidate_groups.agg(expr("every(_unseen) AS _unseen"))
            self.append(
                bloom_filter.rest(combined_df)
                .unionByName(deduplicated_df)
                .filter("_unseen")
            )

    def is_blank(self) -> bool:
        """Return whether the table has had no writes, even empty ones, since create or clear."""
        return (self._journal / _CLEARED).exists() or not self._folder.holds("[^_.]*")

    def clear(self) -> None:
        """Truncate the table, so that `is_blank` returns true."""
        self._recover()
        if self.is_blank():
            return
        self._empty()
        if (refilled_marker := self._journal / _REFILLED).exists():
            refilled_marker.move_to(self._journal / _CLEARED)
        else:
            (self._journal / _CLEARED).write_text("")

    def merge(self, changes_df: DataFrame, keys: Sequence[str]) -> None:
        """Upsert `changes_df`, replacing all existing rows that match a change on `keys`.

        Changes whose optional `_delete` column is true delete their matches without inserting.
        Keys are compared null-safely. The merge is idempotent, even after an interrupted attempt.
        """
        if self.spec.time_column not in (None, *keys):
            raise ValueError(
                f"the keys of {self.name} must include {self.spec.time_column}"
            )
        self._recover()
        is_upsert = (
            f"NOT {DELETE_FLAG}" if DELETE_FLAG in changes_df.columns else "true"
        )
        if self.is_blank():
            self.append(changes_df.filter(is_upsert))
            return
        with small_tasks(self.spark), ScratchFolder(self.spark) as scratch:
            changes_df, metrics = scratch.keep_measured(
                changes_df, periods=collect_set(self.period())
            )
            self.exchange(
                changes_df.select(*keys),
                changes_df.filter(is_upsert),
                metrics["periods"],
            )

    def exchange(
        self,
        deletes_df: DataFrame,
        inserts_df: DataFrame,
        periods: Collection[int],
        arranged: bool = False,
    ) -> None:
        """Delete the rows that match `deletes_df` on all its columns, and insert `inserts_df`.

        Both inputs must be materialized, fall within `periods`, and not have this table in their
        lineage. Only partitions with deletes are rewritten; inserts into the others are appended.
        An unpartitioned table is rewritten in full. Rows that the Bloom filter rules out as matches
        are copied without a shuffle, unless their partition is fragmented.
        """
        self._recover()
        keys = deletes_df.columns
        deletes_df = self._typed(deletes_df, deletes_df.columns)
        bloom_filter = BloomFilter.of(deletes_df)
        deletes_df = deletes_df.distinct().hint("shuffle_hash")
        rewrite_periods = set() if self.is_blank() else set(periods)
        with small_tasks(self.spark), ScratchFolder(self.spark) as scratch:
            if rewrite_periods:
                candidates_df, metrics = scratch.keep_measured(
                    bloom_filter.suspects(self.read(periods)), size=count("*")
                )
            if rewrite_periods and self.spec.time_column:
                candidate_keys_df = candidates_df.select(*keys)
                candidate_keys_df = (
                    candidate_keys_df.distinct()
                    if self.spec.hot_keys
                    else candidate_keys_df
                )
                matched_keys_df = semi_join(candidate_keys_df, deletes_df, keys)
                rewrite_periods = (
                    self.periods_of(matched_keys_df) if metrics["size"] else set()
                )
            inserts_df, in_rewrite_periods = inserts_df.selectExpr(
                *self.columns
            ), self.period().isin(*rewrite_periods)
            if rewrite_periods:
                join_fn = join_skewed if self.spec.hot_keys else join_null_safe
                fragmented_periods = set(filter(self._is_fragmented, rewrite_periods))
                unclustered_dfs = [
                    join_fn(
                        candidates_df.filter(in_rewrite_periods),
                        deletes_df,
                        keys,
                        "left_anti",
                    )
                ]
                unclustered_dfs.append(
                    bloom_filter.rest(self._read_only(fragmented_periods))
                )
                clustered_dfs = [
                    bloom_filter.rest(
                        self._read_only(rewrite_periods - fragmented_periods)
                    )
                ]
                (clustered_dfs if arranged else unclustered_dfs).append(
                    inserts_df.filter(in_rewrite_periods)
                )
                self.rewrite(
                    _union_all(unclustered_dfs),
                    rewrite_periods,
                    _union_all(clustered_dfs),
                )
        if set(periods) - rewrite_periods:
            self.append(inserts_df.filter(~in_rewrite_periods), arranged)

    def rewrite(
        self,
        df: DataFrame,
        periods: Collection[int],
        clustered_df: DataFrame | None = None,
    ) -> None:
        """Overwrite the partitions in `periods` with `df`, which may be derived from this table.

        `clustered_df` holds additional rows, already clustered by period, that skip the shuffle.

        An overwrite is not atomic: it can fail between deleting old files and moving in new ones.
        The new files are therefore first written, once, to a staging folder. A marker file then
        tracks the truncate and move phases, so that a later run can resume either.
        """
        self._recover()
        logger.info("rewriting %d periods of %s", len(periods), self.name)
        staging = ManagedFolder(self.spark, self._journal.uri, "rewrite")
        staged_df = self.arrange(self._typed(df))
        if clustered_df is not None:
            staged_df = staged_df.unionByName(self._typed(clustered_df))
        writer = staged_df.withColumn(PERIOD_COLUMN, self.period()).write.options(
            **ORC_OPTIONS
        )
        with small_tasks(self.spark):
            writer.partitionBy(PERIOD_COLUMN).orc((staging / "rows").uri)
        if unexpected_periods := set(
            (staging / "rows").partitions(PERIOD_COLUMN)
        ) - set(periods):
            staging.remove()
            raise ValueError(
                f"rows for {self.name} lie in other periods: {sorted(unexpected_periods)}"
            )
        (staging / _PENDING_MARKER).write_text(json.dumps(sorted(periods)))
        self._apply(staging)
        staging.remove()

    def compact(self, periods: Collection[int] | None = None) -> None:
        """Compact the small files left by repeated appends, in `periods` or in the whole table."""
        df = self.read_for_update(periods)
        self.rewrite(df, self.periods_of(df))

    def _recover(self) -> None:
        for marker in self._journal.glob(
            f"rewrite-*/{{{_PENDING_MARKER},{_TRUNCATED_MARKER}}}"
        ):
            logger.warning("completing a rewrite of %s that was cut off", self.name)
            self._apply(marker.parent)

    def _apply(self, staging: ClusterPath) -> None:
        if (marker := staging / _PENDING_MARKER).exists():
            periods = json.loads(marker.read_text())
            run_concurrently(
                self.spark, *(partial(self._empty, period) for period in periods)
            )
            marker.move_to(staging / _TRUNCATED_MARKER)

        self._mark_refilled()
        staged_periods = (staging / "rows").partitions(PERIOD_COLUMN)
        for period in staged_periods:
            target = self._folder_of(period)
            target.make_folder()
            for file in staging.glob(f"rows/{PERIOD_COLUMN}={period}/part-*"):
                file.move_to(target / file.name)
        if staged_periods and self.spec.time_column:
            partition_clauses = " ".join(
                f"PARTITION ({PERIOD_COLUMN} = {period})" for period in staged_periods
            )
            self.spark.sql(
                f"ALTER TABLE {self.name} ADD IF NOT EXISTS {partition_clauses}"
            )
        self.spark.catalog.refreshTable(self.name)
        (staging / _TRUNCATED_MARKER).move_to(staging / _APPLIED_MARKER)

    def _empty(self, period: int | None = None) -> None:
        """Truncate the table, or one partition, by overwriting it with zero rows."""
        values = ["NULL"] * len(self.columns)
        partition_clause = ""
        if self.spec.time_column and period is None:
            values.append("0")
        elif self.spec.time_column:
            partition_clause = f"PARTITION ({PERIOD_COLUMN} = {period})"
        self.spark.sql(
            f"INSERT OVERWRITE {self.name} WITH ({_format_sql_options(_TRUNCATE_OPTIONS)}) {partition_clause}"
            f" SELECT {', '.join(values)} LIMIT 0"
        )

    def _mark_refilled(self) -> None:
        if (cleared_marker := self._journal / _CLEARED).exists():
            cleared_marker.move_to(self._journal / _REFILLED)

    def _folder_of(self, period: int) -> ClusterPath:
        return (
            self._folder / f"{PERIOD_COLUMN}={period}"
            if self.spec.time_column
            else self._folder
        )

    def _is_fragmented(self, period: int) -> bool:
        num_files, size_bytes = self._folder_of(period).files_and_bytes()
        return num_files > MAX_EXTRA_FILES + size_bytes // 2**20

    def _within(self, df: DataFrame, periods: Collection[int] | None) -> DataFrame:
        if isinstance(periods, range) and self.spec.time_column:
            df = df.filter(col(PERIOD_COLUMN).between(periods.start, periods.stop - 1))
        elif periods is not None and self.spec.time_column:
            df = df.filter(
                expr(f"{PERIOD_COLUMN} IN ({', '.join(map(str, periods)) or 'NULL'})")
            )
        return df.drop(PERIOD_COLUMN)

    def _read_only(self, periods: Collection[int]) -> DataFrame:
        """Like `read`, but return no rows if `periods` is empty, even for unpartitioned tables."""
        return self.read(periods) if periods else self.read().limit(0)

    def _typed(self, df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
        schema = [self.spec.schema[name] for name in columns or self.columns]
        return df.selectExpr(
            *(f"CAST({f.name} AS {f.dataType.simpleString()})" for f in schema)
        )

    def _date(self, time: str | None = None) -> Column:
        time_field = self.spec.schema[self.spec.time_column]
        time = time or time_field.name
        return (
            utc_date(time)
            if time_field.dataType == LongType()
            else expr(f"CAST({time} AS DATE)")
        )

    def _in_table_order(self, df: DataFrame) -> DataFrame:
        ordered_df = df.selectExpr(*self.columns)
        return (
            ordered_df.withColumn(PERIOD_COLUMN, self.period())
            if self.spec.time_column
            else ordered_df
        )


def _union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    return reduce(lambda left, right: left.unionByName(right), dfs)


def _format_sql_options(options: dict[str, str]) -> str:
    return ", ".join(f"'{key}' = '{value}'" for key, value in options.items())
