"""Incrementally maintain monthly totals from a stream of corrections and withdrawals.

A revision retracts its observation's previous contribution and adds its own. To look up that
contribution, a ledger records every revision that was the latest for its observation on arrival.
Ledger entries and totals store the ID of the batch that wrote them, which makes retries
idempotent: a retried batch reads the same prior state and never updates a total twice.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, lit, struct
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, LongType, StringType, StructType

from tallyway.operators.joins import join_null_safe, semi_join
from tallyway.plans.revisions import get_latest_revisions
from tallyway.runtime.parallel import run_concurrently
from tallyway.runtime.scratch import ScratchFolder
from tallyway.schemas import AUTHORITY, COUNTS, OBSERVATION_KEY, REVISIONS, fields
from tallyway.sources.catalog import Table, TableSpec
from tallyway.streaming.sink import Sink

MONTH = (AUTHORITY, "month_start")
MEASURES = ("count_rows", "revised_rows", "vehicle_total")

_COUNT_INPUT_COLUMNS = (*OBSERVATION_KEY, AUTHORITY, "all_motor_vehicles")
_REVISION_INPUT_COLUMNS = (
    "revision_id",
    "received_at",
    "withdrawn",
    *_COUNT_INPUT_COLUMNS,
)
_INITIAL_BATCH_ID = -1

INITIAL_COUNTS = TableSpec(
    "opening_counts",
    StructType([COUNTS[name] for name in _COUNT_INPUT_COLUMNS]),
    time_column="count_date",
)
REVISION_LEDGER = TableSpec(
    "revision_ledger",
    StructType(
        [REVISIONS[name] for name in _REVISION_INPUT_COLUMNS]
        + fields(LongType(), "batch_id")
    ),
    time_column="count_date",
)
MONTHLY_TOTALS = TableSpec(
    "monthly_totals",
    StructType(
        fields(StringType(), AUTHORITY)
        + fields(DateType(), "month_start")
        + fields(LongType(), *MEASURES, "batch_id")
    ),
)


@dataclass(frozen=True)
class MonthlyTotals:
    """Row counts and motor vehicle totals per authority and month, updated as revisions arrive."""

    sink: Sink

    def open(self, counts: DataFrame) -> None:
        """Store the baseline counts and their totals. Does nothing if already initialised."""
        init_marker = self.sink.database.folder / f"_checkpoints/{INITIAL_COUNTS.name}"
        if init_marker.exists():
            return
        counts_table = self._table(INITIAL_COUNTS)
        totals_table = self._table(MONTHLY_TOTALS)
        counts_table.clear()
        totals_table.clear()
        initial_totals = _sum_deltas_by_month(
            _to_signed_deltas(counts, sign=1, revised=False)
        )
        run_concurrently(
            counts_table.spark,
            lambda: counts_table.append(counts.select(*_COUNT_INPUT_COLUMNS)),
            lambda: totals_table.append(
                initial_totals.withColumn("batch_id", lit(_INITIAL_BATCH_ID))
            ),
        )
        init_marker.write_text("")

    def follow(self, revisions: DataFrame) -> list[StreamingQuery]:
        """Start applying a stream of revisions, which may arrive out of order."""
        return [self.sink.for_each_batch(revisions, MONTHLY_TOTALS.name, self._apply)]

    def current(self) -> DataFrame:
        """Return the current totals, excluding months with no rows."""
        return (
            self._table(MONTHLY_TOTALS).read().filter("count_rows > 0").drop("batch_id")
        )

    def _table(self, spec: TableSpec) -> Table:
        return self.sink.database.table(spec)

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        ledger = self._table(REVISION_LEDGER)
        with ScratchFolder(ledger.spark) as scratch:
            latest, metrics = scratch.keep_measured(
                get_latest_revisions(batch_df.select(*_REVISION_INPUT_COLUMNS)),
                periods=collect_set(ledger.period()),
            )
            history = ledger.read_for_update(metrics["periods"]).filter(
                f"batch_id < {batch_id}"
            )
            previous = get_latest_revisions(
                semi_join(history, latest, OBSERVATION_KEY)
            ).select(*OBSERVATION_KEY, struct(*_REVISION_INPUT_COLUMNS).alias("beaten"))
            is_newer = (
                "(received_at, revision_id) > (beaten.received_at, beaten.revision_id)"
            )
            candidates = join_null_safe(latest, previous, OBSERVATION_KEY, "left")
            accepted = scratch.keep(candidates.filter(f"beaten IS NULL OR {is_newer}"))

            initial_counts = self._table(INITIAL_COUNTS).read(metrics["periods"])
            superseded_counts = semi_join(
                initial_counts, accepted.filter("beaten IS NULL"), OBSERVATION_KEY
            )
            superseded_revisions = accepted.select("beaten.*").filter("NOT withdrawn")
            deltas = (
                _to_signed_deltas(
                    accepted.filter("NOT withdrawn"), sign=1, revised=True
                )
                .unionByName(
                    _to_signed_deltas(superseded_revisions, sign=-1, revised=True)
                )
                .unionByName(
                    _to_signed_deltas(superseded_counts, sign=-1, revised=False)
                )
            )
            run_concurrently(
                ledger.spark,
                lambda: ledger.append_unseen(
                    accepted.withColumn("batch_id", lit(batch_id))
                ),
                lambda: self._add_to_totals(_sum_deltas_by_month(deltas), batch_id),
            )

    def _add_to_totals(self, deltas: DataFrame, batch_id: int) -> None:
        totals_table = self._table(MONTHLY_TOTALS)
        stored = totals_table.read_for_update().select(
            *MONTH, struct("*").alias("stored")
        )
        updated = (
            join_null_safe(deltas, stored, MONTH, "left")
            .filter(f"stored IS NULL OR stored.batch_id < {batch_id}")
            .selectExpr(
                *MONTH,
                *(
                    f"{name} + coalesce(stored.{name}, 0) AS {name}"
                    for name in MEASURES
                ),
                f"{batch_id}L AS batch_id",
            )
        )
        totals_table.merge(updated, MONTH)


def _to_signed_deltas(df: DataFrame, sign: int, revised: bool) -> DataFrame:
    return df.selectExpr(
        AUTHORITY,
        "trunc(CAST(count_date AS DATE), 'MONTH') AS month_start",
        f"{sign} AS count_rows",
        f"{sign if revised else 0} AS revised_rows",
        f"{sign} * greatest(all_motor_vehicles, 0) AS vehicle_total",
    )


def _sum_deltas_by_month(deltas: DataFrame) -> DataFrame:
    return deltas.groupBy(*MONTH).agg(*(F.sum(name).alias(name) for name in MEASURES))
