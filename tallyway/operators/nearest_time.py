"""Nearest-in-time and as-of joins that avoid the row explosion of a range join."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import expr

from tallyway.operators.joins import look_up
from tallyway.operators.ranking import first_per_group

# Time block width as a multiple of the tolerance. One event in eight lies near a block boundary
# and is replicated.
TOLERANCES_PER_BLOCK = 16


@dataclass(frozen=True)
class NearestTimeMatcher:
    """Matches each row to the event with the same key that is nearest in time.

    Times are integers, and an event matches only if it is strictly less than `tolerance` away. With
    `past_only`, events after the row are ignored. Ties go to the earlier event, then to the
    smallest by the event's other columns, in column order. A null key or time never matches.

    Both sides are first deduplicated by key and time, with a map-side combine. They are then
    unioned and partitioned by key and time block, and each row finds its previous and next event
    with a window. The block width thus bounds each window partition, however skewed the keys or
    timestamps are. Set `unique_events` if the events are already deduplicated.
    """

    key: str
    time: str
    event_key: str
    event_time: str
    tolerance: int
    past_only: bool = False
    unique_events: bool = False

    def __post_init__(self) -> None:
        if self.tolerance < 1:
            raise ValueError("the tolerance must be at least 1")

    def join(
        self,
        df: DataFrame,
        events: DataFrame,
        how: str = "left",
        moments: DataFrame | None = None,
    ) -> DataFrame:
        """Add the matching event's columns to each row of `df`; "inner" drops unmatched rows.

        `df` is evaluated twice unless `moments` gives a cheaper source of all its keys and times.
        """
        join_keys = [self.key, self.time]
        moments = (
            (df if moments is None else moments).select(*join_keys).dropna().distinct()
        )
        matches = self.match(moments, events).filter(f"{self.event_time} IS NOT NULL")
        return look_up(df, matches, join_keys, how).select(
            *df.columns, *self._event_columns(events)
        )

    def match(self, moments: DataFrame, events: DataFrame) -> DataFrame:
        """Left-join events to rows already unique by key and time, saving a shuffle over `join`."""
        event_columns = self._event_columns(events)
        if shared_columns := set(event_columns) & set(moments.columns):
            raise ValueError(f"both sides have the columns {sorted(shared_columns)}")

        block_width = self.tolerance * TOLERANCES_PER_BLOCK
        queries = moments.selectExpr(
            "*",
            f"{self.time} AS _at",
            f"floor({self.time} / {block_width}) AS _block",
            "true AS _asked",
        )
        timeline = queries.unionByName(
            self._offered(events, block_width), allowMissingColumns=True
        )
        block_window = Window.partitionBy("_block", self.key).orderBy("_at", "_asked")
        return (
            timeline.withColumns(
                {
                    "_before": expr("lag(_event) IGNORE NULLS").over(block_window),
                    "_after": expr("lead(_event) IGNORE NULLS").over(block_window),
                }
            )
            .filter("_asked")
            .withColumn("_event", self._nearer())
            .select(*moments.columns, "_event.*")
        )

    def _event_columns(self, events: DataFrame) -> list[str]:
        return [name for name in events.columns if name != self.event_key]

    def _offered(self, events: DataFrame, block_width: int) -> DataFrame:
        """Deduplicate events by key and time, and replicate each to every block within tolerance."""
        columns = self._event_columns(events)
        dedup_keys = [self.event_time, self.event_key]
        max_gap = self.tolerance - 1
        first_block, last_block = (
            f"floor(({self.event_time} {sign} {max_gap}) / {block_width})"
            for sign in "-+"
        )
        events = events.dropna(subset=dedup_keys)
        deduplicated = (
            events
            if self.unique_events
            else first_per_group(events, dedup_keys, columns)
        )
        return deduplicated.selectExpr(
            f"{self.event_key} AS {self.key}",
            f"{self.event_time} AS _at",
            f"explode(sequence({first_block}, {last_block})) AS _block",
            "false AS _asked",
            f"struct({', '.join(columns)}) AS _event",
        )

    def _nearer(self) -> Column:
        gap_before = f"_at - _before.{self.event_time}"
        gap_after = f"_after.{self.event_time} - _at"
        when_before = f"WHEN {gap_before} < {self.tolerance} THEN _before"
        when_after = (
            f"WHEN {gap_after} < least({gap_before}, {self.tolerance}) THEN _after"
        )
        return expr(
            f"CASE {when_before} END"
            if self.past_only
            else f"CASE {when_after} {when_before} END"
        )
