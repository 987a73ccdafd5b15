"""Source tables (counts, revisions and reports) used to update the fact table incrementally."""

from collections.abc import Collection
from dataclasses import astuple

from pyspark.sql import DataFrame

from tallyway.functions.clock import count_time
from tallyway.plans.facts import FactRules
from tallyway.plans.revisions import apply_revisions, get_latest_revisions
from tallyway.plans.star import (
    DELIVERED_COUNTS,
    FACT_RULES,
    RECEIVED_REVISIONS,
    USABLE_REPORTS,
    PENDING_REPORTS,
)
from tallyway.runtime.parallel import run_concurrently
from tallyway.sources.catalog import Database
from tallyway.sources.constants import create_inline_table


class FactSources:
    """Append-only source tables, whose contents do not depend on the order of updates.

    Counts and revisions are partitioned like the fact table. An observation has a single count
    time, so all counts and revisions that affect a fact are in that fact's period.
    """

    def __init__(self, database: Database):
        self.counts = database.table(DELIVERED_COUNTS)
        self.revisions = database.table(RECEIVED_REVISIONS)
        self.usable_reports = database.table(USABLE_REPORTS)
        self.waiting_reports = database.table(PENDING_REPORTS)
        self._rules = database.table(FACT_RULES)

    def rules(self) -> FactRules | None:
        """Return the rules used to build the facts, or None if their sources were not stored."""
        row = None if self._rules.is_blank() else self._rules.read().first()
        return row and FactRules(*row)

    def adopt_rules(self, rules: FactRules) -> None:
        """Store the rules on the first load, and raise ValueError if a later load's rules differ."""
        stored_rules, table = self.rules(), self._rules
        if stored_rules is None:
            table.append(
                create_inline_table(table.spark, [astuple(rules)], FACT_RULES.schema)
            )
        elif stored_rules != rules:
            raise ValueError(f"the stored facts follow other rules: {stored_rules}")

    def record_load(
        self, rules: FactRules, counts: DataFrame, keyed_reports: DataFrame
    ) -> None:
        """Store the inputs of a fact load."""
        self.adopt_rules(rules)
        run_concurrently(
            self.counts.spark,
            lambda: self.counts.append(counts.withColumn("count_time", count_time())),
            lambda: self.usable_reports.append(
                keyed_reports.filter("d_weather_id IS NOT NULL")
            ),
            lambda: self.waiting_reports.append(
                keyed_reports.filter("d_weather_id IS NULL")
            ),
        )

    def winners(self, periods: Collection[int] | None = None) -> DataFrame:
        """Return the latest revision of each observation in `periods` (default: all)."""
        return get_latest_revisions(self.revisions.read_for_update(periods))

    def current_counts(self) -> DataFrame:
        """Return all delivered counts with the latest revisions applied."""
        return apply_revisions(self.counts.read(), self.winners())
