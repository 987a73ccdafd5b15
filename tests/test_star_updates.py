import shutil
import uuid
from datetime import date, datetime
from pathlib import Path

import pytest

from tallyway.plans import facts, revisions
from tallyway.plans.facts import FactRules
from tallyway.plans.star import Star
from tallyway.schemas import REVISIONS
from tallyway.sources.catalog import Database
from tests.rows import (
    InMemoryInputs,
    to_multiset,
    count,
    make_df,
    report,
    make_revision,
)

LATER_DATE = datetime(2022, 2, 1)
WEATHER_LINES = [report(), report(LATER_DATE, "Snow")]
COUNTS = [
    count(),
    count(direction_of_travel="S", lgvs=50),
    count(count_date=LATER_DATE),
]


def counts(spark, rows):
    return InMemoryInputs(spark, rows).counts()


def weather(spark, lines):
    return InMemoryInputs(spark, lines=lines).weather_lines()


def build_full_load_facts(spark, counts_df, lines=WEATHER_LINES, rules=FactRules()):
    """Return the fact rows that a full load of the counts would produce, as a multiset."""
    road_hours_df = facts.build_labelled_road_hours(
        counts_df, weather(spark, lines), rules
    )
    return to_multiset(facts.named_facts(road_hours_df))


def create_star_schema(spark, folder):
    return Star(Database(spark, f"dw_{uuid.uuid4().hex}", str(folder)))


def corrupt_period_files(database, period):
    """Corrupt every ORC file in a period's partitions so that any job reading them fails."""
    files = list(
        Path(database.folder.uri.removeprefix("file:")).glob(f"*/period={period}/*.orc")
    )
    assert files
    for file in files:
        file.write_bytes(bytes(file.stat().st_size))


def test_merge_ignores_late_arriving_older_revisions(spark, database):
    table = database.table(revisions.STORED_COUNTS)
    revisions.store_counts(table, counts(spark, [count(), count(hour=9)]))
    newer_revisions = [
        make_revision(1, 5, withdrawn=True),
        make_revision(2, 5, hour=9, lgvs=1),
    ]
    for batch in (
        newer_revisions,
        [
            make_revision(3, 4),
            make_revision(4, 4, hour=9, lgvs=2),
            make_revision(5, hour=10),
        ],
    ):
        revisions.merge_revisions(table, make_df(spark, batch, REVISIONS))
    assert to_multiset(table.read(), "hour", "lgvs", "revision_id") == {
        (9, 1, 2): 1,
        (10, 5, 5): 1,
    }
