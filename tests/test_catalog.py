import uuid
from collections import Counter
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.types import DateType, IntegerType, StringType, StructType

from tallyway.runtime.files import ClusterPath
from tallyway.schemas import fields
from tallyway.sources.catalog import DELETE_FLAG, Database, TableSpec
from tallyway.sources.periods import Period
from tests.rows import to_multiset, make_df

SCHEMA = StructType(
    fields(DateType(), "day") + fields(StringType(), "k") + fields(IntegerType(), "v")
)
NOTES = TableSpec("notes", SCHEMA, time_column="day")
KEYS = ["day", "k"]

JAN, FEB, MAR, APR = (date(2023, month, 1) for month in range(1, 5))
STORED_ROWS = [(JAN, "a", 1), (JAN, "a", 2), (JAN, None, 3)]
STORED_ROWS += [(FEB, "a", 4), (MAR, "a", 5), (None, "a", 6)]
CHANGES = [
    (JAN, "a", 7, False),
    (FEB, "a", 0, True),
    (APR, "b", 8, False),
    (None, "a", 9, False),
]
EXPECTED_MERGED_ROWS = Counter(
    [(JAN, "a", 7), (JAN, None, 3), (MAR, "a", 5), (APR, "b", 8), (None, "a", 9)]
)


class SimulatedCrash(Exception):
    pass


@pytest.fixture
def open_notes(spark, tmp_path):
    """Return a factory that opens the table as a new application with an empty catalog would."""

    def open_table(period: Period = Period.MONTH):
        return Database(spark, f"db_{uuid.uuid4().hex}", str(tmp_path), period).table(
            NOTES
        )

    return open_table


@pytest.fixture
def notes(spark, open_notes):
    table = open_notes()
    table.append(make_df(spark, STORED_ROWS, SCHEMA))
    return table


@pytest.fixture
def changes(spark):
    return make_df(spark, CHANGES, f"{SCHEMA.toDDL()}, {DELETE_FLAG} boolean")


def files(database_dir: Path, period: int) -> set[Path]:
    return set(database_dir.glob(f"notes/period={period}/*.orc"))


def test_append_resolves_columns_by_name_and_keeps_duplicates(spark, notes):
    notes.append(
        make_df(spark, STORED_ROWS, SCHEMA).selectExpr("v", "0 AS extra", "k", "day")
    )
    assert to_multiset(notes.read()) == Counter(STORED_ROWS * 2)


def test_reopened_table_keeps_rows_and_partitioning(notes, open_notes):
    reopened = open_notes(Period.DAY)
    assert to_multiset(reopened.read()) == Counter(STORED_ROWS)
    assert reopened.periods_of(reopened.read([202302, 0])) == {202302, 0}


def test_merge_does_not_rewrite_unaffected_partitions(notes, changes, tmp_path):
    march_files = files(tmp_path, 202303)
    for _ in range(2):
        notes.merge(changes, KEYS)
        assert to_multiset(notes.read()) == EXPECTED_MERGED_ROWS
    assert march_files and files(tmp_path, 202303) == march_files


@pytest.mark.parametrize("old_files_gone", [False, True])
def test_merge_interrupted_during_overwrite_loses_no_data(
    notes, changes, open_notes, tmp_path, monkeypatch, old_files_gone
):
    def crash(*_):
        if old_files_gone:
            for file in files(tmp_path, 202301):
                file.unlink(missing_ok=True)
        raise SimulatedCrash

    monkeypatch.setattr(notes, "_empty", crash)
    with pytest.raises(SimulatedCrash):
        notes.merge(changes, KEYS)

    reopened = open_notes()
    reopened.merge(changes, KEYS)
    assert to_multiset(reopened.read()) == EXPECTED_MERGED_ROWS


def test_merge_interrupted_between_file_moves_is_recovered_by_next_writer(
    notes, changes, open_notes, monkeypatch
):
    original_move_to = ClusterPath.move_to

    def crash_on_january_partition(file, target):
        if "notes/period=202301" in target.uri:
            raise SimulatedCrash
        original_move_to(file, target)

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(ClusterPath, "move_to", crash_on_january_partition)
        notes.merge(changes, KEYS)
    assert to_multiset(
        open_notes().read_for_update()
    ) == EXPECTED_MERGED_ROWS - Counter([(APR, "b", 8)])


@pytest.mark.parametrize("period", Period)
def test_merge_is_independent_of_partition_granularity(
    spark, open_notes, changes, period
):
    table = open_notes(period)
    table.append(make_df(spark, STORED_ROWS, SCHEMA))
    table.merge(changes, KEYS)
    assert to_multiset(table.read()) == EXPECTED_MERGED_ROWS
    assert to_multiset(
        table.read(period.numbers_in(2023))
    ) == EXPECTED_MERGED_ROWS - Counter([(None, "a", 9)])


def test_staged_files_are_committed_without_rewriting(notes, tmp_path, monkeypatch):
    staged_files, original_apply = set(), notes._apply

    def spy_apply(staging):
        staged_files.update(file.name for file in tmp_path.glob("_journal/**/*.orc"))
        original_apply(staging)

    monkeypatch.setattr(notes, "_apply", spy_apply)
    notes.compact()
    assert staged_files == {
        file.rpartition("/")[2] for file in notes.read().inputFiles()
    }


def test_merge_keys_must_include_time_column(notes, changes):
    with pytest.raises(ValueError, match="must include day"):
        notes.merge(changes, ["k"])


def test_rewrite_rejects_rows_that_would_overwrite_another_partition(spark, notes):
    with pytest.raises(ValueError, match="202303"):
        notes.rewrite(make_df(spark, [(MAR, "b", 0)], SCHEMA), [202301])
    assert to_multiset(notes.read()) == Counter(STORED_ROWS)


def test_append_unseen_deduplicates_and_is_idempotent(spark, notes):
    new_rows = [(JAN, "", 3), (JAN, None, None)]
    for _ in range(2):
        notes.append_unseen(make_df(spark, STORED_ROWS + new_rows * 2, SCHEMA))
        assert to_multiset(notes.read()) == Counter(STORED_ROWS + new_rows)


def test_compaction_preserves_rows_and_reduces_file_count(spark, notes, tmp_path):
    notes.append(make_df(spark, STORED_ROWS, SCHEMA))
    notes.compact([202301])
    assert to_multiset(notes.read()) == Counter(STORED_ROWS * 2)
    assert [len(files(tmp_path, period)) for period in (202301, 202302)] == [1, 2]


def test_dropped_table_is_recreated_empty(notes, open_notes):
    notes.drop()
    assert open_notes().read().isEmpty()


def test_unrelated_directory_at_table_location_is_rejected_and_preserved(
    open_notes, tmp_path
):
    (tmp_path / "notes").mkdir()
    (tmp_path / "notes" / "letter.txt").write_text("keep me")
    with pytest.raises(FileExistsError):
        open_notes()
    assert (tmp_path / "notes" / "letter.txt").read_text() == "keep me"


def test_database_name_and_location_are_validated(spark, database, tmp_path):
    with pytest.raises(ValueError, match="not a database name"):
        Database(spark, "dw; DROP DATABASE dw")
    with pytest.raises(ValueError, match="already lies in"):
        Database(spark, database.name, str(tmp_path))
