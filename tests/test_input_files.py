from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tallyway.schemas import COUNT_COLUMNS, FILE_LINES
from tallyway.sources.archive import Archive
from tallyway.sources.input_folder import InputFolder, write_input_folder
from tests.odd_archive import MALFORMED_LINES, EDGE_CASE_TEXTS, MULTILINE_TEXTS
from tests.rows import DAY, InMemoryInputs, to_multiset, count, to_csv_text


@pytest.mark.parametrize("line_breaks", [False, True])
def test_input_files_round_trip_unchanged(spark, tmp_path, line_breaks):
    texts = [*EDGE_CASE_TEXTS, "nul\0", "\ufeff"] + (
        MULTILINE_TEXTS if line_breaks else []
    )
    timestamps = [
        None,
        datetime(1, 1, 1),
        datetime(2021, 3, 14, 2, 30, 0, 7),
        datetime(9999, 12, 31),
    ]
    rows = [count(road_name=text) for text in texts] + [
        count(count_date=ts) for ts in timestamps
    ]
    inputs = InMemoryInputs(
        spark, [*rows, dict.fromkeys(COUNT_COLUMNS)], MALFORMED_LINES
    )

    folder = write_input_folder(spark, inputs, str(tmp_path))

    assert folder.multiline == (("counts",) if line_breaks else ())
    for dataset in ("counts", "weather_lines", "authorities", "regions"):
        actual, expected = (
            getattr(source, dataset)().toArrow().to_pylist()
            for source in (folder, inputs)
        )
        assert sorted(actual, key=repr) == sorted(expected, key=repr)


def test_columns_are_resolved_by_name_in_all_matching_files(spark, tmp_path):
    for filename, hour in {
        "mainData1.csv": 1,
        "mainData_b.csv": "two",
        "other.csv": 3,
    }.items():
        row = {"remark": "x"} | dict(
            reversed(count(hour=hour, count_date=DAY.date()).items())
        )
        (tmp_path / filename).write_text(to_csv_text([row]))
    counts_df = InputFolder(spark, str(tmp_path)).counts()
    assert to_multiset(counts_df) == to_multiset(
        InMemoryInputs(spark, [count(hour=1), count(hour=None)]).counts()
    )


def test_read_fails_on_missing_column(spark, tmp_path):
    (tmp_path / "regions.csv").write_text("region_id,region_name\n1,North\n")
    with pytest.raises(ValueError, match="lacks the columns region_ons_code"):
        InputFolder(spark, str(tmp_path)).regions()


def test_archive_export_fails_on_missing_columns(spark, tmp_path):
    pq.write_table(pa.table({"region_id": ["1"]}), tmp_path / "traffic_regions.parquet")
    with pytest.raises(
        ValueError, match="lacks the columns region_name, region_ons_code"
    ):
        Archive(spark, str(tmp_path)).lay_out(str(tmp_path / "input"), ["regions"])


def test_read_fails_on_mismatched_headers(spark, tmp_path):
    (tmp_path / "regions1.csv").write_text(
        "region_id,region_name,region_ons_code\n1,North,R1\n"
    )
    (tmp_path / "regions2.csv").write_text(
        "region_name,region_id,region_ons_code\nEast,2,R2\n"
    )
    with pytest.raises(Exception, match="header does not conform"):
        InputFolder(spark, str(tmp_path)).regions().collect()
