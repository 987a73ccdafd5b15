import uuid

import pytest
from pyspark.sql import SparkSession

from tallyway import cli, jobs
from tallyway.queries import discover_queries
from tests.rows import to_multiset, count, to_csv_text, report, make_revision


@pytest.fixture(autouse=True)
def restored_time_zone(configure):
    """Restore the time zone after each test, since the CLI sets it on the existing session."""
    configure({"spark.sql.session.timeZone": "UTC"})


@pytest.fixture
def folder(tmp_path):
    files = {
        "mainData1.csv": to_csv_text(
            [count(), count(hour=24, end_junction_road_name=None)]
        ),
        "revisions.csv": to_csv_text([make_revision(1, lgvs=9)]),
        "weather.txt": f"{report()}\n",
        "regions.csv": "region_id,region_name,region_ons_code\n1,North,R1\n",
        "authorities.csv": "local_authority_ons_code,local_authority_id,local_authority_name,"
        "region_ons_code\nZ1,1,Ashmere,R1\n",
    }
    (tmp_path / "input").mkdir()
    for file_name, text in files.items():
        (tmp_path / "input" / file_name).write_text(text)
    return tmp_path / "input"


@pytest.fixture
def name():
    return f"dw_{uuid.uuid4().hex}"


@pytest.fixture
def run(name, tmp_path, capsys):
    def run_command(*args) -> str:
        cli.main(
            [*map(str, args), "--database", name, "--location", str(tmp_path / "dw")]
        )
        return capsys.readouterr().out

    return run_command


def test_end_to_end_from_initial_load_to_publish(spark, run, name, folder, tmp_path):
    run("load", folder)
    assert run("resume", folder) == "loaded: nothing\n"

    (folder / "mainData2.csv").write_text(
        to_csv_text([count(count_point_id=2, road_name="X2")])
    )
    assert "new_roads: 1, new_facts: 11" in run("deliver", folder)
    run("revise", folder, "--output", tmp_path / "changes")
    changes = spark.read.parquet(str(tmp_path / "changes"))
    assert to_multiset(changes, "vehicle_count", "change") == {(9, "updated"): 1}

    run("compact")
    run("aggregate", "--periods", 202106)
    run("publish", tmp_path / "published")
    assert (
        spark.table(f"{name}.daily_rides").agg({"vehicle_total": "sum"}).first()[0]
        == 136
    )
    assert spark.read.orc(str(tmp_path / "published")).count() == 22
    for report_name in jobs.REPORTS:
        header, *rows = (
            line for line in run("report", report_name).split("\n") if "|" in line
        )
        assert rows, header


def test_invalid_input_leaves_loaded_warehouse_unchanged(
    spark, run, name, folder, tmp_path
):
    run("load", folder)
    original_files = set(tmp_path.glob("dw/**/*.orc"))
    for command in ("load", "deliver", "add-counts", "add-weather", "revise"):
        with pytest.raises(Exception, match="PATH_NOT_FOUND"):
            run(command, tmp_path / "mistyped")
    for invalid_file in ("mainData2.csv", "regions2.csv"):
        (folder / invalid_file).write_text("hour,region_id\n8,2\n")
        with pytest.raises(Exception, match="lacks the columns|CSV header"):
            run("load", folder)
        (folder / invalid_file).unlink()
    assert set(tmp_path.glob("dw/**/*.orc")) == original_files
    assert spark.table(f"{name}.f_rides").count() == 11


def test_withdrawing_count_restores_superseded_count_from_another_directory(
    spark, run, name, folder
):
    conflicting_fields = {"count_point_id": 2, "direction_of_travel": "E"}
    other_dir = folder.parent / "other"
    other_dir.mkdir()
    (other_dir / "mainData.csv").write_text(
        to_csv_text([count(**conflicting_fields)]) + "cut,off\n"
    )
    (other_dir / "weather.txt").write_text(f"{report(description='Fog')}\n")
    (other_dir / "revisions.csv").write_text(
        to_csv_text([make_revision(1, withdrawn=True, **conflicting_fields)])
    )

    def collect_facts():
        rides, weather = (
            spark.table(f"{name}.{table}") for table in ("f_rides", "d_weather")
        )
        return to_multiset(
            rides.join(weather, "d_weather_id"), "direction_of_travel", "description"
        )

    run("load", folder)
    run("add-counts", other_dir)
    assert collect_facts() == {("E", "Rain"): 11}
    assert to_multiset(spark.table(f"{name}.count_line_quarantine"), "raw_line") == {
        ("cut,off",): 1
    }
    run("add-weather", other_dir)
    run("revise", other_dir)
    assert collect_facts() == {("N", "Fog"): 11}


def test_hive_flag_sets_catalog_implementation(monkeypatch):
    def exit_with_catalog(builder):
        raise SystemExit(
            builder._options.get("spark.sql.catalogImplementation", "default")
        )

    monkeypatch.setattr(SparkSession.Builder, "getOrCreate", exit_with_catalog)
    for flags, catalog in ((["--hive"], "hive"), ([], "default")):
        with pytest.raises(SystemExit, match=catalog):
            cli.main(["create", *flags])


def test_loads_only_selected_tables(spark, run, name, folder):
    run("create")
    tables = ("f_rides", "d_road", "d_weather", "d_vehicle_type")
    run("load", folder, "--partial-roads", "--keys", "content", "--tables", *tables)
    assert [
        spark.table(f"{name}.{table}").count() for table in ("f_rides", "d_time")
    ] == [22, 0]


def test_ingest_and_validate_run_before_load(spark, run, name, folder):
    assert f"{name}.ingested_counts" in run("ingest", folder)
    assert spark.table(f"{name}.ingested_counts").count() == 2
    assert "bad_hour" in run("validate", folder)


@pytest.mark.parametrize(
    ("stream", "table", "rows"),
    [
        ("ingest", "distinct_counts", 2),
        ("facts", "f_rides", 11),
        ("sliding-totals", "sliding_traffic", 6),
        ("matches", "weather_matches", 2),
        ("latest-weather", "latest_weather", 1),
        ("monthly-totals", "monthly_totals", 1),
    ],
)
def test_streams_process_available_data_and_terminate(
    spark, run, name, folder, stream, table, rows
):
    run("stream", folder, stream)
    assert spark.table(f"{name}.{table}").count() == rows


def test_lists_and_runs_queries(data_dir, capsys):
    cli.main(["queries"])
    assert capsys.readouterr().out.splitlines()[::2] == list(discover_queries())
    cli.main(["query", "daily_flow_and_peak", str(data_dir / "sf0.001")])
    assert "peak_flow" in capsys.readouterr().out
