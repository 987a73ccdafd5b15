import os
import sys
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from tallyway.plans.star import Star
from tallyway.queries import discover_queries
from tallyway.runtime.scratch import SHARED_FOLDER_SETTING, ScratchFolder
from tallyway.runtime.session import session_builder
from tallyway.sources.catalog import Database
from tallyway.sources.periods import DEFAULT_PERIOD, Period
from tests.odd_archive import write_archive, write_edge_case_archive

# Planning dominates query time on small tables, so run several queries concurrently.
MAX_CONCURRENT_QUERIES = 5

# Small jobs finish before the optimising JIT compiler pays off. Much of their time is spent on the
# subprocess Hadoop spawns for each local file, which is also why the session disables checksums
# and _SUCCESS markers.
JAVA_OPTIONS = (
    "-XX:TieredStopAtLevel=1",
    "-XX:ReservedCodeCacheSize=512m",
    "-Djdk.lang.Process.launchMechanism="
    + ("vfork" if sys.platform == "linux" else "posix_spawn"),
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session in a time zone far from UTC, with DST, to expose time zone dependencies."""
    settings = {
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        SHARED_FOLDER_SETTING: str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "8g",
        "spark.driver.extraJavaOptions": " ".join(JAVA_OPTIONS),
        "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        "spark.hadoop.mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
        "spark.sql.codegen.cache.maxEntries": "5000",
        "spark.ui.showConsoleProgress": "false",
    }
    session = (
        session_builder("tests").master("local[*]").config(map=settings).getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def archives(tmp_path_factory, data_dir):
    edge_case_dir = tmp_path_factory.mktemp("odd")
    empty_dir = tmp_path_factory.mktemp("empty")
    write_edge_case_archive(edge_case_dir)
    write_archive(empty_dir, {})
    return {"odd": edge_case_dir, "empty": empty_dir, "sample": data_dir / "sf0.01"}


@pytest.fixture(scope="session", autouse=True)
def running_queries(request):
    """Yield a future for each (query, archive) pair that a selected test requests via `outcome`.

    The queries start with the first test and run in the background, in a separate Spark session,
    while earlier tests execute.
    """
    outcome_tests = [
        item for item in request.session.items if "outcome" in item.fixturenames
    ]
    if not outcome_tests:
        yield {}
        return
    session, archive_dirs = (
        request.getfixturevalue(name) for name in ("spark", "archives")
    )
    session, queries = session.newSession(), discover_queries()

    def run_query(query_name: str, archive_name: str):
        return queries[query_name](session, str(archive_dirs[archive_name])).toArrow()

    cases = dict.fromkeys(item.callspec.params["outcome"] for item in outcome_tests)
    with ThreadPoolExecutor(MAX_CONCURRENT_QUERIES) as pool:
        yield {case: pool.submit(run_query, *case) for case in cases}
        pool.shutdown(cancel_futures=True)


@pytest.fixture
def scratch(spark):
    with ScratchFolder(spark) as folder:
        yield folder


@pytest.fixture
def period() -> Period:
    """Return the database's partition granularity. Tests can override it by parametrising."""
    return DEFAULT_PERIOD


@pytest.fixture
def database(spark, period) -> Database:
    return Database.temporary(spark, period)


@pytest.fixture
def star(database) -> Star:
    return Star(database)


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark session settings for the duration of the test."""
    original_settings = {}

    def override_settings(settings: dict[str, str]) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield override_settings
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
