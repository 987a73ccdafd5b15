"""Partition sizing that keeps tasks small regardless of table size.

Spark sizes tasks by compressed bytes. Count and fact rows are 30 to 90 times larger in a sort than
on disk, so a default-sized task exceeds its memory and spills.
"""

from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import SparkSession

_BYTE_LIMITS = {
    "spark.sql.files.maxPartitionBytes": 8 * 2**20,
    "spark.sql.files.openCostInBytes": 2**19,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 16 * 2**20,
}

# AQE coalesces small shuffle partitions, but does not split those feeding a sort or aggregation.
_INITIAL_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
MIN_PARTITIONS = 256

# With one open file writer per period, a task does not need to sort its rows by period.
_FILE_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"
MIN_FILE_WRITERS = 16

_lock = Lock()
_active_context_counts: Counter[SparkSession] = Counter()
_original_settings: dict[SparkSession, dict[str, str | None]] = {}


@contextmanager
def small_tasks(spark: SparkSession) -> Iterator[None]:
    """Temporarily configure the session for small tasks, keeping any finer-grained settings.

    Reentrant and thread-safe. The original settings are restored when the last context exits.
    """
    with _lock:
        if not _active_context_counts[spark]:
            overrides = _get_small_task_settings(spark)
            _original_settings[spark] = {
                key: spark.conf.get(key, None) for key in overrides
            }
            _apply_settings(spark, overrides)
        _active_context_counts[spark] += 1
    try:
        yield
    finally:
        with _lock:
            _active_context_counts[spark] -= 1
            if not _active_context_counts[spark]:
                del _active_context_counts[spark]
                _apply_settings(spark, _original_settings.pop(spark))


def create_small_task_session(spark: SparkSession) -> SparkSession:
    """Create a session with the settings of `spark` plus the small-task overrides.

    Tables loaded through it use small input splits, regardless of when the scan runs.
    """
    session = spark.newSession()
    inherited_settings = dict(spark.conf.getAll.items() - session.conf.getAll.items())
    _apply_settings(session, inherited_settings | _get_small_task_settings(spark))
    return session


def get_size_in_bytes(spark: SparkSession, key: str) -> int:
    """Parse a size setting such as `64MB` into a number of bytes."""
    size_str = spark.conf.get(key).strip().lower().removesuffix("b")
    return int(size_str.rstrip("kmgtp")) * 1024 ** ("kmgtp".find(size_str[-1]) + 1)


def _get_small_task_settings(spark: SparkSession) -> dict[str, str | None]:
    num_partitions = spark.conf.get(_INITIAL_PARTITIONS_KEY, None) or spark.conf.get(
        "spark.sql.shuffle.partitions"
    )
    settings = {
        key: min(get_size_in_bytes(spark, key), limit)
        for key, limit in _BYTE_LIMITS.items()
    }
    settings[_INITIAL_PARTITIONS_KEY] = max(int(num_partitions), MIN_PARTITIONS)
    settings[_FILE_WRITERS_KEY] = max(
        int(spark.conf.get(_FILE_WRITERS_KEY)), MIN_FILE_WRITERS
    )
    return {key: str(value) for key, value in settings.items()}


def _apply_settings(spark: SparkSession, settings: dict[str, str | None]) -> None:
    for key, value in settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
