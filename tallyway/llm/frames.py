"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from tallyway.runtime.scratch import ScratchFolder

_LOW_FOOTPRINT_SPARK_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "4000000",
}

# Workers are reused across tasks, so Arrow and NumPy share one allocator that releases freed memory.
_WORKER_ALLOCATOR_ENV = {
    "ARROW_DEFAULT_MEMORY_POOL": "system",
    "NUMPY_MADVISE_HUGEPAGE": "0",
    "MALLOC_MMAP_THRESHOLD_": str(2 * 2**20),
    "MALLOC_TRIM_THRESHOLD_": str(16 * 2**20),
}

_MAX_BUCKETS_CONF_KEY = "spark.sql.sources.bucketing.maxBuckets"


def configure_python_workers(spark: SparkSession) -> None:
    """Add the library's location on the driver to the Python workers' `PYTHONPATH`.

    This is enough on a single machine or a shared mount; otherwise ship it with `--py-files`. The
    workers also get the library's allocator settings, unless the session overrides them.
    """
    environment = spark.sparkContext.environment
    environment.update(_WORKER_ALLOCATOR_ENV | environment)
    python_paths = [
        path for path in environment.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    root = str(Path(__file__).resolve().parents[2])
    if root not in python_paths:
        environment["PYTHONPATH"] = os.pathsep.join([*python_paths, root])


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, cast to the types that the operators expect."""
    return docs.select(col("doc_id").cast("long"), col("text").cast("string"))


def pack_passthrough_columns(
    df: DataFrame, output_columns: Sequence[str], **working_columns: Column
) -> DataFrame:
    """Pack the input columns into the struct `own` to avoid name clashes, and add `working_columns`.

    Input columns with the same name as one of the `output_columns` are dropped.
    """
    excluded_names = {name.lower() for name in output_columns}
    passthrough_columns = [
        column_named(name) for name in df.columns if name.lower() not in excluded_names
    ]
    aliased_columns = (column.alias(name) for name, column in working_columns.items())
    return df.select(struct(*passthrough_columns).alias("own"), *aliased_columns)


def unpack_passthrough_columns(
    df: DataFrame, output_columns: Sequence[str]
) -> DataFrame:
    """Select the columns packed by `pack_passthrough_columns`, followed by `output_columns`."""
    return df.select("own.*", *output_columns)


def column_named(name: str) -> Column:
    """Return the column with exactly this name, even if it contains dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def compute_num_partitions(
    total: int | None, partition_size: int, min_partitions: int = 1
) -> int:
    """Return the number of partitions needed for `total` items, at least `min_partitions`."""
    return max(min_partitions, -(-(total or 0) // partition_size))


def materialise_result(df: DataFrame) -> DataFrame:
    """Materialise `df` in the shared scratch folder for the lifetime of the application."""
    return ScratchFolder.until_exit(df.sparkSession).keep(df)


def materialise_bucketed(df: DataFrame, key: str, num_buckets: int) -> DataFrame:
    """Like `materialise_result`, but bucketed so that joining or grouping by `key` needs no shuffle.

    Only catalog tables can be bucketed. The table is external, so its files remain after the drop.
    """
    spark = df.sparkSession
    name = f"bucketed_{uuid.uuid4().hex}"
    writer = df.write.bucketBy(
        min(num_buckets, int(spark.conf.get(_MAX_BUCKETS_CONF_KEY))), key
    )
    writer.saveAsTable(
        name, "parquet", path=ScratchFolder.until_exit(spark).path("rows")
    )
    try:
        return spark.table(name)
    finally:
        spark.sql(f"DROP TABLE {name}")


@contextmanager
def frugally(spark: SparkSession) -> Iterator[None]:
    """Temporarily configure Spark to reduce the disk and memory use of materialised steps.

    Spark deletes a step's shuffle files as soon as it is materialised, rather than at a later
    garbage collection. It also sends smaller batches to Python, as both sides buffer them off-heap.
    """
    original_conf = {key: spark.conf.get(key) for key in _LOW_FOOTPRINT_SPARK_CONF}
    for key, value in _LOW_FOOTPRINT_SPARK_CONF.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


@contextmanager
def workspace(spark: SparkSession) -> Iterator[ScratchFolder]:
    """Yield a scratch folder for a job's materialised steps, with the `frugally` settings applied."""
    with frugally(spark), ScratchFolder(spark) as scratch:
        yield scratch
