"""Materialization of intermediate results in the shared `spark.checkpoint.dir` folder.

Materialized data survives executor loss, truncates the lineage of iterative jobs, and gives the
planner accurate size statistics, so Spark only broadcasts it if it really is small.
"""

from __future__ import annotations

import tempfile
import uuid
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession

from tallyway.runtime.files import ManagedFolder
from tallyway.runtime.metrics import write_with_metrics

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. It may be unset only in local mode."""
    context = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or context.getCheckpointDir()
    if folder:
        return folder
    if not context.master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="tallyway-"))
    return context.getCheckpointDir()


class ScratchFolder:
    """A private temporary folder under the shared checkpoint folder.

    When used as a context manager, the folder is deleted on exit. Use `ScratchFolder.until_exit`
    for results that the caller reads later; that folder is kept until the application exits.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.folder = ManagedFolder(spark, get_shared_folder(spark), "scratch")
        self._kept: dict[DataFrame, str] = {}

    @classmethod
    def until_exit(cls, spark: SparkSession) -> ScratchFolder:
        scratch = cls(spark)
        scratch.folder.remove_at_exit()
        return scratch

    def __enter__(self) -> ScratchFolder:
        return self

    def __exit__(self, *_: object) -> None:
        self.folder.remove()

    def path(self, prefix: str) -> str:
        """Return a unique path in this folder."""
        return f"{self.folder.uri}/{prefix}-{uuid.uuid4().hex[:12]}"

    def keep(self, df: DataFrame) -> DataFrame:
        """Materialize `df` as Parquet and return a DataFrame that reads it back."""
        return self.keep_measured(df)[0]

    def keep_measured(
        self, df: DataFrame, **metrics: Column
    ) -> tuple[DataFrame, dict[str, Any]]:
        """Materialize `df` like `keep`, and compute the aggregate `metrics` in the same pass."""
        path = self.path("rows")
        metric_values = write_with_metrics(
            lambda output_df: output_df.write.parquet(path), df, metrics
        )
        materialized_df = self.spark.read.schema(df.schema).parquet(path)
        self._kept[materialized_df] = path.rpartition("/")[2]
        return materialized_df, metric_values

    def release(self, materialized_df: DataFrame) -> None:
        """Delete the files behind a DataFrame returned by `keep`. It must not be read again."""
        self.folder.remove_entry(self._kept.pop(materialized_df))
