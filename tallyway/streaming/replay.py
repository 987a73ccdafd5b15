"""Replay archived tables through the streaming jobs for backfills or testing."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tallyway.runtime.files import ClusterPath
from tallyway.runtime.scratch import ScratchFolder
from tallyway.runtime.sizing import small_tasks
from tallyway.sources.input_folder import COUNT_FILES, ROWS_PER_FILE, write_csv
from tallyway.streaming.inbox import LandingZone
from tallyway.streaming.sink import await_all

NUM_REPLAY_BATCHES = 3

# Gzip is not splittable, so each file is read by a single task.
ROWS_PER_GZIPPED_FILE = 250_000


@dataclass(frozen=True)
class ReplayFeed:
    """A table staged as files, and the `stream` that reads them once they are moved to `inbox`."""

    stream: DataFrame
    waiting: Sequence[ClusterPath]
    inbox: ClusterPath
    name_pattern: str

    @classmethod
    def as_parquet(cls, scratch: ScratchFolder, df: DataFrame) -> ReplayFeed:
        staging_dir, inbox = _create_feed_folders(scratch)
        df.write.option("maxRecordsPerFile", _get_rows_per_file(df)).parquet(
            staging_dir.uri
        )
        stream = LandingZone(scratch.spark, inbox.uri).parquet(df.schema)
        return cls(stream, staging_dir.glob("part-*"), inbox, "*.parquet")

    @classmethod
    def as_count_files(cls, scratch: ScratchFolder, counts: DataFrame) -> ReplayFeed:
        staging_dir, inbox = _create_feed_folders(scratch)
        rows_per_file = min(_get_rows_per_file(counts), ROWS_PER_GZIPPED_FILE)
        multiline = write_csv(counts, staging_dir.uri, rows_per_file, gzipped=True)
        landing_zone = LandingZone(
            scratch.spark, inbox.uri, ["counts"] if multiline else [], gzipped=True
        )
        return cls(
            landing_zone.counts(),
            staging_dir.glob("part-*"),
            inbox,
            f"{COUNT_FILES}.gz",
        )

    def land(self, batch_index: int) -> None:
        """Move the files of one replay batch into the inbox. `batch_index` is zero-based."""
        for file_index, file in enumerate(self.waiting):
            if file_index * NUM_REPLAY_BATCHES // len(self.waiting) == batch_index:
                file.move_to(
                    self.inbox / self.name_pattern.replace("*", f"{file_index:06}")
                )


def replay(
    start_job: Callable[[], Sequence[StreamingQuery]], *feeds: ReplayFeed
) -> None:
    """Replay the feeds in batches, restarting the job from its checkpoint for each batch."""
    for batch_index in range(NUM_REPLAY_BATCHES):
        for feed in feeds:
            feed.land(batch_index)
        with small_tasks(feeds[0].stream.sparkSession):
            await_all(start_job())


def _create_feed_folders(scratch: ScratchFolder) -> tuple[ClusterPath, ClusterPath]:
    staging_dir, inbox = (
        ClusterPath(scratch.spark, scratch.path(label)) for label in ("held", "inbox")
    )
    inbox.make_folder()
    return staging_dir, inbox


def _get_rows_per_file(df: DataFrame) -> int:
    """Return a per-file row limit low enough for every replay batch to receive files."""
    return min(math.ceil(df.count() / (2 * NUM_REPLAY_BATCHES)), ROWS_PER_FILE)
