"""Write streams to database tables."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tallyway.sources.catalog import Database


@dataclass(frozen=True)
class Sink:
    """The target database, checkpoint location and trigger for streaming jobs.

    With an `interval` such as "1 minute", a job runs until it is stopped. Without one, it processes
    the available data and terminates. On restart it resumes from its checkpoint and reprocesses any
    interrupted batch, so every batch handler must be idempotent.
    """

    database: Database
    interval: str | None = None

    def writer(self, df: DataFrame, name: str) -> DataStreamWriter:
        """Create a stream writer with the configured trigger and a checkpoint.

        The checkpoint is stored alongside the tables because it is only valid together with them.
        """
        checkpoint = self.database.folder / f"_checkpoints/{name}"
        writer = df.writeStream.option("checkpointLocation", checkpoint.uri)
        if self.interval:
            return writer.trigger(processingTime=self.interval)
        return writer.trigger(availableNow=True)

    def for_each_batch(
        self, df: DataFrame, name: str, batch_handler: Callable[[DataFrame, int], None]
    ) -> StreamingQuery:
        """Start a query that calls `batch_handler` with each micro-batch and its ID.

        The query runs in update mode, so an aggregation emits only the groups that changed.
        """
        return (
            self.writer(df, name)
            .outputMode("update")
            .foreachBatch(batch_handler)
            .start()
        )


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others."""
    try:
        while not all([query.awaitTermination(1) for query in queries]):
            pass
    finally:
        for query in queries:
            query.stop()
