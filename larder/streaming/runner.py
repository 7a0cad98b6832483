"""Write a stream to a store, committing each micro-batch exactly once.

The streams have no watermark because late data must never be dropped. Long-lived state is therefore
persisted in the store's tables, and Spark's own state holds at most one row per hour.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from larder.sources.tables import stream_table
from larder.storage.scratch import materialized_meanwhile
from larder.storage.store import Commit, Store, Table

ApplyBatch = Callable[[DataFrame, Commit], object]


@dataclass(frozen=True)
class Pace:
    """Micro-batch size and trigger settings for a stream.

    Attributes:
        files_per_batch: Maximum files per table in one micro-batch; if None, 128 MB per core.
        interval: Processing-time trigger interval for a long-running job, such as ``"5 minutes"``.
            If None, the job processes all available data and then returns.
    """

    files_per_batch: int | None = None
    interval: str | None = None


class StreamJob:
    """A streaming job with its input directory, output store and trigger settings.

    The checkpoint is kept in the store, so a restarted job resumes where it stopped. If Spark
    replays the last batch, the store recognizes its batch ID and skips it.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str, output_dir: str | None, pace: Pace
    ):
        self.spark = spark
        self.data_dir = data_dir
        self.store = Store(spark, output_dir)
        self.pace = pace

    def read(self, table: str) -> DataFrame:
        """Read a raw table as a stream with its declared schema."""
        return stream_table(self.spark, self.data_dir, table, self.pace.files_per_batch)

    def maintain(self, table: Table, updates: DataFrame) -> DataFrame:
        """Merge a stream of new and changed rows into one table, and return that table."""
        self._consume(
            updates, lambda batch, commit: commit.merge(table, batch), [table]
        )
        return self.store.read(table)

    def run(
        self, updates: DataFrame, apply_batch: ApplyBatch, tables: Sequence[Table]
    ) -> None:
        """Merge each micro-batch of ``updates`` into ``tables`` using ``apply_batch``.

        Each batch is materialized in the job's own session, so the callback can read it several
        times and its joins use adaptive query execution, which Spark disables within a stream.
        """

        def materialize_and_apply(batch: DataFrame, commit: Commit) -> None:
            with materialized_meanwhile(batch, self.spark) as materialized_batch:
                apply_batch(materialized_batch, commit)

        self._consume(updates, materialize_and_apply, tables)

    def _consume(
        self, updates: DataFrame, apply_batch: ApplyBatch, tables: Sequence[Table]
    ) -> None:
        def process_batch(batch: DataFrame, batch_id: int) -> None:
            if not self.store.apply_once(
                f"batch-{batch_id}", partial(apply_batch, batch), tables
            ):
                # Spark commits the streaming state only if the batch is fully consumed.
                batch.write.format("noop").mode("append").save()

        writer = updates.writeStream.outputMode("update").foreachBatch(process_batch)
        if self.pace.interval:
            writer = writer.trigger(processingTime=self.pace.interval)
        else:
            writer = writer.trigger(availableNow=True)
        query = writer.start(checkpointLocation=f"{self.store.root}/_stream")
        try:
            query.awaitTermination()
        finally:
            query.stop()
