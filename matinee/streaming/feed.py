"""Streaming file source for rentals, with helpers for idempotent micro-batch writes."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from math import ceil

from pyspark.sql import DataFrame, SparkSession

from matinee.session import get_parallelism
from matinee.sources.layouts import RENTAL
from matinee.sources.scratch import new_scratch_path, scratch_scope
from matinee.sources.store import Store, Table
from matinee.sources.tables import Sources

REPLAY_BATCHES = 3

BatchWriter = Callable[[DataFrame, int], None]


@dataclass(frozen=True)
class Feed:
    """A streaming source over a landing directory of rental Parquet files.

    Each micro-batch reads at most `files_per_batch` files. Without a trigger `interval`, such as
    "1 minute", the job processes all available files and stops, so it can be run on a schedule.
    """

    folder: str
    files_per_batch: int = 1000
    interval: str | None = None

    @classmethod
    def replay(cls, sources: Sources, store: Store) -> Feed:
        """Create a stream that replays the rental history in a few batches to backfill a job's tables.

        A Parquet directory with enough files is read in place. Otherwise the history is repartitioned
        and written to the output location once, so that a restart sees the same files.
        """
        files = sources["rental"].inputFiles()
        if len(files) >= REPLAY_BATCHES and sources.parquet("rental").exists():
            folder = sources.parquet("rental").path
        else:
            history = store["replayed_rentals"]
            if not history.exists():
                file_count = REPLAY_BATCHES * get_parallelism(sources.spark)
                history.replace(sources["rental"].repartition(file_count))
            (folder,), files = history.folders(), history.read().inputFiles()
        return cls(folder, max(1, ceil(len(files) / REPLAY_BATCHES)))

    def maintain(self, table: Table, write_batch: BatchWriter) -> DataFrame:
        """Call `write_batch` with each micro-batch and its batch ID, then return the contents of `table`.

        The checkpoint is stored in the table's directory, so the job resumes where it stopped.
        An interrupted batch is replayed on restart, so `write_batch` must be idempotent.
        """
        spark = table.location.spark

        def process_batch(batch_df: DataFrame, number: int) -> None:
            # Stage the batch and read it back in the job's own session so that its joins use
            # adaptive query execution, which knows the batch size and handles skewed keys.
            with scratch_scope(spark):
                staging_path = new_scratch_path(spark, "batch")
                batch_df.write.parquet(staging_path)
                write_batch(
                    spark.read.schema(RENTAL.schema).parquet(staging_path), number
                )

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        reader = spark.readStream.schema(RENTAL.schema).option(
            "maxFilesPerTrigger", self.files_per_batch
        )
        query = (
            reader.parquet(self.folder)
            .writeStream.option("checkpointLocation", (table.location / "_stream").path)
            .foreachBatch(process_batch)
            .trigger(**trigger)
            .start()
        )
        try:
            query.awaitTermination()
        finally:
            query.stop()
        if not table.exists():
            write_batch(spark.createDataFrame([], RENTAL.schema), -1)
        return table.read()


def is_new_batch(table: Table, number: int) -> bool:
    """Return whether batch `number` is not yet committed to `table`. Writes must set the "batch" tag."""
    return not table.exists() or table.tags()["batch"] < number


def accumulate(
    table: Table,
    arrived: DataFrame,
    key: Sequence[str],
    number: int,
    combine: Callable[[DataFrame], DataFrame],
) -> None:
    """Merge incoming and matching stored rows with `combine` and upsert the result, once per batch."""
    if is_new_batch(table, number):
        union_df = (
            arrived.unionByName(table.matching(arrived, key))
            if table.exists()
            else arrived
        )
        table.upsert(combine(union_df), key, tags={"batch": number})
