"""Run review streams with exactly-once processing across stops and restarts.

Reviews may arrive arbitrarily late, so there is no watermark: all seen ids are kept as state, in RocksDB
unless the session configures another state store. Progress is checkpointed in the output directory, so
a job restarted on the same directory processes only new files.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.streaming import DataStreamWriter

from forkcast.operators.splits import deduplicate_reviews
from forkcast.sources.inputs import Inputs
from forkcast.sources.outputs import Outputs, Table
from forkcast.sources.scratch import materialise_table, passing_tables

ROCKSDB_STORE = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": ROCKSDB_STORE,
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class TriggerSettings:
    """Micro-batch size and trigger interval.

    Each batch reads about `batch_bytes` of files. If `every_seconds` is 0, the job stops after
    processing all available input.
    """

    batch_bytes: int = 16 << 30
    every_seconds: int = 0


class ReviewStream:
    """A job's streaming review source and the output directory for its results and checkpoints."""

    def __init__(self, inputs: Inputs, output_dir: str | None, pace: TriggerSettings):
        self.inputs = inputs
        self.outputs = Outputs(inputs.spark, output_dir)
        self._pace = pace

    def new_reviews(self, *columns: str, where: Column | None = None) -> DataFrame:
        """Return the deduplicated review stream. `where` is applied first, so excluded reviews add no state."""
        source = self.inputs.stream("reviews", self._pace.batch_bytes)
        filtered = (source if where is None else source.filter(where)).select(
            "review_id", *columns
        )
        return deduplicate_reviews(
            filtered.mapInArrow(_deduplicate_locally, filtered.schema)
        )

    def for_each_batch(
        self, stream: DataFrame, table: Table, write: Callable[[DataFrame], None]
    ) -> None:
        """Call `write` on each micro-batch not yet committed to `table`.

        `write` must write to the table exactly once, because the table's write count is used to
        detect batches replayed after a restart.
        """
        spark = self.inputs.spark

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            # Staging runs the stateful plan exactly once, and moves the batch out of the stream's own
            # session, where adaptive query execution is disabled and skewed keys would not be split.
            with passing_tables(spark):
                staged = materialise_table(batch, spark)
                if batch_id >= table.n_writes():
                    write(staged)

        with table.as_sole_writer():
            self._run(
                stream.writeStream.outputMode("update").foreachBatch(process_batch),
                table.path.rsplit("/", 1)[1],
            )

    def feed(
        self,
        stream: DataFrame,
        table: Table,
        transform: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        """Apply `transform` to each micro-batch and upsert the result, or append it if the table has no key.

        Returns the table's contents after the stream terminates.
        """
        write = table.upsert if table.key else table.append
        self.for_each_batch(stream, table, lambda batch: write(transform(batch)))
        return table.read()

    def _run(self, writer: DataStreamWriter, name: str) -> None:
        """Start the query with its checkpoint location and wait for it to terminate."""
        interval = self._pace.every_seconds
        writer = (
            writer.trigger(processingTime=f"{interval} seconds")
            if interval
            else writer.trigger(availableNow=True)
        )
        conf = self.inputs.spark.conf
        unset_keys = [key for key in STATE_STORE_CONF if conf.get(key, None) is None]
        try:
            for key in unset_keys:
                conf.set(key, STATE_STORE_CONF[key])
            query = writer.option(
                "checkpointLocation", f"{self.outputs.path}/_progress/{name}"
            ).start()
        finally:
            for key in unset_keys:
                conf.unset(key)
        try:
            query.awaitTermination()
        finally:
            query.stop()


def _deduplicate_locally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Deduplicate each Arrow batch by `review_id`.

    Stateful deduplication has no map-side combine, so all copies of a heavily duplicated review
    would otherwise be shuffled to a single task.
    """
    for batch in batches:
        yield batch.take(np.unique(batch["review_id"], return_index=True)[1])
