"""Helpers for running streaming queries with exactly-once writes."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


@dataclass(frozen=True)
class StreamJob:
    """A started streaming query and a ``read`` function that returns its output so far."""

    query: StreamingQuery
    read: Callable[[], DataFrame]

    def finish(self) -> DataFrame:
        """Wait for the query to terminate and return its output table."""
        self.query.awaitTermination()
        return self.read()


def start(
    df: DataFrame,
    folder: str,
    write_batch: Callable[[DataFrame, int], None],
    output_mode: str,
    every: str | None,
) -> StreamingQuery:
    """Start a query that passes each micro-batch and its ID to ``write_batch``, which must ignore replayed IDs.

    With a trigger interval such as ``every="1 minute"``, the query runs until it is stopped. Without one, it processes
    all available data and terminates.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = df.writeStream.outputMode(output_mode).option(
        "checkpointLocation", f"{folder}/checkpoint"
    )
    return writer.trigger(**trigger).foreachBatch(write_batch).start()


def deduplicate_stream(df: DataFrame, key: str) -> DataFrame:
    """Deduplicate a stream on ``key``, across micro-batches and restarts.

    Streaming deduplication happens only after the shuffle, so all duplicates of a hot key would go to one task. To
    avoid this skew, rows are first deduplicated per input partition.
    """
    partially_deduped_df = df.withColumn(
        "_origin", F.spark_partition_id()
    ).dropDuplicates([key, "_origin"])
    return partially_deduped_df.drop("_origin").dropDuplicates([key])
