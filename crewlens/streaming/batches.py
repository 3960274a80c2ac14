"""Micro-batch processing with ``foreachBatch``."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from crewlens.runtime.scratch import scratch_scope


def for_each_batch(
    stream: DataFrame, handler: Callable[[DataFrame], object]
) -> DataStreamWriter:
    """Call ``handler`` on each micro-batch, then clean up that batch's scratch tables."""

    def process_batch(batch: DataFrame, _batch_id: int) -> None:
        with scratch_scope(batch.sparkSession):
            handler(batch)

    return stream.writeStream.foreachBatch(process_batch)
