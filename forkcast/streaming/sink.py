"""Streaming sink that merges into a published table with exactly-once semantics."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from forkcast.scratch import materialize, scratch_scope
from forkcast.sources.published import Table


def merge_into(
    table: Table,
    stream: DataFrame,
    transform_batch: Callable[[DataFrame], DataFrame] = lambda batch_df: batch_df,
    output_mode: str = "append",
) -> DataStreamWriter:
    """Return a writer that applies ``transform_batch`` to each micro-batch and merges the result into the table.

    The caller sets the trigger and starts the query. The checkpoint is stored in the table's directory, and
    each merge records its batch ID. On restart the stream resumes from the checkpoint, and a batch that was
    merged but not yet committed to the checkpoint is not merged again.
    """

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(batch_df.sparkSession):
            # Replayed batches must also be computed so that stateful operators commit their state.
            materialized_df = materialize(batch_df, "batch")
            if table.last_batch() != batch_id:
                table.merge(transform_batch(materialized_df), batch_id)

    writer = stream.writeStream.option(
        "checkpointLocation", (table.location / "_checkpoint").path
    )
    return writer.outputMode(output_mode).foreachBatch(merge_batch)


def run_available_now(writer: DataStreamWriter) -> None:
    """Run the stream until all available data is processed, then stop."""
    writer.trigger(availableNow=True).start().awaitTermination()
