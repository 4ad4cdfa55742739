"""Helpers for running streaming queries that checkpoint under the storage root and resume from there."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from cambist.sources.root import StorageRoot


def run_stream(
    root: StorageRoot, name: str, writer: DataStreamWriter, every: str | None = None
) -> StreamingQuery:
    """Process all available input and stop, or keep running at the trigger interval ``every`` (e.g. "1 minute")."""
    writer = writer.option("checkpointLocation", root.checkpoint_path(name))
    if every:
        return writer.trigger(processingTime=every).start()
    query = writer.trigger(availableNow=True).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
    return query


def materialize_aggregate(
    root: StorageRoot, name: str, aggregate_df: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Materialize a streaming aggregate by date and currency into the table ``name``.

    The state is bounded by the number of calendar days, so no watermark is needed and late rows are never dropped.
    Replaying a batch is idempotent.
    """
    table = root.table(name)
    table.create(aggregate_df.schema)
    writer = aggregate_df.writeStream.outputMode("complete").foreachBatch(
        lambda batch_df, _: table.replace(batch_df)
    )
    return run_stream(root, name, writer, every)
