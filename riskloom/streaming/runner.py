"""Write a stream to a warehouse with exactly-once semantics."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from riskloom.sources.files import FileSystemClient
from riskloom.sources.warehouse import Warehouse
from riskloom.sources.workspace import short_lived_results


def start(
    warehouse: Warehouse,
    name: str,
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame], None],
    interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start or resume the stream ``name``, calling ``process_batch`` on each micro-batch.

    With a trigger ``interval`` such as ``"10 seconds"``, it runs until stopped. Otherwise it
    processes the available data and terminates. Spark replays any batch missing from its commit
    log, so the batch id is committed atomically with the batch's writes and replays are skipped.
    """
    checkpoint_dir = f"{warehouse.root}/checkpoints/{name}"

    def process_batch_idempotently(batch_df: DataFrame, batch_id: int) -> None:
        # Batch ids are scoped to a checkpoint, and a new checkpoint gives the query a new id.
        query_id = FileSystemClient(warehouse.spark).read_json(
            f"{checkpoint_dir}/metadata"
        )["id"]
        with short_lived_results(), warehouse.transaction():
            if batch_id > warehouse.progress(query_id):
                process_batch(batch_df)
                warehouse.set_progress(query_id, batch_id)
            else:
                # Force evaluation: a stateful query saves its state only if the batch is computed.
                batch_df.write.format("noop").mode("append").save()

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream_df.writeStream.foreachBatch(process_batch_idempotently)
        .outputMode(output_mode)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(**trigger)
        .start()
    )
