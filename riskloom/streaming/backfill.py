"""Backfill a stream from historical records."""

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, lpad
from pyspark.sql.streaming import StreamingQuery

from riskloom.sources.files import FileSystemClient
from riskloom.sources.landing import JSON_OPTIONS, LandingZone

DEFAULT_NUM_BATCHES = 3


def run_backfill(
    landing_zone: LandingZone,
    history: DataFrame,
    order_by: str,
    start_stream: Callable[[DataFrame], StreamingQuery],
    num_batches: int = DEFAULT_NUM_BATCHES,
) -> None:
    """Run a stream over all landed files, first seeding a new landing zone from ``history``.

    The history is split into similarly sized batches by the numeric column ``order_by``. They
    land in that order, and the stream resumes from its checkpoint for each. An interrupted
    backfill resumes with the pending batches, and a completed one is not repeated.
    """
    fs = FileSystemClient(landing_zone.spark)
    staging_dir = f"{landing_zone.folder}.backfill"
    if not fs.exists(staging_dir) and not fs.exists(landing_zone.folder):
        temp_dir = f"{staging_dir}-{uuid.uuid4().hex}"
        _write_backfill_batches(history, order_by, num_batches, temp_dir)
        fs.move(temp_dir, staging_dir)

    pending_paths = fs.paths(f"{staging_dir}/delivery=*")
    for batch_path in pending_paths:
        fs.move(batch_path, landing_zone.new_delivery())
        start_stream(landing_zone.stream()).awaitTermination()
    if not pending_paths:
        start_stream(landing_zone.stream()).awaitTermination()


def _write_backfill_batches(
    history: DataFrame, order_by: str, num_batches: int, path: str
) -> None:
    bounds = history.approxQuantile(
        order_by, [n / num_batches for n in range(num_batches)], 0.01
    )
    if not bounds:
        history.write.json(f"{path}/delivery=0")
        return
    batch_index = sum(
        ((col(order_by) > bound).cast("int") for bound in bounds[1:]), lit(0)
    )
    batched = history.withColumn("delivery", lpad(batch_index.cast("string"), 6, "0"))
    batched.write.partitionBy("delivery").options(**JSON_OPTIONS).json(path)
