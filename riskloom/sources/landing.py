"""Landing zones that persist raw records as JSON Lines before ingestion.

Each delivery is a subdirectory named after its arrival time, so a failed load can be retried
from the files without querying the external source again.
"""

import uuid
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from riskloom.schemas import SCHEMAS
from riskloom.sources.files import FileSystemClient

# The default format would truncate timestamps to milliseconds.
JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


class LandingZone:
    """The landing directory under ``root`` for one raw table."""

    def __init__(self, spark: SparkSession, root: str, table: str):
        self.spark = spark
        self.folder = f"{root}/landing/{table}"
        self._schema = SCHEMAS[table]

    def new_delivery(self) -> str:
        """Generate a unique, timestamped path for a new delivery."""
        return (
            f"{self.folder}/{datetime.now(UTC):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"
        )

    def deliveries(self) -> list[str]:
        """List all delivery paths, oldest first."""
        return FileSystemClient(self.spark).paths(f"{self.folder}/*")

    def land(self, records: DataFrame) -> DataFrame:
        """Write records as a new delivery and read them back from its files."""
        delivery_path = self.new_delivery()
        records.write.options(**JSON_OPTIONS).json(delivery_path)
        return self.read(delivery_path)

    def read(self, delivery_path: str | None = None) -> DataFrame:
        """Read one delivery, or all deliveries if no path is given."""
        return self.spark.read.schema(self._schema).json(
            delivery_path or f"{self.folder}/*"
        )

    def stream(self, max_bytes_per_batch: int | None = None) -> DataFrame:
        """Read existing and future deliveries as a stream that processes each file once."""
        # By default Spark would ignore a file that lands over a week after it was written.
        reader = self.spark.readStream.schema(self._schema).option(
            "maxFileAge", "36500d"
        )
        if max_bytes_per_batch:
            reader = reader.option("maxBytesPerTrigger", max_bytes_per_batch)
        return reader.json(f"{self.folder}/*")
