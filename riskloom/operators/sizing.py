"""Size estimation, repartitioning and query plan helpers shared by the other operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, explode, spark_partition_id

# Up to this size, running a single task is faster than computing how to partition the data.
TINY_BYTES = 1 << 20

# Typical size of a Parquet row group, which cannot be split across tasks.
ROW_GROUP_BYTES = 128 << 20


def estimated_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate, which is based on file sizes and triggers no job."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def input_bytes(rows: DataFrame) -> int:
    """Return the total size of the query plan's input relations."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    return sum(int(leaves.apply(i).stats().sizeInBytes()) for i in range(leaves.size()))


def is_tiny(rows: DataFrame) -> bool:
    """Return whether the DataFrame or its inputs are too small to be worth partitioning."""
    return input_bytes(rows) <= TINY_BYTES or estimated_bytes(rows) <= TINY_BYTES


def broadcast_threshold(spark: SparkSession) -> int:
    """Return the session's automatic broadcast join threshold in bytes."""
    return spark._jconf.autoBroadcastJoinThreshold()


def parallelism(spark: SparkSession) -> int:
    """Return the target number of shuffle tasks for the session."""
    return max(
        spark._jconf.numShufflePartitions(), spark.sparkContext.defaultParallelism
    )


def repartition_if_few_row_groups(scan_df: DataFrame) -> DataFrame:
    """Repartition a Parquet scan that has too few row groups to keep the cores busy."""
    num_cores = scan_df.sparkSession.sparkContext.defaultParallelism
    if not TINY_BYTES < estimated_bytes(scan_df) < num_cores * ROW_GROUP_BYTES:
        return scan_df
    num_nonempty_partitions = scan_df.select(spark_partition_id()).distinct().count()
    return (
        scan_df.repartition(num_cores)
        if num_nonempty_partitions < num_cores / 2
        else scan_df
    )


def repartition_evenly(rows: DataFrame, key: str) -> DataFrame:
    """Repartition to one partition per core, ahead of work that is CPU-heavy for its input size."""
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    return rows if is_tiny(rows) else rows.repartition(num_cores, key)


def with_pushdown_barrier(rows: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column that downstream filters can use without re-evaluating it.

    The optimizer pushes a filter through a projection by inlining the projected expression at
    every reference in the filter. It cannot push the filter through a generator.
    """
    return rows.withColumn(name, explode(array(expr)))
