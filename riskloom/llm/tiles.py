"""Tiled pairwise comparison within groups of any size, using tasks of bounded size.

A group too large for one task is hash-partitioned into blocks. Each pair of blocks forms a tile
that one task compares in memory. Member pairs are never materialized as rows: a tile returns at
most one row per member. Members of the same component need no comparison, so the cost for a group
dominated by one component is linear in its size.
"""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from riskloom.llm.batches import arrow_schema, record_batch
from riskloom.operators.joins import join_skewed
from riskloom.operators.sizing import parallelism
from riskloom.sources.workspace import materialize


def assign_blocks(members: DataFrame, load: Column, component_col: str) -> DataFrame:
    """Assign each ``group`` member to a block; ``load`` is the fraction of a block it occupies.

    Groups with a single ``component_col`` value are dropped. If a group's largest component fills
    at least one block, it gets dedicated blocks, numbered after the ``mixed`` blocks.
    """
    component_loads = members.groupBy("group", component_col).agg(
        F.sum(load).alias("load")
    )
    group_stats = component_loads.groupBy("group").agg(
        count("*").alias("components"),
        F.sum("load").alias("load"),
        F.max(when(col("load") >= 1, struct("load", component_col))).alias("largest"),
    )
    dedicated_load = zeroifnull("largest.load")
    num_mixed_blocks = greatest(ceil(col("load") - dedicated_load), lit(1))
    layout_df = group_stats.filter("components > 1").select(
        "group",
        col("largest")[component_col].alias("settled"),
        num_mixed_blocks.alias("mixed"),
        (num_mixed_blocks + ceil(dedicated_load)).alias("blocks"),
    )
    id_hash = xxhash64("id")
    dedicated_block = col("mixed") + pmod(id_hash, col("blocks") - col("mixed"))
    block = when(col(component_col) == col("settled"), dedicated_block).otherwise(
        pmod(id_hash, "mixed")
    )
    joined_df = join_skewed(
        members, materialize(layout_df), "group", "inner", spread_by="id"
    )
    return joined_df.withColumn("block", block).drop("settled")


def compare_tiles(
    blocked_df: DataFrame,
    compare: Callable[[pa.Table, range, range], Sequence],
    ddl: str,
) -> DataFrame:
    """Call ``compare(rows, queries, targets)`` on each tile to produce the columns in ``ddl``.

    Both ranges index into ``rows``. Comparing each query with the targets after it covers every
    pair in a group exactly once, except for pairs within a component that has dedicated blocks.
    """
    schema = arrow_schema(ddl)

    def compare_tile(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("block").combine_chunks()
        blocks = rows["block"].to_numpy()
        split = int(np.searchsorted(blocks, blocks[0], side="right"))
        targets = range(0 if rows["low"][0] == rows["high"][0] else split, len(rows))
        return pa.Table.from_batches(
            [record_batch(compare(rows, range(split), targets), schema)]
        )

    num_tiles = when(col("block") < col("mixed"), col("blocks")).otherwise(col("mixed"))
    tile_keys = {"low": least("block", "partner"), "high": greatest("block", "partner")}
    return (
        blocked_df.withColumn("partner", explode(sequence(lit(0), num_tiles - 1)))
        .withColumns(tile_keys)
        .drop("partner", "mixed", "blocks")
        .repartition(parallelism(blocked_df.sparkSession), "group", *tile_keys)
        .groupBy("group", *tile_keys)
        .applyInArrow(compare_tile, ddl)
    )
