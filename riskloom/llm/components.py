"""Connected components of an edge list that may be far too large for one machine.

Two steps alternate: each task contracts its partition of the edges into stars, and a join then
reassigns every node from its parent to that parent's lowest parent. This is the small-star and
large-star algorithm of Kiveris et al. (2014), which in practice converges in O(log n) iterations.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count

from riskloom.operators.joins import join_skewed
from riskloom.sources.workspace import materialize

EDGES_PER_TASK = 500_000


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Return ``id`` and ``component`` (the lowest reachable id) for every non-root node.

    ``edge_list`` has two id columns, in either order, and may contain duplicates. Every step is
    materialized to shared storage, so losing an executor costs at most one step.
    """
    pairs = edge_list.toDF("one", "other").filter("one != other")
    edges = materialize(
        pairs.selectExpr("greatest(one, other) AS id", "least(one, other) AS component")
    )
    while (num_partitions := math.ceil(edges.count() / EDGES_PER_TASK)) > 1:
        stars = _contract_edges(edges.repartition(num_partitions, "id"))
        parents = materialize(
            stars.groupBy(col("id").alias("child")).agg(
                F.min("component").alias("above"), count("*").alias("parents")
            )
        )
        grandparents = parents.select(col("child").alias("component"), "above")
        joined = materialize(
            join_skewed(stars, grandparents, "component", "left", spread_by="id")
        )
        if (
            parents.filter("parents > 1").isEmpty()
            and joined.filter("above IS NOT NULL").isEmpty()
        ):
            return stars
        edges = joined.select("id", coalesce("above", "component").alias("component"))
    return _contract_edges(edges.coalesce(1)) if num_partitions else edges


def with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    """Add ``component`` by joining on ``id``; unmatched rows default to their own id."""
    joined = df.join(components, "id", "left")
    return joined.withColumn("component", coalesce("component", "id"))


def union_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Union ``left`` with ``right`` and return each node's root, its lowest connected index."""
    roots = roots.copy()
    while (disjoint := roots[left] != roots[right]).any():
        left = roots[left[disjoint]]
        right = roots[right[disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots


def _contract_edges(edges: DataFrame) -> DataFrame:
    flush_threshold = 2 * EDGES_PER_TASK

    def contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(
                np.column_stack([column.to_numpy() for column in batch.columns])
            )
            if sum(map(len, buffer)) >= flush_threshold:
                yield _build_star_edges(np.concatenate(buffer))
                buffer = []
        if buffer:
            yield _build_star_edges(np.concatenate(buffer))

    return materialize(edges.mapInArrow(contract, "id bigint, component bigint"))


def _build_star_edges(edges: np.ndarray) -> pa.RecordBatch:
    ids, indices = np.unique(edges.astype(np.int64).ravel(), return_inverse=True)
    root_ids = ids[union_roots(np.arange(len(ids)), indices[0::2], indices[1::2])]
    return pa.record_batch(
        {"id": ids[ids != root_ids], "component": root_ids[ids != root_ids]}
    )
