"""Find groups of near-duplicate embeddings with collision-counting LSH.

Vectors are projected onto many random directions and sorted along each. Two vectors collide on a
projection if one lies in a window centered on the other (Huang et al., 2015). Pairs with enough
collisions are verified by exact cosine similarity; the required count is the highest that still
meets the target recall.

A window holds a fixed fraction of all vectors, so counting over the whole table would be quadratic.
Random hyperplanes therefore partition the table into buckets (``cells``) of roughly constant size,
and collisions are counted within buckets. Partitioning is repeated until similar vectors almost
certainly share a bucket at least once, which takes about O(n^0.22) repeats at a cosine similarity
of 0.9. Oversized buckets are searched in tiles, and pairs are never materialized as rows.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    exists,
    forall,
    isnotnull,
    lit,
    posexplode,
    when,
    xxhash64,
    zeroifnull,
)

from riskloom.llm.batches import list_array
from riskloom.llm.columns import hash128
from riskloom.llm.components import connected_components, union_roots, with_component
from riskloom.llm.tiles import compare_tiles, assign_blocks
from riskloom.operators.joins import join_skewed
from riskloom.operators.selection import union_by_name
from riskloom.sources.workspace import materialize

CELL_ROWS = 1_500
BLOCK_ROWS = 2_500
# Each repeat shuffles the vectors once. Limiting the repeats per pass bounds peak disk usage.
REPEATS_PER_PASS = 16

_QUERY_BATCH_SIZE = 64


@dataclass(frozen=True)
class CollisionSearchConfig:
    """The cosine similarity threshold for a match, and the target recall at that threshold.

    Recall is higher for more similar pairs. ``window`` is the search radius around a query, in
    standard deviations of the projected distance of a pair at the threshold.
    """

    threshold: float = 0.9
    recall: float = 0.999
    projections: int = 48
    window: float = 1.4
    seed: int = 0

    def __post_init__(self):
        if not (0 < self.threshold < 1 and 0 < self.recall < 1):
            raise ValueError("The threshold and the recall must lie between 0 and 1.")

    @property
    def reach(self) -> float:
        return self.window * math.sqrt(2 - 2 * self.threshold)

    @property
    def min_collisions(self) -> int:
        """The required collision count, using half the false-negative budget at the threshold."""
        p_collision = math.erf(self.window / math.sqrt(2))
        n = self.projections
        miss_rate = 0.0
        for count in range(n):
            miss_rate += (
                math.comb(n, count)
                * p_collision**count
                * (1 - p_collision) ** (n - count)
            )
            if miss_rate > (1 - self.recall) / 2:
                return count
        return n

    def cuts_and_repeats(self, num_vectors: int) -> tuple[int, int]:
        """Return the number of hyperplanes per repeat and the number of repeats.

        The hyperplanes target buckets of ``CELL_ROWS`` vectors. The repeats use the half of the
        false-negative budget left over by ``min_collisions``.
        """
        if num_vectors <= CELL_ROWS:
            return 0, 1
        num_planes = math.ceil(math.log2(num_vectors / CELL_ROWS))
        p_same_bucket = (1 - math.acos(self.threshold) / math.pi) ** num_planes
        return num_planes, math.ceil(
            math.log((1 - self.recall) / 2) / math.log1p(-p_same_bucket)
        )

    def lines(self, stream_id: int, dimensions: int, count: int) -> np.ndarray:
        """Return random projection directions, seeded to be identical in every task."""
        return np.random.default_rng([self.seed, stream_id]).standard_normal(
            (dimensions, count)
        )


def find_embedding_duplicate_groups(
    rows: DataFrame,
    config: CollisionSearchConfig = CollisionSearchConfig(),
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Return ``n_links``, ``component_id`` (the lowest reachable id) and ``kept`` for every id.

    Cosine similarity is computed in double precision. Vectors that are null, empty or zero, or
    contain null or non-finite values, match nothing. Vectors of different lengths never match.
    Ids are integers. Duplicate ids produce one row, using their greatest valid vector. Null ids
    produce a single row that has no matches and is kept.
    """
    key = col(id_col).cast("bigint")
    valid_vector = when(
        key.isNotNull() & _is_valid_vector(col(vector_col)), col(vector_col)
    )
    vectors = materialize(
        rows.groupBy(key.alias("id"))
        .agg(F.max(valid_vector).alias("vector"))
        .withColumn(
            "digest", when(isnotnull("vector"), hash128("vector").cast("string"))
        )
    )
    # Search exact duplicates as one vector; a match with it counts as one link per copy.
    non_null = vectors.dropna()
    num_planes, num_repeats = config.cuts_and_repeats(
        non_null.select("digest").distinct().count()
    )
    distinct_vectors = materialize(
        non_null.groupBy("digest", "vector")
        .agg(F.min("id").alias("id"), F.count("*").alias("copies"))
        .withColumn(
            "cells", _make_lsh_hasher(config, num_planes, num_repeats)("vector")
        )
    )
    pass_starts = range(0, num_repeats, REPEATS_PER_PASS)
    matches = union_by_name(
        _run_search_pass(distinct_vectors, first_repeat, config)
        for first_repeat in pass_starts
    )
    link_counts = matches.groupBy("id").agg(F.sum("links").alias("links"))
    by_digest = materialize(
        with_component(
            distinct_vectors, connected_components(matches.select("id", "root"))
        )
        .join(link_counts, "id", "left")
        .select(
            "digest",
            "component",
            (zeroifnull("links") + col("copies") - 1).alias("links"),
        )
    )
    component = coalesce("component", "id")
    return join_skewed(
        vectors.drop("vector"), by_digest, "digest", "left", spread_by="id"
    ).select(
        col("id").alias(id_col),
        zeroifnull("links").alias("n_links"),
        component.alias("component_id"),
        component.eqNullSafe(col("id")).alias("kept"),
    )


def _is_valid_vector(vector: Column) -> Column:
    all_finite = forall(
        vector, lambda value: value.isNotNull() & (F.abs(value) < math.inf)
    )
    return all_finite & exists(vector, lambda value: value != 0)


def _normalize_vectors(vectors: pa.Array) -> np.ndarray:
    matrix = (
        pc.list_flatten(vectors).to_numpy().astype(np.float64).reshape(len(vectors), -1)
    )
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _make_lsh_hasher(config: CollisionSearchConfig, num_planes: int, num_repeats: int):
    """Build a UDF that buckets a vector in each repeat by its length and hyperplane sign bits."""

    @arrow_udf("array<bigint>")
    def assign_buckets(vectors: pa.Array) -> pa.Array:
        lengths = pc.list_value_length(vectors).to_numpy()
        codes = np.zeros((len(vectors), num_repeats), np.int64)
        for length in map(int, np.unique(lengths)):
            unit_vectors = _normalize_vectors(vectors.filter(lengths == length))
            signs = unit_vectors @ config.lines(0, length, num_repeats * num_planes) > 0
            bits = signs.reshape(len(unit_vectors), num_repeats, num_planes) @ (
                1 << np.arange(num_planes)
            )
            codes[lengths == length] = (length << num_planes) + bits
        return list_array(codes.ravel(), [num_repeats] * len(vectors))

    return assign_buckets


def _run_search_pass(
    distinct_vectors: DataFrame, first_repeat: int, config: CollisionSearchConfig
) -> DataFrame:
    bucketed = (
        distinct_vectors.select("*", posexplode("cells").alias("repeat", "cell"))
        .filter(
            col("repeat").between(first_repeat, first_repeat + REPEATS_PER_PASS - 1)
        )
        .withColumn("group", xxhash64("repeat", "cell"))
        .drop("digest", "cell")
    )
    with_blocks = assign_blocks(bucketed, lit(1 / BLOCK_ROWS), "id")
    ddl = "id bigint, links bigint, root bigint"
    return materialize(
        compare_tiles(with_blocks, lambda *tile: _search_tile(*tile, config), ddl)
    )


def _search_tile(
    rows: pa.Table, queries: range, targets: range, config: CollisionSearchConfig
) -> tuple[np.ndarray, ...]:
    """Return the id, link count and local root id of each vector with a match in the tile."""
    unit_vectors = _normalize_vectors(rows["vector"])
    copies = rows["copies"].to_numpy()
    buckets = pc.list_flatten(rows["cells"]).to_numpy().reshape(len(rows), -1)
    previous_buckets = buckets.T[: rows["repeat"][0].as_py()]
    ranks, window_starts, window_sizes = _compute_projection_windows(
        unit_vectors, config
    )
    min_collisions = config.min_collisions

    link_counts = np.zeros(len(rows), np.int64)
    roots = np.arange(len(rows))
    for start in queries[::_QUERY_BATCH_SIZE]:
        query_batch = np.arange(start, min(start + _QUERY_BATCH_SIZE, queries.stop))
        first_target = max(targets.start, start)
        collisions = np.zeros(
            (len(query_batch), len(rows) - first_target), np.min_scalar_type(len(ranks))
        )
        for rank, low, size in zip(
            ranks, window_starts[:, query_batch], window_sizes[:, query_batch]
        ):
            # Ranks are unsigned, so those below a window wrap around and fall outside it too.
            collisions += (rank[first_target:] - low[:, None] < size[:, None]).view(
                np.uint8
            )
        is_candidate = (collisions >= min_collisions) & (
            query_batch[:, None] < np.arange(first_target, len(rows))
        )
        candidates = first_target + np.flatnonzero(is_candidate.any(axis=0))
        is_match = is_candidate[:, candidates - first_target] & (
            unit_vectors[query_batch] @ unit_vectors[candidates].T >= config.threshold
        )
        # Count each pair only in the first repeat where it shares a bucket.
        for bucket in previous_buckets:
            is_match &= bucket[query_batch, None] != bucket[candidates]
        link_counts[query_batch] += is_match @ copies[candidates]
        link_counts[candidates] += copies[query_batch] @ is_match
        left, right = np.nonzero(is_match)
        roots = union_roots(roots, query_batch[left], candidates[right])
    ids = rows["id"].to_numpy()
    has_links = link_counts > 0
    return ids[has_links], link_counts[has_links], ids[roots[has_links]]


def _compute_projection_windows(
    unit_vectors: np.ndarray, config: CollisionSearchConfig
) -> np.ndarray:
    """Return every vector's rank, window start rank and window size for each projection."""
    projected = (
        unit_vectors @ config.lines(1, unit_vectors.shape[1], config.projections)
    ).T
    result = np.empty((3, *projected.shape), np.min_scalar_type(len(unit_vectors)))
    for projection, values in enumerate(projected):
        order = np.argsort(values)
        sorted_values = values[order]
        low = np.searchsorted(sorted_values, sorted_values - config.reach, side="left")
        high = np.searchsorted(
            sorted_values, sorted_values + config.reach, side="right"
        )
        result[:, projection, order] = np.arange(len(unit_vectors)), low, high - low
    return result
