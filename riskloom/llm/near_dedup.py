"""Near-duplicate detection on word shingles using SetSketch and locality-sensitive hashing (LSH).

1. Sketch every text in one scan and keep one representative per distinct shingle set.
2. Hash bands of registers so that similar documents share LSH buckets.
3. Compare each document with the most frequent leader among its buckets. This resolves groups of
   nearly identical documents of any size with one comparison per document.
4. Compare all pairs in buckets that still span multiple components, in tiles and using registers
   only. Components that may be connected form a candidate group.
5. Verify the candidate groups, also in tiles, using their texts.

Each comparison starts with a maximum likelihood similarity estimate, and every edge is verified
on the full sets. Bucket sizes are not capped, and only already connected pairs are skipped.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    greatest,
    isnotnull,
    lit,
    mode,
    row_number,
    struct,
    substring,
    to_json,
    when,
    xxhash64,
)

from riskloom.llm.batches import offsets, mix64, split_words, with_text_columns
from riskloom.llm.columns import unique_column_name
from riskloom.llm.components import connected_components, with_component
from riskloom.llm.setsketch import REGISTER_DTYPE, estimate_similarity, sketch_sets
from riskloom.llm.tiles import compare_tiles, assign_blocks
from riskloom.operators.joins import broadcast_if_small, join_skewed
from riskloom.sources.workspace import materialize

BLOCK_ROWS = 1_000
SHINGLES_PER_BLOCK = 500_000

_EDGE_SCHEMA = "one bigint, other bigint"
_PAIR_BATCH_SIZE = 128


@dataclass(frozen=True)
class SimilarityConfig:
    """Jaccard similarity threshold and LSH search parameters.

    Banding misses a pair of similarity ``s`` with probability ``(1 - s ** band_size) ** bands``: by
    default 2 in 100,000 at 0.75 and 1 in 8 million at 0.8. A pair is pruned only if its estimate is
    over ``max_deviations`` below the threshold, which affects about 3 in a million at the threshold.
    """

    threshold: float = 0.75
    shingle_words: int = 5
    bands: int = 40
    band_size: int = 5
    max_deviations: float = 4.5

    @property
    def registers(self) -> int:
        return self.bands * self.band_size

    @property
    def fewest_equal_registers(self) -> float:
        """Matching-register count below which a pair is too dissimilar to need an estimate."""
        expected = self.registers * self.threshold
        return expected - (self.max_deviations + 2) * math.sqrt(
            expected * (1 - self.threshold)
        )

    def plausible(self, *sketches_and_sizes: np.ndarray) -> np.ndarray:
        return (
            estimate_similarity(*sketches_and_sizes, self.threshold)[1]
            <= self.max_deviations
        )

    def confirmed(
        self, query_set: np.ndarray, candidate_sets: list[np.ndarray]
    ) -> np.ndarray:
        """Check which candidates meet the threshold against a sorted query set. No set may be empty."""
        sizes = np.array(list(map(len, candidate_sets)))
        elements = np.concatenate(candidate_sets)
        in_query = (
            query_set.take(np.searchsorted(query_set, elements), mode="clip")
            == elements
        )
        intersection_sizes = np.add.reduceat(
            in_query, offsets(sizes)[:-1], dtype=np.int64
        )
        return (
            intersection_sizes / (len(query_set) + sizes - intersection_sizes)
            >= self.threshold
        )


def find_near_duplicate_groups(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's id, ``n_shingles``, ``component_id`` (lowest connected id) and ``kept``.

    Text is ASCII-lowercased and split on ASCII whitespace. Text shorter than a shingle yields one
    shingle; null or blank text yields none and never matches. The threshold is inclusive. Ids must
    be integers. Rows sharing an id are treated as one document that can match through any of its
    texts. Rows with a null id never match and are kept.
    """
    texts = docs.select(
        col(id_col).cast("bigint").alias("id"), col(text_col).alias("text")
    )
    sketches = materialize(with_sketches(texts, config).drop("text"))
    valid_sketches = sketches.filter("id IS NOT NULL AND n_shingles > 0")
    distinct_sets = materialize(
        valid_sketches.groupBy("set_digest", "registers").agg(F.min("id").alias("id"))
    )
    members = _bucket_members(distinct_sets, config)
    candidate_ids = broadcast_if_small(materialize(members.select("id").distinct()))
    candidates = materialize(
        with_sketches(texts.join(candidate_ids, "id").distinct(), config).drop(
            "set_digest"
        )
    )
    leader_components = connected_components(
        _find_leader_edges(members, candidates, config)
    )
    candidate_groups = connected_components(
        _find_candidate_edges(members, candidates, leader_components, config)
    )
    verified_edges = _find_verified_edges(
        candidate_groups, candidates, leader_components, config
    )
    components = connected_components(
        leader_components.union(verified_edges).union(
            _find_same_id_edges(valid_sketches, distinct_sets)
        )
    )

    set_components = materialize(
        with_component(distinct_sets, components).select("set_digest", "component")
    )
    component = when(isnotnull("id"), coalesce("component", "id"))
    return join_skewed(
        sketches, set_components, "set_digest", "left", spread_by="id"
    ).select(
        col("id").alias(id_col),
        "n_shingles",
        component.alias("component_id"),
        component.eqNullSafe(col("id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep one row per group from ``find_near_duplicate_groups``, with only the input columns.

    If the retained id has multiple rows, the one whose text sorts last is kept.
    """
    join_key = unique_column_name(docs, "id")
    row_number_col = unique_column_name(docs, "place")
    groups = find_near_duplicate_groups(docs, config, id_col, text_col)
    duplicate_ids = materialize(
        groups.dropna()
        .groupBy(col(id_col).alias(join_key))
        .agg(F.min("kept").alias("kept"), count("*").alias("n_rows"))
        .filter("NOT kept OR n_rows > 1")
    )
    same_id = col(id_col) == col(join_key)
    unique_docs = docs.join(
        broadcast_if_small(duplicate_ids.select(join_key)), same_id, "left_anti"
    )
    retained_ids = duplicate_ids.filter("kept").select(join_key)
    if retained_ids.isEmpty():
        return unique_docs
    window = Window.partitionBy(id_col).orderBy(desc(text_col), to_json(struct("*")))
    rows = docs.join(broadcast_if_small(retained_ids), same_id, "left_semi")
    deduplicated = rows.withColumn(row_number_col, row_number().over(window)).filter(
        col(row_number_col) == 1
    )
    return unique_docs.union(deduplicated.drop(row_number_col))


def with_sketches(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    text_col: str = "text",
) -> DataFrame:
    """Add ``n_shingles``, a ``set_digest`` of the shingle set and its ``registers``."""

    def compute_sketches(batches: Iterator[pa.Array]) -> Iterator[tuple]:
        for texts in batches:
            shingle_sets = compute_shingle_sets(texts, config.shingle_words)
            yield (
                list(map(len, shingle_sets)),
                [
                    xxhash.xxh3_128_hexdigest(shingles.tobytes())
                    for shingles in shingle_sets
                ],
                [row.tobytes() for row in sketch_sets(shingle_sets, config.registers)],
            )

    ddl = "n_shingles bigint, set_digest string, registers binary"
    return with_text_columns(docs, text_col, ddl, compute_sketches)


def compute_shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes."""
    words = split_words(pc.ascii_lower(texts))
    word_counts = np.bincount(words.owners, minlength=len(texts))
    # Zero padding separates consecutive texts and completes the shingle of a short text.
    padded = np.zeros(len(words.owners) + shingle_words * (len(texts) + 1), np.uint64)
    padded[np.arange(len(words.owners)) + shingle_words * words.owners] = words.hashes()
    shingles = padded[:-shingle_words]
    for shift in range(1, shingle_words):
        shingles = mix64(shingles) + padded[shift : shift - shingle_words]
    starts = offsets(word_counts + shingle_words)
    sizes = np.maximum(word_counts - shingle_words + 1, word_counts > 0)
    return [
        _sorted_unique(shingles[start : start + size])
        for start, size in zip(starts, sizes)
    ]


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    ordered = np.sort(values)
    return np.concatenate([ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]])


def _to_register_matrix(registers: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(registers.to_pylist()), REGISTER_DTYPE).reshape(
        len(registers), -1
    )


def _bucket_members(distinct_sets: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return ``group``, ``id`` and ``leader`` (lowest id) for LSH buckets with multiple members."""
    band_bytes = config.band_size * REGISTER_DTYPE.itemsize
    band = col("band")
    banded = distinct_sets.withColumn(
        "band", explode(lit(list(range(config.bands))))
    ).select(
        xxhash64(band, substring("registers", band * band_bytes + 1, band_bytes)).alias(
            "group"
        ),
        "id",
    )
    buckets = banded.groupBy("group").agg(
        F.min("id").alias("leader"), count("*").alias("size")
    )
    shared_buckets = materialize(buckets.filter("size > 1").drop("size"))
    return materialize(
        join_skewed(banded, shared_buckets, "group", "inner", spread_by="id")
    )


def _find_same_id_edges(sketches: DataFrame, distinct_sets: DataFrame) -> DataFrame:
    """Return edges from each id with multiple shingle sets to the representative of each set."""
    has_multiple_sets = expr(
        "min(xxhash64(set_digest)) != max(xxhash64(set_digest)) AS several"
    )
    ids = materialize(
        sketches.groupBy("id").agg(has_multiple_sets).filter("several").select("id")
    )
    if ids.isEmpty():
        return ids.select("id", "id")
    id_digests = sketches.join(broadcast_if_small(ids), "id").selectExpr(
        "id AS own", "set_digest"
    )
    return id_digests.distinct().join(distinct_sets, "set_digest").select("own", "id")


def _find_leader_edges(
    members: DataFrame, candidates: DataFrame, config: SimilarityConfig
) -> DataFrame:
    def filter_matches(pairs: pa.RecordBatch) -> pa.RecordBatch:
        sketches = (
            _to_register_matrix(pairs[name])
            for name in ("registers", "leader_registers")
        )
        sizes = (pairs[name].to_numpy() for name in ("n_shingles", "leader_n_shingles"))
        pairs = pairs.filter(config.plausible(*sketches, *sizes))
        doc_sets, leader_sets = (
            compute_shingle_sets(pairs[name], config.shingle_words)
            for name in ("text", "leader_text")
        )
        is_match = [
            config.confirmed(doc_set, [leader_set])[0]
            for doc_set, leader_set in zip(doc_sets, leader_sets)
        ]
        return pairs.select(["id", "leader_id"]).filter(np.array(is_match, bool))

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _PAIR_BATCH_SIZE):
                yield filter_matches(batch.slice(start, _PAIR_BATCH_SIZE))

    assignments = (
        members.filter("id != leader")
        .groupBy("id")
        .agg(mode("leader", deterministic=True).alias("leader_id"))
    )
    leaders = candidates.toDF(*(f"leader_{name}" for name in candidates.columns))
    pairs = join_skewed(
        materialize(assignments), leaders, "leader_id", "inner", spread_by="id"
    )
    return pairs.join(candidates, "id").mapInArrow(
        verify, "id bigint, leader_id bigint"
    )


def _find_candidate_edges(
    members: DataFrame,
    candidates: DataFrame,
    leader_components: DataFrame,
    config: SimilarityConfig,
) -> DataFrame:
    """Return edges between components that share a bucket and pass the similarity estimate."""
    nodes = materialize(with_component(members.drop("leader"), leader_components))
    blocks = assign_blocks(nodes, lit(1 / BLOCK_ROWS), "component")
    return compare_tiles(
        blocks.join(candidates.drop("text"), "id"),
        lambda *tile: _find_spanning_edges(*tile, config, confirm=False),
        _EDGE_SCHEMA,
    )


def _find_verified_edges(
    candidate_groups: DataFrame,
    candidates: DataFrame,
    leader_components: DataFrame,
    config: SimilarityConfig,
) -> DataFrame:
    """Return verified edges between the components of each candidate group."""
    roots = candidate_groups.select(
        col("component").alias("id"), "component"
    ).distinct()
    component_groups = candidate_groups.union(roots).toDF("component", "group")
    doc_sizes = with_component(
        candidates.groupBy("id").agg(F.sum("n_shingles").alias("size")),
        leader_components,
    )
    nodes = materialize(doc_sizes.join(component_groups, "component"))
    load = greatest(col("size") / SHINGLES_PER_BLOCK, lit(1 / BLOCK_ROWS))
    return compare_tiles(
        assign_blocks(nodes, load, "component").join(candidates, "id"),
        lambda *tile: _find_spanning_edges(*tile, config, confirm=True),
        _EDGE_SCHEMA,
    )


def _find_spanning_edges(
    rows: pa.Table,
    queries: range,
    targets: range,
    config: SimilarityConfig,
    confirm: bool,
) -> tuple[np.ndarray, np.ndarray]:
    """Return a minimal set of edges that connects all similar components in a tile."""
    sketches = _to_register_matrix(rows["registers"])
    sizes = rows["n_shingles"].to_numpy()
    shingle_sets = (
        compute_shingle_sets(rows["text"].chunk(0), config.shingle_words)
        if confirm
        else []
    )
    initial_labels = rows["component"].to_numpy()
    labels = initial_labels.copy()
    for query in queries:
        candidates = np.arange(max(targets.start, query + 1), targets.stop)
        candidates = candidates[labels[candidates] != labels[query]]
        match_counts = (sketches[candidates] == sketches[query]).sum(
            axis=1, dtype=np.uint16
        )
        candidates = candidates[match_counts >= config.fewest_equal_registers]
        if len(candidates):
            sketches_and_sizes = (
                sketches[query],
                sketches[candidates],
                sizes[query],
                sizes[candidates],
            )
            candidates = candidates[config.plausible(*sketches_and_sizes)]
        if len(candidates) and confirm:
            candidates = candidates[
                config.confirmed(
                    shingle_sets[query], [shingle_sets[index] for index in candidates]
                )
            ]
        if len(candidates):
            labels[np.isin(labels, labels[candidates])] = labels[query]
    merged_components, first_indices = np.unique(
        initial_labels[initial_labels != labels], return_index=True
    )
    return merged_components, labels[initial_labels != labels][first_indices]
