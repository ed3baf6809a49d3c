"""Test collision-counting deduplication against brute-force pairwise cosine similarity."""

import math

import numpy as np
import pytest

from riskloom.llm import embedding_dedup
from riskloom.llm.embedding_dedup import (
    CollisionSearchConfig,
    find_embedding_duplicate_groups,
)
from tests.llm.corpus import find_connected_components, with_conflicting_columns
from tests.results import values

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>"
RESULT_COLUMNS = ("vec_id", "n_links", "component_id", "kept")


def normalize_vectors(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def rotate_vectors(vectors, cosine, rng):
    """Return a random unit vector with the given cosine similarity to each input unit vector."""
    noise = rng.standard_normal(vectors.shape)
    orthogonal = normalize_vectors(
        noise - vectors * (noise * vectors).sum(axis=1, keepdims=True)
    )
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


@pytest.fixture
def small_cells(monkeypatch):
    monkeypatch.setattr(embedding_dedup, "CELL_ROWS", 150)
    monkeypatch.setattr(embedding_dedup, "BLOCK_ROWS", 100)
    monkeypatch.setattr(embedding_dedup, "REPEATS_PER_PASS", 6)


def test_link_counts_and_components_match_brute_force(table, small_cells, as_if_large):
    rng = np.random.default_rng(0)
    base_vectors = normalize_vectors(rng.standard_normal((300, 32)))
    dense_cluster = rotate_vectors(np.repeat(base_vectors[:1], 200, axis=0), 0.99, rng)
    similar = rotate_vectors(base_vectors[:60], 0.94, rng)
    below_threshold = rotate_vectors(base_vectors[60:120], 0.8999, rng)
    duplicates = np.repeat(base_vectors[1:3], 20, axis=0)
    vectors = rng.permutation(
        np.concatenate(
            [
                base_vectors,
                dense_cluster,
                similar,
                rotate_vectors(similar, 0.94, rng),
                below_threshold,
                3 * duplicates,
            ]
        )
    )
    adjacency = (
        normalize_vectors(vectors) @ normalize_vectors(vectors).T >= 0.9
    ) & ~np.eye(len(vectors), dtype=bool)
    components = find_connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )

    result = find_embedding_duplicate_groups(
        table(list(enumerate(vectors.tolist())), VECTORS_SCHEMA)
    )

    expected = [
        (vec_id, adjacency[vec_id].sum(), min_id, min_id == vec_id)
        for vec_id, min_id in sorted(components.items())
    ]
    assert values(result, *RESULT_COLUMNS) == expected


@pytest.mark.parametrize("recall", [0.9, 0.999])
def test_meets_target_recall_at_similarity_threshold(table, small_cells, recall):
    rng = np.random.default_rng(1)
    base_vectors = normalize_vectors(rng.standard_normal((1_000, 64)))
    vectors = np.concatenate(
        [base_vectors, rotate_vectors(base_vectors, 0.900001, rng)]
    )
    vectors_df = table(list(enumerate(vectors.tolist())), VECTORS_SCHEMA)
    link_counts = values(
        find_embedding_duplicate_groups(
            vectors_df, CollisionSearchConfig(recall=recall)
        ),
        "n_links",
    )
    assert max(link_counts) == 1 and np.mean(link_counts) >= recall - 0.004


def test_invalid_vectors_have_no_links(table):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ] * 2
    rows = [
        *enumerate(invalid_vectors, 10),
        *[(1, [1.0, 1.0])] * 2,
        (2, [1e300, 1e300]),
        (2, None),
        (3, [1.0, 1.0, 0.0]),
        (4, [-1.0, -1.0]),
        (None, [1.0, 1.0]),
    ]
    result = find_embedding_duplicate_groups(
        with_conflicting_columns(table(rows, VECTORS_SCHEMA))
    )
    singletons = [(vec_id, 0, vec_id, True) for vec_id in (3, 4, *range(10, 22))]
    duplicate_pair = [(1, 1, 1, True), (2, 1, 1, False)]
    assert values(result, *RESULT_COLUMNS) == [
        (None, 0, None, True),
        *duplicate_pair,
        *singletons,
    ]


def test_empty_input_returns_no_rows(table):
    assert find_embedding_duplicate_groups(table([], VECTORS_SCHEMA)).count() == 0
