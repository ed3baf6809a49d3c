"""Test SetSketch registers and check near-duplicate groups against a brute-force comparison."""

import itertools
import random

import numpy as np
import pytest

from riskloom.llm import near_dedup
from riskloom.llm.near_dedup import drop_near_duplicates, find_near_duplicate_groups
from riskloom.llm.setsketch import estimate_similarity, merge_sketches, sketch_sets
from tests.llm.corpus import (
    find_connected_components,
    generate_text,
    text,
    with_conflicting_columns,
)
from tests.results import assert_same_rows, collect_dicts, values


def hashes(seed, count):
    return np.random.default_rng(seed).integers(0, 2**64, count, np.uint64)


def shingles(content):
    words = (content or "").encode().lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def mutate_text(words, seed, num_edits):
    rng, result = random.Random(seed), list(words)
    for index in rng.sample(range(len(words)), num_edits):
        result[index] = f"edit{rng.random()}"
    return " ".join(result)


def make_numbered_text(start, stop):
    return " ".join(f"w{number}" for number in range(start, stop))


def test_merged_sketches_equal_sketch_of_union():
    elements = hashes(0, 5_000)
    subsets = [elements[:1], elements[1:40], elements[20:], elements[:0]]
    *sketches, union_sketch, prefix_sketch = sketch_sets(
        [*subsets, elements, elements[:40]], 200
    )
    assert np.array_equal(merge_sketches(np.array(sketches)), union_sketch)
    assert np.array_equal(merge_sketches(np.array(sketches[:2])), prefix_sketch)
    assert sketches[0].all() and not sketches[3].any()


@pytest.mark.parametrize(
    ("only_left", "shared", "only_right"), [(1, 3, 0), (50, 300, 50), (9, 4, 7)]
)
def test_similarity_estimates_are_unbiased(only_left, shared, only_right):
    unions = [hashes(seed, only_left + shared + only_right) for seed in range(300)]
    left = sketch_sets([union[: only_left + shared] for union in unions], 200)
    right = sketch_sets([union[only_left:] for union in unions], 200)
    sizes = (np.full(300, shared + exclusive) for exclusive in (only_left, only_right))
    true_jaccard = shared / len(unions[0])

    estimates, evidence = estimate_similarity(left, right, *sizes, 0.75)

    assert estimates.mean() == pytest.approx(true_jaccard, abs=0.01)
    assert estimates.std() <= 1.1 * (left == right).mean(axis=1).std() < 0.05
    assert all((evidence <= 4.5) == (true_jaccard >= 0.75))


def test_groups_match_brute_force_comparison(documents, monkeypatch, as_if_large):
    monkeypatch.setattr(near_dedup, "BLOCK_ROWS", 16)
    shared_passage = text(-1, 70)
    texts = [
        *(mutate_text(generate_text(1, 200), seed, seed % 2) for seed in range(90)),
        *(mutate_text(generate_text(1, 200), seed, 5 + seed % 3) for seed in range(30)),
        *(mutate_text(generate_text(2, 150), seed, 3) for seed in range(60)),
        *(make_numbered_text(10 * step, 100 + 10 * step) for step in range(30)),
        *(f"{text(seed, 15 + seed % 40)} {shared_passage}" for seed in range(100, 160)),
        *(make_numbered_text(1000, stop) for stop in (1007, 1008)),
        *(make_numbered_text(2000, stop) for stop in (2078, 2104)),
        *(mutate_text(generate_text(3, 60_000), seed, 50) for seed in range(2)),
        *("A b\tC", "a  B c\n", "a b", "É x", "é x", "a b c", "", " \n", None, None),
    ]
    random.Random(0).shuffle(texts)
    shingle_sets = dict(enumerate(map(shingles, texts), -5))
    edges = [
        (src, dst)
        for src, dst in itertools.combinations(shingle_sets, 2)
        if (overlap := len(shingle_sets[src] & shingle_sets[dst]))
        and 100 * overlap
        >= 75 * (len(shingle_sets[src]) + len(shingle_sets[dst]) - overlap)
    ]
    components = find_connected_components(shingle_sets, edges)

    result = find_near_duplicate_groups(documents(enumerate(texts, -5)))

    expected = [
        (i, len(shingle_sets[i]), components[i], components[i] == i)
        for i in shingle_sets
    ]
    assert values(result, "doc_id", "n_shingles", "component_id", "kept") == expected


def test_duplicate_id_connects_groups_of_all_its_texts(documents):
    docs = documents([(1, "one"), (2, "one"), (2, "other"), (3, "other")])
    assert values(find_near_duplicate_groups(docs), "component_id") == [1, 1, 1, 1]


def test_keeps_one_row_per_group(documents):
    text_a, text_b = text(1, 50), text(2, 50)
    expected = [
        (1, text_a),
        (3, "z"),
        (None, text_a),
        (None, text_a),
        (5, None),
        (6, text_b),
    ]
    duplicates = [
        (1, text_a),
        (2, text_a.upper().replace("É", "é")),
        (2, text_a),
        (3, "y"),
        (7, text_b),
    ]
    duplicates += [(7, text(3, 50)), (8, text(3, 50))]
    result = drop_near_duplicates(
        with_conflicting_columns(documents(duplicates + expected))
    )
    assert_same_rows(
        collect_dicts(result),
        collect_dicts(with_conflicting_columns(documents(expected))),
    )


def test_empty_input_returns_no_rows(documents):
    assert find_near_duplicate_groups(documents([])).count() == 0
