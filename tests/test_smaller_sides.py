"""Tests for histogram subtraction: below the root, only each split's smaller child is aggregated."""

import math

import numpy as np

from riskloom.models import boosting


def test_histogram_subtraction_recovers_leaf_counts_and_means():
    rng, shape = np.random.default_rng(8), (3, 9, 60)
    cells = np.flatnonzero(rng.random(math.prod(shape)) < 0.7)
    bins = np.array(np.unravel_index(cells, shape))
    counts = rng.integers(0, 5, len(cells), np.uint8)
    totals = counts * (bins.prod(0) + rng.normal(size=len(cells)))
    margins = [(np.zeros(1), np.array([len(cells)]))]
    block = 0, boosting._encode_runs(cells, shape), margins, {0: (counts[None], totals)}

    tree, rows_per_level = boosting.Tree(1.0), []
    for _ in range(3):
        steps = {(0, 0): [tree.steps()]}
        requested_nodes = {(0, 0): tree.wanted()}
        [histograms] = boosting._compute_level_histograms(
            {0: shape}, 0, 0, steps, requested_nodes, block
        ).values()
        rows_per_level.append(histograms[0].sum() / len(shape))
        tree.add_level(histograms, shape, min_leaf=1)

    assert (
        len(tree.splits) == 7
        and max(rows_per_level[1:]) <= rows_per_level[0] / 2 == counts.sum() / 2
    )
    nodes = boosting._assign_nodes(tree.splits, bins)
    for leaf in np.unique(nodes):
        assert tree.counts[leaf] == counts[nodes == leaf].sum()
        assert math.isclose(
            tree.means[leaf], totals[nodes == leaf].sum() / tree.counts[leaf]
        )
