"""Check that traversing trees once per segment of cells matches per-cell traversal."""

import math

import numpy as np
import pytest

from riskloom.models import boosting

SPLITS = [(0, 1, 100), (1, 0, 2), (2, 1, 180), (3, 2, 0), (4, 1, 7)]


@pytest.mark.parametrize("shape", [(6, 256, 2, 1), (4, 300, 3), (900, 190, 2)])
def test_segment_histograms_and_predictions_match_per_cell_results(shape):
    rng = np.random.default_rng(3)
    cells = np.flatnonzero(rng.random(math.prod(shape)) < 0.6)
    features, sizes = boosting._order_features_widest_last(shape)
    bins = np.empty((len(shape), len(cells)), int)
    runs = boosting._encode_runs(cells, shape)
    bins[features] = np.unravel_index(cells, sizes)
    nodes = boosting._assign_nodes(SPLITS, bins)
    weights = rng.normal(size=len(cells))

    assert len(boosting._split_into_segments(runs, SPLITS)[0]) < len(cells) / 20
    histograms = boosting._compute_histograms(runs, shape, SPLITS, [weights])
    for [histogram], feature_bins, num_bins in zip(
        histograms, bins, shape, strict=True
    ):
        expected = np.zeros((2 * len(SPLITS) + 1, num_bins))
        np.add.at(expected, (nodes, feature_bins), weights)
        np.testing.assert_allclose(histogram, expected, atol=1e-9)

    trees = [(SPLITS[: i % 6], rng.normal(size=11)) for i in range(20)]
    expected = sum(
        node_values[boosting._assign_nodes(splits, bins)]
        for splits, node_values in trees
    )
    np.testing.assert_allclose(
        boosting._update_margins(np.zeros(len(cells)), trees, runs), expected
    )
