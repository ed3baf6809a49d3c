"""Tests for per-task overhead, which must stay low as a fit runs hundreds of short Spark jobs."""

import gc
import pickle

import numpy as np
import pytest
from pyspark import RDD

from riskloom.models.fitting import COST_SPEC, fit_boosted
from riskloom.plans.inputs import load_valid_costs
from tests.test_boosting import generate_synthetic_bills


class FitInterrupted(Exception):
    """Raised to abort a fit at its first tree level and pass back the inspection result."""


@pytest.fixture
def first_level(spark, tables, monkeypatch):
    """Return a helper that applies ``inspect`` to the RDD of a fit's first tree level."""
    costs_df = load_valid_costs(
        spark, tables(frais_medicaux=generate_synthetic_bills(7))
    )

    def inspect_first_level(inspect, trees=2):
        def interrupt_fit(level_rdd, _):
            raise FitInterrupted(inspect(level_rdd))

        monkeypatch.setattr(RDD, "reduce", interrupt_fit)
        with pytest.raises(FitInterrupted) as exc_info:
            fit_boosted(
                costs_df,
                COST_SPEC._replace(settings=COST_SPEC.settings._replace(trees=trees)),
            )
        return exc_info.value.args[0]

    return inspect_first_level


def test_workers_exclude_module_objects_from_gc_scans(first_level):
    def count_gc_tracked_objects(level_rdd):
        return max(level_rdd.map(lambda _: len(gc.get_objects())).collect())

    assert first_level(count_gc_tracked_objects) < 25_000


def test_tree_level_input_serializes_compactly(first_level):
    def measure_bytes_per_cell(level_rdd):
        [(_, _, _, rounds)] = cached = level_rdd.prev.collect()
        return len(pickle.dumps(cached)) / np.size(rounds[0][0])

    assert first_level(measure_bytes_per_cell, trees=100) < 50
