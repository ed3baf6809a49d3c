"""Test batched gradient boosting for parity with MLlib and check its Spark job count."""

import random

import numpy as np
import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.regression import GBTRegressor
from pyspark.sql.functions import col

from riskloom.domain import RISK_CATEGORIES
from riskloom.models import boosting, evaluation, fitting
from riskloom.models.fitting import (
    PROBABILITY_COLUMNS,
    MODEL_SPECS,
    RISK_SPEC,
    Hyperparameters,
    cached_for_fitting,
)
from riskloom.models.prediction import with_predictions
from riskloom.models.splits import NUM_FOLDS
from riskloom.plans.inputs import load_valid_costs
from tests.rows import make_bill


def generate_synthetic_bills(seed):
    """Generate synthetic medical bills, a third of which have identical feature values."""
    rng, bills = random.Random(seed), []
    for i in range(1_500):
        age = rng.randrange(18, 65)
        bmi = rng.randrange(1600, 4500) / 100
        is_smoker = i % 4 == 0
        if i % 3 == 0:
            age, bmi, is_smoker = 40, 30, False
        charges = round(
            150 * age + 700 * bmi * is_smoker + rng.uniform(0, 12_000) - 2_000, 2
        )
        smoker = "yes" if is_smoker else "no"
        bills.append(make_bill(i, age=age, bmi=bmi, smoker=smoker, charges=charges))
    return bills


@pytest.fixture
def billed(spark, tables):
    return load_valid_costs(spark, tables(frais_medicaux=generate_synthetic_bills(5)))


def fit_with_mllib(df, spec):
    parameters = spec.settings.as_parameters()
    if not spec.classify:
        regressor = GBTRegressor(
            labelCol="charges", predictionCol="cout_predit", **parameters
        )
        return fitting.fit_pipeline(df, regressor)
    classifiers = (
        GBTClassifier(labelCol=category, predictionCol="", **parameters)
        .setRawPredictionCol("")
        .setProbabilityCol(probability_col)
        for category, probability_col in zip(RISK_CATEGORIES, PROBABILITY_COLUMNS)
    )
    labels = {
        name: (col("categorie_risque") == name).cast("int") for name in RISK_CATEGORIES
    }
    return fitting.fit_pipeline(df.withColumns(labels), *classifiers)


@pytest.mark.parametrize("kind", MODEL_SPECS, ids=lambda spec: spec.name)
def test_batched_training_matches_separate_mllib_fits(billed, kind, monkeypatch):
    monkeypatch.setattr(fitting, "ROWS_PER_TASK", 800)
    monkeypatch.setattr(boosting, "MIN_BLOCK_ROWS", 800)
    monkeypatch.setattr(boosting, "MAX_BLOCK_ROWS", 300)
    monkeypatch.setattr(boosting, "_DRAWS_PER_WORD", 3)
    kind = kind._replace(settings=kind.settings._replace(trees=10, min_leaf=20))
    output_col = "score_risque" if kind.classify else "cout_predit"
    with cached_for_fitting(billed) as df:
        subsets = [
            df.filter(condition)
            for condition in ("false", "dossier_id % 5 > 0", "age > 25")
        ]
        empty_subset_model, *models = fitting.fit_boosted_each(subsets, kind)
        assert empty_subset_model is None
        for subset, model in zip(subsets[1:], models, strict=True):
            pair = model, fit_with_mllib(subset, kind)
            actual, expected = (
                with_predictions(df, m).select(output_col).collect() for m in pair
            )
            np.testing.assert_allclose(actual, expected, rtol=1e-9)
            actual, expected = (m.stages[-1].featureImportances.toArray() for m in pair)
            np.testing.assert_allclose(actual, expected, atol=1e-9)


def test_skewed_cell_is_distributed_evenly_across_blocks():
    block_sizes = np.bincount(boosting._assign_blocks(np.full(8_000, 123), 5))
    assert block_sizes.tolist() == 5 * [1_600]


def test_folds_and_classes_share_spark_jobs(billed, jobs_started):
    spec = RISK_SPEC._replace(
        settings=Hyperparameters(trees=12, depth=3, row_share=0.8)
    )
    assert evaluation.cross_validate(billed, [spec]).dropna().count() == NUM_FOLDS
    assert jobs_started() < NUM_FOLDS * len(RISK_CATEGORIES) * 12 * 3 / 2
