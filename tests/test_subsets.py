"""Check that overlapping training sets prepared in one pass yield the same models as separate fits."""

import numpy as np
import pytest
from pyspark.sql.functions import expr

from riskloom.models import fitting
from riskloom.models.fitting import COST_SPEC, cached_for_fitting
from riskloom.models.prediction import with_predictions
from riskloom.models.subsets import Subsets, with_set_mask
from riskloom.plans.inputs import load_valid_costs
from tests.results import values
from tests.test_boosting import fit_with_mllib, generate_synthetic_bills


@pytest.fixture
def short_batches(spark):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 100)
    yield
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_single_pass_sampling_matches_separate_fits(
    spark, tables, monkeypatch, short_batches
):
    monkeypatch.setattr(fitting, "ROWS_PER_TASK", 800)
    spec = COST_SPEC._replace(
        settings=COST_SPEC.settings._replace(trees=5, min_leaf=20)
    )
    predicates = [
        expr(condition) for condition in ("false", "dossier_id > 600", "age > 25")
    ]
    with cached_for_fitting(
        load_valid_costs(spark, tables(frais_medicaux=generate_synthetic_bills(5)))
    ) as df:
        subsets = Subsets(df, predicates)
        empty_subset_model, *models = fitting.fit_boosted_each(subsets, spec)
        assert empty_subset_model is None and len(with_set_mask(subsets)) == 1
        for subset_df, model in zip(subsets[1:], models, strict=True):
            actual, expected = (
                values(with_predictions(df, fitted_model), "dossier_id", "cout_predit")
                for fitted_model in (model, fit_with_mllib(subset_df, spec))
            )
            np.testing.assert_allclose(actual, expected, rtol=1e-9)
