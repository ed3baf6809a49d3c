"""Test that both models share prepared data and that folds are scored without MLlib models."""

from unittest.mock import Mock

import pytest
from pyspark.sql.functions import col, expr

from riskloom.domain import RISK_CATEGORIES
from riskloom.models import fitting
from riskloom.models.prediction import Scores, measure, evaluate_folds
from riskloom.models.subsets import Subsets
from riskloom.plans import training
from riskloom.plans.inputs import load_valid_costs
from tests.results import values
from tests.test_boosting import generate_synthetic_bills


@pytest.mark.parametrize("kind", fitting.MODEL_SPECS, ids=lambda spec: spec.name)
def test_fold_scores_match_pipeline_scores(spark, tables, two_trees, kind):
    costs_df = load_valid_costs(
        spark, tables(frais_medicaux=generate_synthetic_bills(2))
    )
    df = costs_df.withColumn("fold", expr("int(dossier_id % 3)"))
    conditions = [expr(sql) for sql in ("fold != 0", "false", "fold != 2", "true")]
    models = fitting.fit_boosted_each(Subsets(df, conditions), kind)
    scores = evaluate_folds(df, models)
    assert scores[1::2] == [Scores(500), Scores(0)]
    for fold in (0, 2):
        expected = measure(df.filter(col("fold") == fold), models[fold].pipeline)
        assert list(scores[fold]) == [
            metric and pytest.approx(metric, rel=1e-12) for metric in expected
        ]


def test_partitions_rows_once_and_builds_only_deployed_models(
    spark, tables, two_trees, monkeypatch
):
    for name in ("deal_blocks", "as_model"):
        monkeypatch.setattr(fitting, name, Mock(wraps=getattr(fitting, name)))
    status_df = training.deployed_models(
        spark, tables(frais_medicaux=generate_synthetic_bills("dealt once"))
    )
    assert values(status_df, "version") == [1, 1]
    assert fitting.deal_blocks.call_count == 1
    assert fitting.as_model.call_count == 1 + len(RISK_CATEGORIES)
