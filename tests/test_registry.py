"""Tests for model promotion, versioning and model cards."""

from pathlib import Path

import pytest

from riskloom.models.registry import NOT_TRAINED, ModelNotDeployed, ModelRegistry, Run
from tests.results import values


@pytest.fixture
def registry(spark, tmp_path):
    return ModelRegistry(spark, str(tmp_path))


def make_run(r2):
    return Run("boosting", {"trained_to": r2}, "r2", {"r2": r2}, {"depth": 2})


def test_only_a_strictly_better_run_is_promoted(registry):
    versions = [
        registry.submit("cout", make_run(r2)) for r2 in (0.88, 0.85, 0.88, None, 0.9)
    ]
    assert versions == [1, None, None, None, 2]
    assert registry.summary("cout") == "boosting v2 (R²=0.9000)"
    assert (registry.load("cout"), registry.load("cout", 1)) == (
        make_run(0.9).model,
        make_run(0.88).model,
    )
    runs_df = registry.runs("cout").selectExpr("essai", "version", "parametres.depth")
    assert values(runs_df, *runs_df.columns) == [
        (n, v, "2") for n, v in enumerate(versions, 1)
    ]


def test_models_have_separate_cards(registry):
    registry.submit("cout", make_run(0.88))
    registry.submit("risque", Run("boosting", {}, "exactitude", {"exactitude": 0.5}))
    assert registry.summary("cout") == "boosting v1 (R²=0.8800)"
    assert registry.summary("risque") == "boosting v1 (Accuracy=0.5000)"


def test_empty_registry(registry):
    assert (registry.summary("cout"), registry.runs("cout").count()) == (NOT_TRAINED, 0)
    with pytest.raises(ModelNotDeployed):
        registry.load("cout")


def test_card_with_missing_artifact_does_not_block_promotion(registry):
    registry.submit("cout", make_run(0.88))
    Path(registry.root, "cout", registry.card("cout")["fichier"]).unlink()
    with pytest.raises(ModelNotDeployed):
        registry.load("cout")
    assert registry.submit("cout", make_run(0.1)) == 2


# Synthetic examples of corrupt model cards.
@pytest.mark.parametrize("content", ["", "{not json", "[]", '{"version": 1}'])
def test_corrupt_card_is_treated_as_missing(registry, content):
    cards_dir = Path(registry.root, "cout", "cards")
    cards_dir.mkdir(parents=True)
    (cards_dir / "0000000001.json").write_text(content)
    assert registry.summary("cout") == NOT_TRAINED
    assert registry.submit("cout", make_run(0.1)) == 2
