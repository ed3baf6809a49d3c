"""Tests for the training and evaluation jobs, using holdout accuracy and recomputed metrics."""

import math
from collections import Counter
from pathlib import Path
from statistics import fmean, median, pstdev

import numpy as np
import pytest
from pyspark.sql.functions import expr

from riskloom.domain import RISK_CATEGORIES
from riskloom.models import evaluation, features, fitting, search, splits
from riskloom.models.fitting import (
    COST_SPEC,
    MODEL_SPECS,
    RISK_SPEC,
    Hyperparameters,
    cached_for_fitting,
    fit_boosted,
)
from riskloom.models.linear import two_sided_p_value
from riskloom.models.prediction import with_predictions
from riskloom.models.registry import ModelRegistry
from riskloom.models.training import fit_holdout_model
from riskloom.plans import exploration, training
from riskloom.plans.inputs import open_registry, load_valid_costs
from tests.results import assert_same_rows, collect_by_key, collect_dicts, values
from tests.rows import make_bill, read_stored_rows

SMALL_GRID = {"trees": (1, 3), "depth": (1, 2)}


@pytest.fixture(scope="module")
def production(spark, sample_dir):
    """Train with production hyperparameters and return the registry and each model's predictions."""
    costs_df = training.train_cost_model(spark, sample_dir)
    risks_df = training.train_risk_model(spark, sample_dir)
    return (
        open_registry(spark, sample_dir, None),
        collect_dicts(costs_df),
        collect_dicts(risks_df),
    )


def held_out(rows):
    return [row for row in rows if row["ensemble"] == "test"]


def compute_regression_metrics(rows):
    actual = np.array([float(row["charges"]) for row in rows])
    errors = actual - [row["cout_predit"] for row in rows]
    return {
        "r2": round(1 - (errors**2).mean() / actual.var(), 4),
        "mae": round(abs(errors).mean(), 2),
        "rmse": round(math.sqrt((errors**2).mean()), 2),
    }


def fit_least_squares(rows, predictors):
    """Fit OLS on the design matrix and return the coefficients, standard errors and R-squared."""
    x = np.array([[1.0, *(float(row[name]) for name in predictors)] for row in rows])
    y = np.array([float(row["charges"]) for row in rows])
    coefficients, [rss], _, _ = np.linalg.lstsq(x, y)
    variances = np.linalg.inv(x.T @ x).diagonal() * rss / (len(y) - x.shape[1])
    return coefficients, np.sqrt(variances), 1 - rss / (y.var() * len(y))


def test_feature_set_is_saved_as_csv_and_invalid_rows_are_quarantined(
    spark, edge_dir, warehouse
):
    features_df = training.build_feature_set(spark, edge_dir, warehouse.root)
    [file] = Path(warehouse.root.removeprefix("file:"), "features").rglob("*.csv")
    assert file.read_text().splitlines()[0] == ",".join(features_df.columns)
    reasons = dict(values(warehouse.read(features.QUARANTINE), "dossier_id", "motif"))
    assert [reasons[key] for key in (54, 61, 62, 63)] == [
        "charges",
        "sex",
        "smoker",
        "region",
    ]
    assert features_df.count() + len(reasons) == len(
        read_stored_rows(edge_dir, "frais_medicaux")
    )


def test_stratified_split(spark, sample_dir, usable, request):
    rows = collect_dicts(training.stratified_split(spark, sample_dir))
    total_counts = Counter(row["categorie_risque"] for row in rows)
    holdout_counts = Counter(row["categorie_risque"] for row in held_out(rows))
    assert all(
        abs(holdout_counts[category] - total_counts[category] / 5) <= 0.5
        for category in RISK_CATEGORIES
    )

    ages = dict(values(usable, "dossier_id", "age"))
    for get_value in (
        lambda row: row["dossier_id"],
        lambda row: ages[row["dossier_id"]],
    ):
        median_value = median(map(get_value, rows))
        lower_half = [row for row in rows if get_value(row) < median_value]
        assert 0.17 < len(held_out(lower_half)) / len(lower_half) < 0.23

    request.getfixturevalue("as_if_large")
    repartitioned_df = usable.select("dossier_id", "categorie_risque").repartition(5)
    assert_same_rows(
        collect_dicts(splits.with_stratified_holdout(repartitioned_df)), rows
    )


def test_scaler_is_fitted_on_training_rows(spark, sample_dir, usable):
    scaled = collect_by_key(
        training.scale_training_features(spark, sample_dir), "dossier_id"
    )
    unscaled = collect_by_key(usable, "dossier_id")
    is_train = np.array([scaled[key]["ensemble"] == "train" for key in unscaled])
    assert scaled.keys() == unscaled.keys() and 0.77 < is_train.mean() < 0.83
    for name in features.FEATURES:
        expected = np.array([float(row[name]) for row in unscaled.values()])
        if name in ("age", "imc", "enfants"):
            expected = (expected - expected[is_train].mean()) / expected[is_train].std()
        assert [scaled[key][name] for key in unscaled] == pytest.approx(expected)


def test_constant_feature_is_only_centred(spark, tables):
    data_dir = tables(
        frais_medicaux=[make_bill(bill_id, age=50) for bill_id in range(20)]
    )
    assert set(values(training.scale_training_features(spark, data_dir), "age")) == {0}


def test_cost_model_meets_target_and_logs_metrics(production, usable):
    registry, rows, _ = production
    metrics = compute_regression_metrics(held_out(rows))
    logged_metrics = registry.card("cout")["metriques"]
    assert len(rows) == usable.count() and 0.17 < len(held_out(rows)) / len(rows) < 0.23
    assert (
        metrics["r2"] > COST_SPEC.objective
        and metrics.items() <= logged_metrics.items()
    )
    assert (
        logged_metrics["r2_cv_moyenne"] > COST_SPEC.objective
        and 0 < logged_metrics["r2_cv_ecart_type"] < 0.05
    )


def test_risk_model_meets_target_and_logs_metrics(production):
    registry, _, rows = production
    accuracy = fmean(
        row["categorie_reelle"] == row["categorie_predite"] for row in held_out(rows)
    )
    logged_metrics = registry.card("risque")["metriques"]
    assert logged_metrics["exactitude"] == round(accuracy, 4) > RISK_SPEC.objective
    assert logged_metrics["exactitude_cv_moyenne"] > RISK_SPEC.objective
    assert min(logged_metrics[name] for name in ("f1", "precision", "rappel")) > 0.8
    assert all(0.25 <= row["score_risque"] <= 1 for row in rows)


def test_reloaded_model_reproduces_predictions_and_is_promoted_once(
    spark, sample_dir, tmp_path, two_trees
):
    registry = ModelRegistry(spark, str(tmp_path))
    reloaded_df, unsaved_df = (
        training.train_cost_model(spark, sample_dir, registry.root) for _ in "12"
    )
    assert values(reloaded_df, *reloaded_df.columns) == values(
        unsaved_df, *unsaved_df.columns
    )
    assert values(registry.runs("cout"), "essai", "version") == [(1, 1), (2, None)]


def test_deployment_status(spark, sample_dir, production, tmp_path):
    trained_df = training.deployed_models(spark, sample_dir)
    assert values(trained_df, "version", "atteint") == 2 * [(1, True)]
    assert values(trained_df, "score") == values(trained_df, "score_actuel")
    untrained_df = training.deployed_models(spark, sample_dir, str(tmp_path))
    assert values(untrained_df, "version", "resume", "atteint") == 2 * [
        (None, "Non entraîné", False)
    ]


def test_fit_ignores_holdout_rows_and_input_order(usable, two_trees, monkeypatch):
    monkeypatch.setattr(fitting, "ROWS_PER_TASK", 2_000)
    df = splits.with_holdout(usable)
    holdout_overrides = {
        name: expr(f"IF(ensemble = 'test', 1, {name})") for name in ("charges", "imc")
    }
    before, after = (
        values(
            with_predictions(df, fit_holdout_model(input_df, COST_SPEC)),
            "dossier_id",
            "cout_predit",
        )
        for input_df in (df, df.withColumns(holdout_overrides).repartition(7))
    )
    assert [cost for _, cost in after] == pytest.approx(
        [cost for _, cost in before], rel=1e-12
    )


def test_models_distinguish_close_bmi_values(spark, tables, two_trees):
    groups = [{"bmi": 27.1, "charges": 2_000}, {"bmi": 27.9, "charges": 40_000}]
    bills = [make_bill(bill_id, **groups[bill_id % 2]) for bill_id in range(200)]
    df = load_valid_costs(spark, tables(frais_medicaux=bills))
    costs_df, risks_df = (
        with_predictions(df, fit_boosted(df, spec)) for spec in MODEL_SPECS
    )
    assert set(values(costs_df, "charges", "cout_predit")) == {
        (2_000, 2_000),
        (40_000, 40_000),
    }
    assert set(values(risks_df, "charges", "categorie_predite")) == {
        (2_000, "faible"),
        (40_000, "critique"),
    }


def test_training_raises_without_valid_rows(spark, empty_dir):
    with pytest.raises(ValueError, match="no usable rows"):
        training.train_cost_model(spark, empty_dir)


@pytest.mark.parametrize(
    "job",
    [
        training.train_cost_model,
        training.train_risk_model,
        training.cross_validate_models,
        training.compare_cost_models,
        training.feature_importance,
        training.promote_models,
        training.residual_histogram,
        training.smoker_baseline,
    ],
)
def test_results_are_finite_on_edge_case_data(spark, edge_dir, job, two_trees):
    output_values = [
        value for row in collect_dicts(job(spark, edge_dir)) for value in row.values()
    ]
    assert output_values and all(
        math.isfinite(value) for value in output_values if type(value) is float
    )


def test_cross_validation(spark, sample_dir, usable, two_trees):
    rows = collect_dicts(training.cross_validate_models(spark, sample_dir))
    for spec in (COST_SPEC, RISK_SPEC):
        folds = [row for row in rows if row["modele"] == spec.name]
        scores, sizes = (
            [row[name] for row in folds] for name in ("score", "nb_validation")
        )
        assert sorted(row["pli"] for row in folds) == [1, 2, 3, 4, 5]
        assert (
            sum(sizes) == folds[0]["nb"] == usable.count()
            and max(sizes) - min(sizes) <= 4
        )
        assert folds[0]["score_moyen"] == round(fmean(scores), 4)
        assert folds[0]["score_ecart_type"] == round(pstdev(scores), 4)
        assert folds[0]["objectif"] == spec.objective
        assert folds[0]["atteint"] == (folds[0]["score_moyen"] > spec.objective)


def test_full_grids_contain_current_hyperparameters():
    assert len(search.expand_grid(COST_SPEC, search.COST_GRID)) == 432
    assert len(search.expand_grid(RISK_SPEC, search.RISK_GRID)) == 432


def compute_reference_score(rows, spec):
    """Score predictions with R-squared for regression or macro F1 for classification."""
    if not spec.classify:
        actual, predicted = np.array(
            [(r["charges"], r["cout_predit"]) for r in rows], float
        ).T
        return 1 - ((actual - predicted) ** 2).mean() / actual.var()
    pairs = [(row["categorie_risque"], row["categorie_predite"]) for row in rows]
    label_counts = Counter(category for pair in pairs for category in pair)
    return fmean(
        2 * pairs.count((name, name)) / count for name, count in label_counts.items()
    )


@pytest.mark.parametrize("kind", MODEL_SPECS, ids=lambda kind: kind.name)
def test_grid_search_scores_match_separate_fits(usable, kind):
    kind = kind._replace(
        settings=Hyperparameters(trees=2, depth=1, learning_rate=0.4, row_share=0.8)
    )
    result = collect_by_key(search.run_grid_search(usable, kind, SMALL_GRID), "choix")

    folds_df = splits.with_holdout(usable).withColumn("fold", splits.random_fold())
    with cached_for_fitting(folds_df) as df:

        def score_fold(fold):
            cv_df = df.filter(~splits.is_test())
            train_df = cv_df.filter(f"fold != {fold}")
            validation_df = cv_df.filter(f"fold = {fold}")
            return compute_reference_score(
                collect_dicts(
                    with_predictions(validation_df, fit_boosted(train_df, kind))
                ),
                kind,
            )

        scores = fitting.map_concurrently(score_fold, range(splits.NUM_FOLDS))

    best = result["candidat"]
    current = result["actuel"]
    assert list(current.values())[1:8] == [usable.count(), *kind.settings]
    assert current["score_cv"] == pytest.approx(fmean(scores), rel=1e-9)
    assert best["profondeur"] == 2 and best["score_cv"] > current["score_cv"]


def test_learning_curves(usable):
    deep_tree_spec = COST_SPEC._replace(settings=Hyperparameters(trees=1, depth=6))
    curve = collect_dicts(
        evaluation.learning_curves(usable, [deep_tree_spec]).orderBy("dixieme")
    )
    expected_sizes = [0.08 * tenths * usable.count() for tenths in range(1, 11)]
    assert [row["nb_train"] for row in curve] == pytest.approx(expected_sizes, rel=0.1)
    assert curve[-1]["validation_moyen"] > max(
        COST_SPEC.objective, curve[0]["validation_moyen"]
    )
    assert curve[0]["train_moyen"] > curve[0]["validation_moyen"]


def test_learning_curves_with_single_row(spark, tables, two_trees, monkeypatch):
    monkeypatch.setattr(evaluation, "CURVE_STEPS", 1)
    curves_df = training.learning_curves(spark, tables(frais_medicaux=[make_bill(1)]))
    assert values(curves_df, "modele", "nb", "train_moyen", "validation_moyen") == [
        ("cout", 1, None, None),
        ("risque", 1, 1.0, None),
    ]


def test_tree_models_outperform_linear_model(spark, sample_dir, usable):
    ranked = collect_by_key(
        training.compare_cost_models(spark, sample_dir), "algorithme"
    )
    _, _, overall_r2 = fit_least_squares(collect_dicts(usable), features.FEATURES)
    assert (
        ranked["lineaire"]["rang"] == 3
        and abs(ranked["lineaire"]["r2"] - overall_r2) < 0.06
    )
    assert min(ranked["foret"]["r2"], ranked["boosting"]["r2"]) > 0.9
    assert all(
        row["mae"] <= row["rmse"] and row["nb"] == usable.count()
        for row in ranked.values()
    )


def test_smoking_has_highest_feature_importance(spark, sample_dir):
    ranked = collect_dicts(
        training.feature_importance(spark, sample_dir).orderBy("rang")
    )
    assert ranked[0]["variable"] == "fumeur" and len(ranked) == 8
    assert {row["variable"] for row in ranked if row["top3"]} == {
        "fumeur",
        "age",
        "imc",
    }
    assert sum(row["importance"] for row in ranked) == pytest.approx(1)


def test_residual_histogram(spark, sample_dir, production):
    holdout_rows = held_out(production[1])
    residuals = np.array(
        [float(row["charges"]) - row["cout_predit"] for row in holdout_rows]
    )
    counts, edges = np.histogram(residuals, 40)
    bins = collect_dicts(
        training.residual_histogram(spark, sample_dir).orderBy("classe")
    )
    assert [row["nb"] for row in bins] == counts.tolist()
    assert [bins[0]["borne_min"], *(row["borne_max"] for row in bins)] == pytest.approx(
        edges
    )
    summary = [bins[0]["residu_moyen"], bins[0]["residu_ecart_type"]]
    assert summary == pytest.approx([residuals.mean(), residuals.std(ddof=1)])


def test_smoker_baseline_predicts_the_training_means(spark, sample_dir):
    rows = collect_dicts(training.smoker_baseline(spark, sample_dir))
    assert 0.27 < len(held_out(rows)) / len(rows) < 0.33
    assert compute_regression_metrics(held_out(rows)).items() <= rows[0].items()
    for smoker_flag in (0, 1):
        group = [row for row in rows if row["fumeur"] == smoker_flag]
        mean = fmean(row["charges"] for row in group if row["ensemble"] == "train")
        assert [row["cout_predit"] for row in group] == pytest.approx(
            [mean] * len(group)
        )


def test_least_squares_summary(spark, sample_dir, usable):
    rows = collect_dicts(usable.withColumnsRenamed(features.SOURCE_NAMES))
    summary = collect_dicts(exploration.least_squares_summary(spark, sample_dir))
    for name, predictors in exploration.EXPLANATORY_MODELS.items():
        terms = [row for row in summary if row["modele"] == name]
        coefficients, std_errors, r2 = fit_least_squares(rows, predictors)
        assert [row["terme"] for row in terms] == ["const", *predictors]
        assert [row["coefficient"] for row in terms] == pytest.approx(
            coefficients, rel=1e-8
        )
        assert [row["t"] for row in terms] == pytest.approx(
            coefficients / std_errors, rel=1e-8
        )
        assert (terms[0]["r2"], terms[0]["nb"]) == (pytest.approx(r2), len(rows))


def test_least_squares_with_rank_deficient_input(spark, tables, empty_dir):
    bills = [
        make_bill(n, age=20 + n, bmi=20 + n * n % 7, children=n % 3, charges=n**3)
        for n in range(20)
    ]
    summary_df = exploration.least_squares_summary(spark, tables(frais_medicaux=bills))
    assert set(values(summary_df.dropna(), "modele", "nb")) == {("reduit", 20)}
    empty_summary_df = exploration.least_squares_summary(spark, empty_dir)
    assert values(empty_summary_df, "coefficient", "r2", "nb") == 13 * [(None, None, 0)]


@pytest.mark.parametrize(
    ("t", "freedom", "expected"),
    [
        (0, 5, 1),
        (1, 1, 0.5),
        (-2.228139, 10, 0.05),
        (1.959964, 10**12, 0.05),
        (99, 5_000, 0),
    ],
)
def test_p_values_match_t_distribution_tables(t, freedom, expected):
    assert two_sided_p_value(t, freedom) == pytest.approx(expected, abs=1e-6)


def test_promotion_history(spark, sample_dir, usable):
    rows = collect_dicts(usable)
    runs = collect_dicts(training.promote_models(spark, sample_dir).orderBy("essai"))
    deployed_r2, version = None, 0
    for run, predictors in zip(runs, training.LINEAR_CANDIDATES, strict=True):
        assert float(run["r2"]) == round(fit_least_squares(rows, predictors)[2], 4)
        assert run["r2_avant"] == deployed_r2
        assert run["promu"] == (deployed_r2 is None or run["r2"] > deployed_r2)
        if run["promu"]:
            deployed_r2, version = run["r2"], version + 1
        assert run["version"] == (version if run["promu"] else None)
        assert run["resume"] == f"lineaire v{version} (R²={deployed_r2})"
    assert [run["version"] for run in runs if run["production"]] == [version]
