"""Train the two production models and submit them to the registry's promotion gate."""

import statistics
from collections.abc import Iterable, Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from riskloom.functions.literals import small_table
from riskloom.models.features import FEATURES
from riskloom.models.fitting import (
    MODEL_SPECS,
    ModelSpec,
    NoTrainingRows,
    cached_for_fitting,
    fit_boosted,
    fit_boosted_each,
    map_concurrently,
)
from riskloom.models.metrics import classification_report, regression_metrics
from riskloom.models.prediction import (
    Scores,
    sort_for_tree_locality,
    measure,
    evaluate_folds,
    with_predictions,
)
from riskloom.models.registry import ModelRegistry, Run
from riskloom.models.splits import (
    NUM_FOLDS,
    SEED,
    TEST_SHARE,
    is_test,
    random_fold,
    with_holdout,
)
from riskloom.models.subsets import Subsets
from riskloom.operators.sizing import repartition_evenly


def train(registry: ModelRegistry, valid_df: DataFrame, spec: ModelSpec) -> DataFrame:
    """Fit a model, evaluate it and submit the run; return the rows with split and predictions.

    The run records the metrics on the 20% holdout set and the primary metric's mean and standard
    deviation from five-fold cross-validation on all rows. If the model is promoted, the
    predictions come from its saved copy.
    """
    split_df = with_holdout(valid_df)
    with cached_for_fitting(split_df.withColumn("fold", random_fold())) as cached_df:
        run = _fit_and_evaluate(_build_training_sets(cached_df), spec)
    promoted = registry.submit(spec.name, run)
    return with_predictions(
        _repartition_and_sort(split_df),
        registry.load(spec.name) if promoted else run.model,
    )


def deploy_missing(
    registry: ModelRegistry,
    valid_df: DataFrame,
    specs: Sequence[ModelSpec] = MODEL_SPECS,
) -> None:
    """Train the models that have no production version in the registry.

    The models are fitted concurrently on one cached DataFrame, so one model's tasks can use the
    cores while the driver selects tree splits for another.
    """
    if missing_specs := [spec for spec in specs if not registry.is_deployed(spec.name)]:
        with cached_for_fitting(
            with_holdout(valid_df).withColumn("fold", random_fold())
        ) as cached_df:
            training_sets = _build_training_sets(cached_df)

            def deploy(spec: ModelSpec) -> None:
                registry.submit(spec.name, _fit_and_evaluate(training_sets, spec))

            map_concurrently(deploy, missing_specs)


def _repartition_and_sort(df: DataFrame) -> DataFrame:
    return sort_for_tree_locality(repartition_evenly(df, "dossier_id"))


def _build_training_sets(df: DataFrame) -> Subsets:
    return Subsets(df, [~is_test(), *_training_fold_filters()])


def _fit_and_evaluate(training_sets: Subsets, spec: ModelSpec) -> Run:
    holdout_fit, *fold_fits = fit_boosted_each(training_sets, spec)
    if holdout_fit is None:
        raise NoTrainingRows
    df = training_sets.rows
    model = holdout_fit.pipeline
    cv_stats = mean_and_stddev(fold.main for fold in evaluate_folds(df, fold_fits))
    metrics = compute_holdout_metrics(df, spec, model).first().asDict()
    for name, value in zip(("moyenne", "ecart_type"), cv_stats):
        metrics[f"{spec.metric}_cv_{name}"] = value and round(value, 4)
    data_params = {"features": FEATURES, "test_share": TEST_SHARE, "seed": SEED}
    return Run(
        "boosting", model, spec.metric, metrics, spec.settings._asdict() | data_params
    )


def deployment_status(registry: ModelRegistry, valid_df: DataFrame) -> DataFrame:
    """Return each production model's card details and its score on the current holdout set.

    ``atteint`` indicates whether that score still meets the model's objective.
    """
    holdout_df = _repartition_and_sort(with_holdout(valid_df).filter(is_test()))

    def build_status_row(spec: ModelSpec) -> tuple:
        version, scores = None, Scores(0)
        if registry.is_deployed(spec.name):
            version = registry.card(spec.name)["version"]
            scores = measure(holdout_df, registry.load(spec.name))
        card_fields = (
            version,
            registry.summary(spec.name),
            registry.baseline(spec.name, spec.metric),
        )
        meets_objective = scores.main is not None and scores.main > spec.objective
        return (
            spec.name,
            *card_fields,
            scores.rows,
            scores.main and round(scores.main, 4),
            spec.objective,
            meets_objective,
        )

    schema = """
        modele string, version int, resume string, score double,
        nb_test bigint, score_actuel double, objectif double, atteint boolean"""
    return small_table(
        registry.spark, map_concurrently(build_status_row, MODEL_SPECS), schema
    )


def fit_holdout_model(df: DataFrame, spec: ModelSpec) -> PipelineModel:
    """Fit the same model as ``train`` on the training split of a ``with_holdout`` DataFrame."""
    with cached_for_fitting(df) as cached_df:
        return fit_boosted(cached_df.filter(~is_test()), spec)


def cross_validate_folds(df: DataFrame, spec: ModelSpec) -> list[Scores]:
    """Score each ``fold`` with a model fitted on the remaining folds."""
    return evaluate_folds(
        df, fit_boosted_each(Subsets(df, _training_fold_filters()), spec)
    )


def _training_fold_filters() -> list[Column]:
    return [col("fold") != fold for fold in range(NUM_FOLDS)]


def mean_and_stddev(
    scores: Iterable[float | None],
) -> tuple[float | None, float | None]:
    """Return the mean and population standard deviation of the scores, ignoring ``None``."""
    valid_scores = [score for score in scores if score is not None]
    return (
        (statistics.fmean(valid_scores), statistics.pstdev(valid_scores))
        if valid_scores
        else (None, None)
    )


def compute_holdout_metrics(
    df: DataFrame, spec: ModelSpec, model: PipelineModel
) -> DataFrame:
    """Return a single row of metrics on the holdout set.

    Regressors report R-squared, MAE and RMSE. Classifiers report accuracy and macro-averaged F1,
    precision and recall.
    """
    predictions_df = with_predictions(
        _repartition_and_sort(df.filter(is_test())), model
    )
    if not spec.classify:
        return predictions_df.agg(*regression_metrics())
    report_df = classification_report(
        predictions_df, col("categorie_risque"), col("categorie_predite")
    )
    metric_names = ("exactitude", "f1", "precision", "rappel")
    return report_df.filter("categorie = 'macro'").agg(
        *(F.max(name).alias(name) for name in metric_names)
    )
