"""Model evaluation on the output of ``features.get_valid_rows``. No models are deployed."""

import itertools
from collections.abc import Sequence

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    desc,
    lit,
    stddev_pop,
    stddev_samp,
    var_pop,
)

from riskloom import domain
from riskloom.functions import draws
from riskloom.functions.literals import small_table
from riskloom.functions.underwriting import risk_category
from riskloom.models import splits
from riskloom.models.features import FEATURES
from riskloom.models.fitting import (
    COST_SPEC,
    MODEL_SPECS,
    SPLIT_CANDIDATES,
    ModelSpec,
    NoTrainingRows,
    Hyperparameters,
    cached_for_fitting,
    fit_boosted,
    fit_pipeline,
    regrouped_for_forest,
    map_concurrently,
)
from riskloom.models.linear import Moments
from riskloom.models.metrics import classification_report, regression_metrics
from riskloom.models.prediction import measure, with_predictions
from riskloom.models.splits import NUM_FOLDS, SEED, is_test, with_holdout
from riskloom.models.training import fit_holdout_model, cross_validate_folds
from riskloom.operators.distributions import equal_width_histograms
from riskloom.operators.selection import top_rows
from riskloom.sources.workspace import materialize

CURVE_STEPS = 10

# Untuned baseline hyperparameters for the algorithm comparison.
BASELINE_BOOSTING_PARAMS = Hyperparameters(trees=100, depth=3, learning_rate=0.1)
FOREST_TREES = 100
FOREST_DEPTH = 10


def cross_validate(
    valid_df: DataFrame, specs: Sequence[ModelSpec] = MODEL_SPECS
) -> DataFrame:
    """Run stratified 5-fold cross-validation and compare each model's mean score to its target."""
    with cached_for_fitting(splits.with_stratified_fold(valid_df)) as df:
        row_count = df.count()
        results = map_concurrently(lambda spec: cross_validate_folds(df, spec), specs)
    fold_records = [
        (spec.name, fold, row_count, scores.rows, scores.main, spec.objective)
        for spec, fold_scores in zip(specs, results)
        for fold, scores in enumerate(fold_scores, 1)
    ]
    schema = "modele string, pli int, nb long, nb_validation long, score double, objectif double"
    scores_df = small_table(valid_df.sparkSession, fold_records, schema)
    model_window = Window.partitionBy("modele")
    return scores_df.select(
        *scores_df.columns[:-1],
        F.round(avg("score").over(model_window), 4).alias("score_moyen"),
        F.round(stddev_pop("score").over(model_window), 4).alias("score_ecart_type"),
        "objectif",
    ).withColumn("atteint", col("score_moyen") > col("objectif"))


def learning_curves(
    valid_df: DataFrame, specs: Sequence[ModelSpec] = MODEL_SPECS
) -> DataFrame:
    """Compute each model's 5-fold scores on nested training subsets that grow in 10% steps."""
    bucket = draws.random_index("dossier_id", SEED, "tenth", CURVE_STEPS)
    with cached_for_fitting(
        valid_df.withColumns({"fold": splits.random_fold(), "tenth": bucket})
    ) as df:

        def fit_and_score(task: tuple[ModelSpec, int, int]) -> tuple:
            spec, num_buckets, fold = task
            train_df = df.filter((col("fold") != fold) & (col("tenth") < num_buckets))
            try:
                model = fit_boosted(train_df, spec)
            except NoTrainingRows:
                return spec.name, num_buckets, 0, None, None
            train_scores = measure(train_df, model)
            val_scores = measure(df.filter(f"fold = {fold}"), model)
            return (
                spec.name,
                num_buckets,
                train_scores.rows,
                train_scores.main,
                val_scores.main,
            )

        tasks = itertools.product(specs, range(1, CURVE_STEPS + 1), range(NUM_FOLDS))
        row_count = df.count()
        curve_points = map_concurrently(fit_and_score, tasks)
    schema = (
        "modele string, dixieme int, nb_train bigint, train_score double, score double"
    )
    return (
        small_table(valid_df.sparkSession, curve_points, schema)
        .groupBy("modele", "dixieme")
        .agg(
            lit(row_count).cast("bigint").alias("nb"),
            F.round(avg("nb_train")).cast("bigint").alias("nb_train"),
            avg("train_score").alias("train_moyen"),
            stddev_pop("train_score").alias("train_ecart_type"),
            avg("score").alias("validation_moyen"),
            stddev_pop("score").alias("validation_ecart_type"),
        )
    )


def feature_importance(valid_df: DataFrame) -> DataFrame:
    """Rank features by their share of the cost model's reduction in squared error.

    Each tree's reduction in training error is attributed to its splits in proportion to their gains.
    MLlib's built-in importances would count every tree's gains in full, ignoring the learning rate.
    """
    with cached_for_fitting(with_holdout(valid_df)) as df:
        train_df = df.filter(~is_test())
        *preprocessing_stages, ensemble = fit_boosted(train_df, COST_SPEC).stages
        features_df = PipelineModel(preprocessing_stages).transform(train_df)
        variance = train_df.agg(var_pop("charges")).first()[0]
        errors = [variance, *ensemble.evaluateEachIteration(features_df, "squared")]
    tree_importances = [tree.featureImportances.toArray() for tree in ensemble.trees]
    error_reduction = np.maximum(-np.diff(errors), 0) @ tree_importances
    importances = zip(
        FEATURES, (error_reduction / (error_reduction.sum() or 1)).tolist()
    )
    importance_df = small_table(
        valid_df.sparkSession, list(importances), "variable string, importance double"
    )
    ranked_df = top_rows(importance_df, [desc("importance"), "variable"], len(FEATURES))
    return ranked_df.selectExpr("variable", "importance", "rang", "rang <= 3 AS top3")


def residual_histogram(valid_df: DataFrame, bins: int = 40) -> DataFrame:
    """Return the histogram, mean and sample stddev of the cost model's holdout residuals."""
    df = with_holdout(valid_df)
    predictions = with_predictions(
        df.filter(is_test()), fit_holdout_model(df, COST_SPEC)
    )
    residuals = materialize(predictions.selectExpr("charges - cout_predit AS residu"))
    mean, stddev = residuals.agg(avg("residu"), stddev_samp("residu")).first()
    return (
        equal_width_histograms(residuals, {"residu": col("residu")}, bins)
        .drop("colonne")
        .withColumn("residu_moyen", lit(mean).cast("double"))
        .withColumn("residu_ecart_type", lit(stddev).cast("double"))
    )


def smoker_baseline(valid_df: DataFrame, test_share: float = 0.3) -> DataFrame:
    """Predict cost by linear regression on smoker status, adding holdout metrics to every row."""
    df = with_holdout(valid_df.select("dossier_id", "fumeur", "charges"), test_share)
    linear_model = Moments(df.filter(~is_test()), ["fumeur"]).fit(["fumeur"])
    predictions = df.withColumn("cout_predit", linear_model.prediction())
    metrics = predictions.filter(is_test()).agg(*regression_metrics()).first().asDict()
    return predictions.withColumns(
        {name: lit(v).cast("double") for name, v in metrics.items()}
    )


def compare_algorithms(
    valid_df: DataFrame, forest_depth: int = FOREST_DEPTH
) -> DataFrame:
    """Rank linear, random forest and boosted tree models by R-squared on the same holdout set."""
    forest = RandomForestRegressor(
        labelCol="charges",
        predictionCol="foret",
        numTrees=FOREST_TREES,
        maxDepth=forest_depth,
        maxBins=SPLIT_CANDIDATES,
        featureSubsetStrategy="all",
        seed=SEED,
    )
    df = with_holdout(valid_df)
    with cached_for_fitting(df.filter(~is_test())) as train_df:
        boosted_model = fit_boosted(
            train_df, COST_SPEC._replace(settings=BASELINE_BOOSTING_PARAMS)
        )
        with regrouped_for_forest(train_df) as forest_train_df:
            forest_model = fit_pipeline(forest_train_df, forest)
        linear_model = Moments(train_df, FEATURES).fit(FEATURES)

    algorithms = ["lineaire", "foret", "boosting"]
    metrics_df = (
        forest_model.transform(with_predictions(df.filter(is_test()), boosted_model))
        .withColumnRenamed("cout_predit", "boosting")
        .withColumn("lineaire", linear_model.prediction())
        .unpivot("charges", algorithms, "algorithme", "cout_predit")
        .groupBy("algorithme")
        .agg(
            (count("*") + linear_model.rows).alias("nb"),
            count("*").alias("nb_test"),
            *regression_metrics(),
        )
    )
    ranked_df = top_rows(metrics_df, [desc("r2"), "algorithme"], len(algorithms))
    return ranked_df.select("algorithme", "rang", *metrics_df.columns[1:])


def category_agreement(predictions: DataFrame) -> DataFrame:
    """Compare stored risk categories with the rule-based categories of the predicted costs."""
    cost = col("cout_predit")
    category = col("categorie_risque")
    comparable_df = predictions.filter(
        cost.isNotNull() & category.isin(*domain.RISK_CATEGORIES)
    )
    return classification_report(
        comparable_df, truth=risk_category(cost), guess=category
    )
