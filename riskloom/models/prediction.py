"""Model inference and evaluation. Pipelines run in the JVM and require no shuffle."""

import statistics
from collections import Counter
from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    col,
    element_at,
    expr,
    lit,
)

from riskloom.domain import RISK_CATEGORIES
from riskloom.models.boosting import predict_fold_margins
from riskloom.models.features import FEATURES
from riskloom.models.fitting import PROBABILITY_COLUMNS, BoostingResult
from riskloom.models.scaling import SCALED_COLUMNS

_R2 = "1 - try_divide(avg(pow(charges - cout_predit, 2)), var_pop(charges))"


class Scores(NamedTuple):
    """``main`` is R-squared or accuracy, or None if undefined. ``macro_f1`` is None for regression."""

    rows: int
    main: float | None = None
    macro_f1: float | None = None


def sort_for_tree_locality(rows: DataFrame) -> DataFrame:
    """Sort within partitions so that adjacent rows follow the same decision paths."""
    return rows.sortWithinPartitions(
        expr("double(age) * 2 + fumeur + double(imc) / 100")
    )


def with_predictions(rows: DataFrame, model: PipelineModel) -> DataFrame:
    """Add ``cout_predit``, or ``categorie_predite`` and ``score_risque``, to the feature rows.

    The four classifiers' probabilities are normalised to sum to 1.
    """
    scaler, assembler, *ensembles = model.stages
    # Densify: the assembler emits many sparse vectors, which need an index search at every node.
    dense_features = array_to_vector(vector_to_array(col("features")))
    prepared_df = assembler.transform(scaler.transform(rows)).withColumn(
        "features", dense_features
    )
    predictions_df = (
        PipelineModel(ensembles)
        .transform(prepared_df)
        .drop(*SCALED_COLUMNS.values(), "features")
    )
    if PROBABILITY_COLUMNS[0] not in predictions_df.columns:
        return predictions_df
    probabilities = array(
        *(vector_to_array(col(name))[1] for name in PROBABILITY_COLUMNS)
    )
    max_probability = array_max("chances")
    total = sum(col("chances")[i] for i in range(len(PROBABILITY_COLUMNS)))
    return (
        predictions_df.withColumn("chances", probabilities)
        .withColumn("categorie_predite", _argmax_category("chances"))
        .withColumn("score_risque", max_probability / total)
        .drop("chances", *PROBABILITY_COLUMNS)
    )


def measure(rows: DataFrame, model: PipelineModel) -> Scores:
    """Evaluate the model against the actual charges or risk categories."""
    predictions_df = with_predictions(rows, model)
    if "categorie_predite" not in predictions_df.columns:
        return Scores(*predictions_df.selectExpr("count(*)", _R2).first())
    confusion_df = predictions_df.groupBy(
        "categorie_risque", "categorie_predite"
    ).count()
    return _scores_from_confusion(confusion_df.collect())


def evaluate_folds(
    rows: DataFrame, models: Sequence[BoostingResult | None]
) -> list[Scores]:
    """Evaluate the n-th model on ``fold`` n, in a single pass and without building pipelines."""
    models_by_fold = {
        fold: (m.features(), m.ensembles) for fold, m in enumerate(models) if m
    }
    scores = {
        fold: Scores(0 if model else rows.filter(col("fold") == fold).count())
        for fold, model in enumerate(models)
    }
    if any(model and model.kind.classify for model in models):
        margins_df = predict_fold_margins(
            rows, FEATURES, "categorie_risque", models_by_fold
        )
        confusion = (
            margins_df.groupBy("fold", "categorie_risque", _argmax_category("margins"))
            .count()
            .collect()
        )
        for fold in models_by_fold:
            scores[fold] = _scores_from_confusion(
                cell for row_fold, *cell in confusion if row_fold == fold
            )
    elif models_by_fold:
        margins_df = predict_fold_margins(rows, FEATURES, "charges", models_by_fold)
        by_fold = margins_df.withColumn("cout_predit", col("margins")[0]).groupBy(
            "fold"
        )
        for fold, *metrics in by_fold.agg(F.count("*"), expr(_R2)).collect():
            scores[fold] = Scores(*metrics)
    return list(scores.values())


def _argmax_category(scores_col: str) -> Column:
    position = array_position(scores_col, array_max(scores_col)).cast("int")
    return element_at(lit(list(RISK_CATEGORIES)), position)


def _scores_from_confusion(confusion: Iterable[Sequence]) -> Scores:
    true_positives = Counter()
    f1_denominators = Counter()
    for label, prediction, count in sorted(confusion):
        true_positives[label] += count * (label == prediction)
        f1_denominators[label] += count
        f1_denominators[prediction] += count
    if not (row_count := f1_denominators.total() // 2):
        return Scores(0)
    f1 = statistics.fmean(
        2 * true_positives[category] / count
        for category, count in f1_denominators.items()
    )
    return Scores(row_count, true_positives.total() / row_count, f1)
