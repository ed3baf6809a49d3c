"""Evaluation metrics for regression and classification."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, expr, sqrt, try_divide, var_pop


def regression_metrics(
    label_col: str = "charges", prediction_col: str = "cout_predit"
) -> list[Column]:
    """Return aggregate expressions for ``r2`` (4 decimals), ``mae`` and ``rmse`` (2 decimals)."""
    error = col(label_col) - col(prediction_col)
    mse = avg(error * error)
    return [
        F.round(1 - try_divide(mse, var_pop(label_col)), 4).alias("r2"),
        F.round(avg(F.abs(error)), 2).alias("mae"),
        F.round(sqrt(mse), 2).alias("rmse"),
    ]


def classification_report(df: DataFrame, truth: Column, guess: Column) -> DataFrame:
    """Return counts, precision, recall and F1 per observed class, plus a ``macro`` average row.

    Undefined ratios default to 0. ``exactitude``, the overall accuracy, is the same on every row.
    """
    confusion_df = df.groupBy(truth.alias("truth"), guess.alias("guess")).count()
    per_class_df = (
        confusion_df.selectExpr(
            """stack(2, truth, count, 0L, IF(truth = guess, count, 0), guess, 0L, count, 0L)
            AS (categorie, actual, guessed, hits)"""
        )
        .groupBy("categorie")
        .agg(*(F.sum(name).alias(name) for name in ("actual", "guessed", "hits")))
    )

    def mean_ratio(numerator: str, denominator: str) -> Column:
        return expr(
            f"round(avg(coalesce(try_divide({numerator}, {denominator}), 0)), 4)"
        )

    global_window = Window.partitionBy()
    accuracy = F.sum("nb_justes").over(global_window) / F.sum("nb_reels").over(
        global_window
    )
    return (
        per_class_df.rollup("categorie")
        .agg(
            F.sum("actual").alias("nb_reels"),
            F.sum("guessed").alias("nb_predits"),
            F.sum("hits").alias("nb_justes"),
            mean_ratio("hits", "guessed").alias("precision"),
            mean_ratio("hits", "actual").alias("rappel"),
            mean_ratio("2 * hits", "actual + guessed").alias("f1"),
        )
        .fillna("macro", ["categorie"])
        .withColumn("exactitude", F.round(accuracy, 4))
    )
