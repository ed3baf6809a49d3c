"""Text quality grading by ordinal regression with a cumulative logit link (McCullagh, 1980).

A linear model over hashed text features gives a latent score, and ordered thresholds map that
score to grades: ``P(grade > grades[k]) = sigmoid(weights . features - thresholds[k])``.
The model is fitted on a bounded sample of ratings. Grading is a single scan with no shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct

from riskloom.llm.batches import list_array, offsets, with_text_columns
from riskloom.llm.fitting import minimize, sigmoid
from riskloom.llm.labelled import sample_labelled_texts
from riskloom.llm.text_features import extract_hashed_features

_ROW_BATCH_SIZE = 200


@dataclass(frozen=True)
class QualityModel:
    """Ordinal model with ascending ``grades`` and ``thresholds`` and one weight per hash bucket."""

    grades: np.ndarray
    thresholds: np.ndarray
    weights: np.ndarray

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of each grade, with one row per text."""
        scores = extract_hashed_features(texts, len(self.weights)).times(
            self.weights, len(texts)
        )
        return np.diff(sigmoid(_pad_thresholds(self.thresholds) - scores[:, None]))


def fit_quality_model(
    docs: DataFrame,
    ratings: DataFrame,
    grade_col: str = "grade",
    max_rows: int = 10_000,
    buckets: int = 1 << 16,
    penalty: float = 0.1,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> QualityModel:
    """Fit the model to numeric ratings by maximum likelihood, with a ridge ``penalty``.

    Uses at most ``max_rows`` rated documents, selected by ``sample_labelled_texts``. Full texts
    are hashed on the executors, and only the sparse features are collected to the driver.
    """

    def featurize(batches: Iterator[pa.Array]) -> Iterator[list[pa.Array]]:
        for texts in batches:
            features = extract_hashed_features(texts, buckets)
            order, lengths = np.argsort(features.rows, kind="stable"), np.bincount(
                features.rows
            )
            columns = (
                features.buckets.astype(np.int32),
                features.values.astype(np.float32),
            )
            yield [list_array(column[order], lengths) for column in columns]

    rated_df = sample_labelled_texts(
        docs, ratings, grade_col, max_rows, id_col, text_col
    )
    sample = (
        with_text_columns(
            rated_df, "text", "buckets array<int>, values array<float>", featurize
        )
        .select(col("label").cast("double"), "buckets", "values")
        .toArrow()
    )
    grades, ranks = np.unique(sample["label"].to_numpy(), return_inverse=True)
    if len(grades) < 2:
        return QualityModel(grades, np.zeros(0), np.zeros(buckets))
    return QualityModel(
        grades, *_fit_ordinal_regression(sample, ranks, buckets, penalty)
    )


def grade_documents(
    docs: DataFrame,
    model: QualityModel,
    min_grade: float,
    min_probability: float = 0.5,
    text_col: str = "text",
) -> DataFrame:
    """Add the ``expected_grade``, ``tail_probability`` and ``selected`` columns.

    A document is selected if its tail probability, ``P(grade >= min_grade)``, is at least
    ``min_probability``. Returns one row per input row, including duplicates. Texts are never
    truncated, and null texts are treated as empty. A model fitted on no ratings returns null
    predictions and selects every document.
    """

    def grade_batches(batches: Iterator[pa.Array]) -> Iterator[tuple]:
        for texts in batches:
            if len(model.grades):
                probs = model.probabilities(texts)
                yield probs @ model.grades, (probs @ (model.grades >= min_grade)).clip(
                    0, 1
                )
            else:
                yield [None] * len(texts), [None] * len(texts)

    graded_df = with_text_columns(
        docs, text_col, "expected_grade double, tail_probability double", grade_batches
    )
    is_selected = coalesce(col("tail_probability") >= min_probability, lit(True))
    return graded_df.withColumn("selected", is_selected)


def filter_by_quality(
    docs: DataFrame,
    model: QualityModel,
    min_grade: float,
    min_probability: float = 0.5,
    text_col: str = "text",
) -> DataFrame:
    """Return the rows selected by ``grade_documents``, keeping only the input columns."""
    nested_df = docs.select(struct("*").alias("row"))
    graded_df = grade_documents(
        nested_df, model, min_grade, min_probability, f"row.{text_col}"
    )
    return graded_df.filter("selected").select("row.*")


def _pad_thresholds(thresholds: np.ndarray) -> np.ndarray:
    return np.concatenate([[-np.inf], thresholds, [np.inf]])


def _fit_ordinal_regression(
    sample: pa.Table, ranks: np.ndarray, buckets: int, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Fit thresholds and weights. Threshold gaps are fitted in log space to preserve ordering."""
    # Use small batch views so the matrix-vector products below do not copy the whole sample.
    csr_batches = [
        (
            batch["buckets"].flatten().to_numpy(),
            batch["values"].flatten().to_numpy(),
            offsets(batch["buckets"].value_lengths().to_numpy()),
        )
        for batch in sample.to_batches(_ROW_BATCH_SIZE)
        if len(batch)
    ]
    batch_starts = offsets([len(indptr) - 1 for *_, indptr in csr_batches])[1:-1]

    def matvec(weights: np.ndarray) -> np.ndarray:
        return np.concatenate(
            [
                np.add.reduceat(weights.take(cols) * data, indptr[:-1])
                for cols, data, indptr in csr_batches
            ]
        )

    def transpose_matvec(vector: np.ndarray) -> np.ndarray:
        totals = np.zeros(buckets)
        for (cols, data, indptr), chunk in zip(
            csr_batches, np.split(vector, batch_starts)
        ):
            np.add.at(totals, cols, np.repeat(chunk, np.diff(indptr)) * data)
        return totals

    def unpack_params(params: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return (
            np.cumsum([params[buckets], *np.exp(params[buckets + 1 :])]),
            params[:buckets],
        )

    def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        thresholds, weights = unpack_params(params)
        bounds = _pad_thresholds(thresholds)
        scores = matvec(weights)
        lower = sigmoid(bounds[ranks] - scores)
        upper = sigmoid(bounds[ranks + 1] - scores)
        likelihood = np.maximum(upper - lower, 1e-15)
        grad_lower = lower * (1 - lower) / likelihood
        grad_upper = -upper * (1 - upper) / likelihood

        grad_weights = transpose_matvec(1 - lower - upper) + penalty * weights
        grad_thresholds = (
            np.bincount(ranks, grad_lower)[1:] + np.bincount(ranks, grad_upper)[:-1]
        )
        grad_gaps = np.cumsum(grad_thresholds[::-1])[::-1] * [1, *np.diff(thresholds)]
        loss = penalty / 2 * (weights**2).sum() - np.log(likelihood).sum()
        return loss, np.concatenate([grad_weights, grad_gaps])

    cumulative_probs = np.cumsum(np.bincount(ranks))[:-1] / len(ranks)
    logits = np.log(cumulative_probs / (1 - cumulative_probs))
    initial_params = np.concatenate(
        [np.zeros(buckets), logits[:1], np.log(np.diff(logits))]
    )
    return unpack_params(minimize(loss_and_gradient, initial_params))
