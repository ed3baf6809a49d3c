"""Fit any number of least-squares models of the charges from a single pass over the data."""

import itertools
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from riskloom.functions.literals import small_table
from riskloom.models.registry import ModelRegistry, Run

INTERCEPT = "const"

# Variance below this fraction of a variable's mean square is treated as rounding noise.
_TOLERANCE = 1e-10


@dataclass(frozen=True)
class LinearModel:
    """Fitted coefficients and standard errors by term.

    ``errors`` is None if the fit is rank-deficient or has no residual degrees of freedom.
    """

    rows: int
    coefficients: dict[str, float]
    errors: dict[str, float] | None
    r2: float | None

    def prediction(self) -> Column:
        weighted_terms = (
            col(term) * c for term, c in self.coefficients.items() if term != INTERCEPT
        )
        return sum(weighted_terms, lit(self.coefficients[INTERCEPT]))


class Moments:
    """Sufficient statistics for OLS: sums of cross-products of the variables and the target."""

    def __init__(
        self, rows: DataFrame, variables: Sequence[str], target: str = "charges"
    ):
        self._names = [*dict.fromkeys(variables), target]
        factors = ["1D", *(f"double({name})" for name in self._names)]
        pairs = list(itertools.combinations_with_replacement(range(len(factors)), 2))
        totals = rows.selectExpr(
            *(f"sum({factors[i]} * {factors[j]})" for i, j in pairs)
        ).first()
        gram = np.zeros((len(factors), len(factors)))
        for (i, j), total in zip(pairs, totals):
            gram[i, j] = gram[j, i] = total or 0.0

        self._rows = int(gram[0, 0])
        self._means = gram[0, 1:] / max(self._rows, 1)
        centred = gram[1:, 1:] - self._rows * np.outer(self._means, self._means)
        has_variance = centred.diagonal() > _TOLERANCE * gram.diagonal()[1:]
        self._centred = centred * np.outer(has_variance, has_variance)

    def fit(self, predictors: Sequence[str]) -> LinearModel:
        """Regress the target on the predictors and an intercept using ordinary least squares."""
        indices = [self._names.index(name) for name in predictors]
        means = self._means[indices]
        xty = self._centred[indices, -1]
        norms = np.sqrt(self._centred.diagonal()[indices])
        scale = np.outer(*2 * [np.where(norms > 0, norms, 1.0)])
        correlation = self._centred[np.ix_(indices, indices)] / scale
        xtx_inv = np.linalg.pinv(correlation, _TOLERANCE, hermitian=True) / scale

        slopes = xtx_inv @ xty
        terms = [INTERCEPT, *predictors]
        coefficients = dict(
            zip(terms, map(float, [self._means[-1] - means @ slopes, *slopes]))
        )
        ss_total = self._centred[-1, -1]
        ss_residual = max(ss_total - slopes @ xty, 0.0)

        std_errors, dof = None, self._rows - len(terms)
        if dof > 0 and np.linalg.matrix_rank(correlation, _TOLERANCE) == len(indices):
            variance_factors = np.array(
                [1 / self._rows + means @ xtx_inv @ means, *xtx_inv.diagonal()]
            )
            std_errors = dict(
                zip(terms, np.sqrt(variance_factors * ss_residual / dof).tolist())
            )
        r2 = float(1 - ss_residual / ss_total) if ss_total else None
        return LinearModel(self._rows, coefficients, std_errors, r2)


def two_sided_p_value(t: float, dof: int) -> float:
    """Return the two-sided p-value of a Student's t statistic with ``dof`` degrees of freedom.

    In terms of the angle ``atan(t / sqrt(dof))`` the density is a power of the cosine, which
    Gauss-Legendre quadrature integrates to machine precision.
    """
    nodes, weights = np.polynomial.legendre.leggauss(100)
    end = min(math.pi / 2, 40 / math.sqrt(dof))

    def integrate_tail(start: float) -> float:
        angles = start + (nodes + 1) * (end - start) / 2
        density = np.exp((1 - dof) / 2 * np.log1p(np.tan(angles) ** 2))
        return float((end - start) * weights @ density)

    return integrate_tail(
        min(math.atan(abs(t) / math.sqrt(dof)), end)
    ) / integrate_tail(0.0)


def build_coefficient_table(
    rows: DataFrame, predictors_by_model: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Fit each model and return every term's coefficient, standard error, t statistic and p-value."""
    moments = Moments(
        rows,
        [name for predictors in predictors_by_model.values() for name in predictors],
    )
    records = []
    for name, predictors in predictors_by_model.items():
        model = moments.fit(predictors)
        for term, coefficient in model.coefficients.items():
            stats = [None] * 5
            if model.errors is not None:
                std_error = model.errors[term]
                dof = model.rows - len(model.coefficients)
                t = coefficient / std_error if std_error else None
                p_value = None if t is None else round(two_sided_p_value(t, dof), 3)
                stats = [coefficient, std_error, t, p_value, model.r2]
            records.append([name, term, *stats, model.rows])
    schema = """
        modele string, terme string, coefficient double, erreur_type double, t double,
        p_valeur double, r2 double, nb bigint"""
    return small_table(rows.sparkSession, records, schema)


def submit_candidates(
    registry: ModelRegistry,
    name: str,
    rows: DataFrame,
    candidates: Sequence[Sequence[str]],
) -> None:
    """Fit a model on each list of predictors and submit them for promotion in order."""
    moments = Moments(
        rows, [variable for predictors in candidates for variable in predictors]
    )
    for predictors in candidates:
        model = moments.fit(predictors)
        r2 = model.r2 and float(
            Decimal(str(model.r2)).quantize(Decimal("0.0001"), ROUND_HALF_UP)
        )
        params = {"features": list(predictors)}
        registry.submit(
            name, Run("lineaire", model.coefficients, "r2", {"r2": r2}, params)
        )
