"""Linear models for a small number of features."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit

# Features are treated as collinear if their covariance matrix is singular within this tolerance.
_SINGULARITY_TOLERANCE = 1e-12
_MAX_NEWTON_STEPS = 50
# Convergence is quadratic, so the remaining error is about the square of the last step.
_NEWTON_TOLERANCE = 1e-6


@dataclass(frozen=True)
class LinearModel:
    """A linear model with an intercept and one weight per feature column."""

    intercept: float
    weights: dict[str, float]

    def score(self) -> Column:
        """Return the linear predictor: the intercept plus the weighted sum of the features."""
        terms = [f"{weight!r}D * {feature}" for feature, weight in self.weights.items()]
        return expr(" + ".join([f"{self.intercept!r}D", *terms]))


def score_or_null(model: LinearModel | None) -> Column:
    """Return the model's score, or a null column if ``model`` is ``None``."""
    return model.score() if model else lit(None).cast("double")


def fit_least_squares(
    df: DataFrame, target: str, features: Sequence[str], ridge: float = 0.0
) -> LinearModel | None:
    """Fit least squares from single-pass covariances; return ``None`` if the fit is not unique.

    Minimises the sum of squared errors plus ``ridge`` times the sum of squared weights.
    """
    columns = [*features, target]
    means_sql = ", ".join(f"avg({column})" for column in columns)
    covariances_sql = ", ".join(
        f"covar_pop({a}, {b})" for a in features for b in columns
    )
    stats = df.selectExpr(
        "count(*) AS n",
        f"array({means_sql}) AS means",
        f"array({covariances_sql}) AS covariances",
    ).first()
    if stats.n == 0:
        return None

    covariances = np.reshape(stats.covariances, (len(features), -1))
    feature_covariance = covariances[:, :-1] + ridge / stats.n * np.eye(len(features))
    eigenvalues = np.linalg.eigvalsh(feature_covariance)
    if eigenvalues[0] <= _SINGULARITY_TOLERANCE * max(
        eigenvalues[-1], _SINGULARITY_TOLERANCE
    ):
        return None
    weights = np.linalg.solve(feature_covariance, covariances[:, -1])
    intercept = stats.means[-1] - weights @ stats.means[:-1]
    return _build_linear_model(np.append(intercept, weights), features)


def fit_logistic(
    df: DataFrame, target: str, features: Sequence[str], penalty: float
) -> LinearModel | None:
    """Fit a logistic regression on a boolean target; return ``None`` unless both classes occur.

    Minimises the mean log loss plus ``penalty`` times the sum of squared weights, without scaling
    the features. Newton's method needs only a few passes, each aggregating a small gradient and
    Hessian, whereas MLlib's quasi-Newton solver needs dozens for the same precision.
    """
    terms = ["1", *features]
    gradient_sql = ", ".join(
        f"avg((chance - DOUBLE({target})) * {term})" for term in terms
    )
    hessian_sql = ", ".join(
        f"avg(chance * (1 - chance) * {a} * {b})" for a in terms for b in terms
    )
    penalty_matrix = np.diag([0.0] + [2 * penalty] * len(features))
    coefficients = np.zeros(len(terms))
    for _ in range(_MAX_NEWTON_STEPS):
        stats = (
            df.withColumn(
                "log_odds", _build_linear_model(coefficients, features).score()
            )
            .selectExpr("*", "1 / (1 + exp(-log_odds)) AS chance")
            .selectExpr(
                f"min({target}) != max({target}) AS has_both",
                f"array({gradient_sql}) AS gradient",
                f"array({hessian_sql}) AS hessian",
            )
            .first()
        )
        if not stats.has_both:
            return None
        hessian = np.reshape(stats.hessian, penalty_matrix.shape) + penalty_matrix
        step = np.linalg.solve(hessian, stats.gradient + penalty_matrix @ coefficients)
        coefficients -= step
        if np.abs(step).max() < _NEWTON_TOLERANCE:
            return _build_linear_model(coefficients, features)
    raise RuntimeError(f"the logistic fit did not settle in {_MAX_NEWTON_STEPS} steps")


def _build_linear_model(
    coefficients: np.ndarray, features: Sequence[str]
) -> LinearModel:
    intercept, *weights = coefficients.tolist()
    return LinearModel(intercept, dict(zip(features, weights, strict=True)))
