"""GARCH(1,1) with variance targeting, fitted to each symbol's hourly returns.

The initial variance is the mean squared return ``v``. Given a return ``r`` with conditional
variance ``h``, the next variance is ``(1 - alpha - beta) * v + alpha * r**2 + beta * h``.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from wickwork.operators.returns import build_return_vectors

# Coarse-to-fine grid search in integer thousandths: scan the full coarse grid, then refine around
# the best (alpha, beta). The likelihood can be multimodal, so a local search alone is not enough.
_GRID_STEPS = (50, 10, 2)
_MAX_PERSISTENCE = 988

_SCHEMA = """symbol STRING, n_returns BIGINT, alpha DOUBLE, beta DOUBLE, log_likelihood DOUBLE,
             next_volatility DOUBLE"""


def fit_garch(returns: DataFrame, min_returns: int = 50) -> DataFrame:
    """Fit ``alpha`` and ``beta`` for each symbol and forecast its volatility one step ahead.

    Symbols with all-zero returns or fewer than ``min_returns`` returns are excluded.
    """
    # The data is small but CPU-heavy; an explicit count stops Spark from coalescing the partitions.
    n_partitions = returns.sparkSession.sparkContext.defaultParallelism
    return (
        build_return_vectors(returns)
        .filter(f"size(returns) >= {min_returns} AND exists(returns, r -> r != 0)")
        .select("symbol", "returns")
        .repartition(n_partitions, "returns")
        .mapInArrow(_fit_symbols, _SCHEMA)
    )


def _fit_symbols(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.RecordBatch.from_pylist(
            [
                {
                    "symbol": symbol.as_py(),
                    **_fit_grid_search(returns.values.to_numpy() ** 2),
                }
                for symbol, returns in zip(
                    batch["symbol"], batch["returns"], strict=True
                )
            ]
        )


def _fit_grid_search(squared_returns: np.ndarray) -> dict:
    best_params, radius = np.zeros(2, dtype=int), 1000
    for step in _GRID_STEPS:
        offsets = np.mgrid[-radius : radius + 1 : step, -radius : radius + 1 : step]
        grid = best_params + offsets.reshape(2, -1).T
        grid = grid[(grid.min(axis=1) >= 0) & (grid.sum(axis=1) <= _MAX_PERSISTENCE)]
        log_likelihoods, next_variances = _evaluate_likelihoods(
            squared_returns, *(grid.T / 1000)
        )
        best_index = log_likelihoods.argmax()
        best_params, radius = grid[best_index], step
    return {
        "n_returns": len(squared_returns),
        "alpha": best_params[0] / 1000,
        "beta": best_params[1] / 1000,
        "log_likelihood": log_likelihoods[best_index],
        "next_volatility": np.sqrt(next_variances[best_index]),
    }


def _evaluate_likelihoods(
    squared_returns: np.ndarray, alpha: np.ndarray, beta: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the log likelihood and one-step-ahead variance for each (alpha, beta) pair."""
    variances = np.empty((len(squared_returns) + 1, len(alpha)))
    variances[0] = squared_returns.mean()
    variances[1:] = (1 - alpha - beta) * squared_returns.mean() + np.outer(
        squared_returns, alpha
    )
    for variance, next_variance in zip(variances, variances[1:], strict=False):
        next_variance += beta * variance
    fitted = variances[:-1]
    return (
        -(np.log(2 * np.pi * fitted) + squared_returns[:, None] / fitted).sum(axis=0)
        / 2,
        variances[-1],
    )
