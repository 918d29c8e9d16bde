"""Principal component analysis of the correlation between symbols' hourly returns.

Each row of ``Z`` holds one symbol's centred, L2-normalised returns, so the correlation matrix is
``Z Z'``. That matrix has a row per symbol and is never materialized: its eigenvectors are derived
from the leading singular vectors of ``Z``, which MLlib computes on a distributed row matrix.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.mllib.linalg.distributed import RowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import DataFrame
from pyspark.sql.functions import explode

from wickwork.batches import flatten, from_matrix, to_matrix
from wickwork.operators.returns import build_return_vectors
from wickwork.sources.workspace import materialize

_ZERO_TOLERANCE = 1e-9
_SYMBOLS_PER_BATCH = 256
_SCHEMA = "symbol STRING, factor INT, loading DOUBLE, variance_share DOUBLE"


def compute_principal_factors(
    returns: DataFrame, n_factors: int = 3, min_returns: int = 20
) -> DataFrame:
    """Return each symbol's ``loading`` on the top factors and each factor's ``variance_share``.

    Missing hourly returns are treated as 0. Symbols with constant returns or fewer than
    ``min_returns`` returns are excluded.
    """
    vectors = materialize(
        build_return_vectors(returns).filter(f"size(returns) >= {min_returns}")
    )
    distinct_hours = vectors.select(explode("hours")).distinct().toArrow()
    hours = np.sort(distinct_hours[0].to_numpy())
    non_constant = vectors.filter(f"""array_min(returns) < array_max(returns)
            OR (size(returns) < {len(hours)} AND returns[0] != 0)""")
    n_symbols = non_constant.count()
    if n_symbols == 0:
        return returns.sparkSession.createDataFrame([], _SCHEMA)

    scaled = non_constant.mapInArrow(
        partial(_scale, hours=hours), "symbol STRING, row ARRAY<DOUBLE>"
    )
    n_factors = min(n_factors, n_symbols)
    eigenvalues, eigenvectors = _compute_top_eigenpairs(
        scaled, (n_symbols, len(hours)), n_factors
    )
    weights = np.zeros((len(hours), n_factors))
    weights[:, : len(eigenvalues)] = eigenvectors / np.sqrt(eigenvalues)
    shares = np.pad(eigenvalues, (0, n_factors - len(eigenvalues))) / n_symbols
    null_space_loadings = _compute_null_space_loadings(
        scaled, weights, len(eigenvalues)
    )
    return scaled.mapInArrow(
        partial(
            _compute_loadings,
            weights=weights,
            shares=shares,
            extras=null_space_loadings,
        ),
        _SCHEMA,
    )


def _compute_top_eigenpairs(
    scaled: DataFrame, shape: tuple[int, int], n_factors: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the largest nonzero eigenvalues of Z'Z and their eigenvectors as columns."""
    rows = MLUtils.convertVectorColumnsFromML(
        scaled.select(array_to_vector("row").alias("row"))
    )
    svd = RowMatrix(materialize(rows), *shape).computeSVD(n_factors)
    eigenvalues = svd.s.toArray() ** 2
    eigenvectors = svd.V.toArray()
    is_nonzero = eigenvalues > _ZERO_TOLERANCE * eigenvalues[0]
    # An eigenvector's sign is arbitrary, so normalise it to keep results deterministic.
    signs = np.where(eigenvectors.max(axis=0) >= -eigenvectors.min(axis=0), 1, -1)
    return eigenvalues[is_nonzero], (eigenvectors * signs)[:, is_nonzero]


def _compute_null_space_loadings(
    scaled: DataFrame, weights: np.ndarray, rank: int
) -> dict[str, np.ndarray]:
    """Return loadings for the remaining factors when ``rank`` is below the requested factor count.

    Any unit vectors orthogonal to the nonzero factors are valid, so they are built from only the
    first few symbols.
    """
    n_factors = weights.shape[1]
    if rank == n_factors:
        return {}
    first_rows = scaled.orderBy("symbol").limit(n_factors).toArrow()
    basis = np.linalg.svd(to_matrix(first_rows["row"]) @ weights[:, :rank]).U
    basis[:, :rank] = 0
    return dict(zip(first_rows["symbol"].to_pylist(), basis, strict=True))


def _scale(
    batches: Iterable[pa.RecordBatch], hours: np.ndarray
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, _SYMBOLS_PER_BATCH):
            chunk = batch.slice(start, _SYMBOLS_PER_BATCH)
            row_indices, return_hours = flatten(chunk["hours"])
            rows = np.zeros((chunk.num_rows, len(hours)))
            rows[row_indices, np.searchsorted(hours, return_hours)] = flatten(
                chunk["returns"]
            )[1]
            rows -= rows.mean(axis=1, keepdims=True)
            rows /= np.linalg.norm(rows, axis=1, keepdims=True)
            yield pa.record_batch({"symbol": chunk["symbol"], "row": from_matrix(rows)})


def _compute_loadings(
    batches: Iterable[pa.RecordBatch],
    weights: np.ndarray,
    shares: np.ndarray,
    extras: dict[str, np.ndarray],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        loadings = to_matrix(batch["row"]) @ weights
        for row_index, symbol in enumerate(batch["symbol"].to_pylist()):
            loadings[row_index] += extras.get(symbol, 0)
        row_indices, factor_indices = np.indices(
            loadings.shape, dtype=np.int32
        ).reshape(2, -1)
        yield pa.record_batch(
            {
                "symbol": batch["symbol"].take(row_indices),
                "factor": factor_indices + 1,
                "loading": loadings.ravel(),
                "variance_share": shares[factor_indices],
            }
        )
