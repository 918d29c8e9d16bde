"""Classify hours as calm, trending or turbulent with a hidden Markov model shared by all symbols.

Each hour has two features, computed from the symbol's recent returns: ``volatility``, a log ratio
to the symbol's median, and ``trend``, the net move as a fraction of total absolute movement. Each
regime has its own Gaussian emission distribution, and regimes tend to persist.

The model is fitted with Baum-Welch. Each sequence holds one symbol's hours, so its length is
bounded by the date range. In each iteration, tasks sum the expected counts over their sequences,
and only those sums are collected to the driver. Plain EM converges slowly, so Anderson acceleration
extrapolates the next model from the last few iterations.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, collect_list, expr, lag, sort_array, struct

from wickwork.functions.clock import HOUR_MS
from wickwork.functions.prices import log_return
from wickwork.operators.candles import symbol_window, build_time_candles
from wickwork.operators.smoothing import with_step
from wickwork.operators.trades import filter_positive_prices
from wickwork.sources.workspace import materialize

_FEATURES = ("volatility", "trend")
_MIN_VARIANCE = 0.01
_ANDERSON_HISTORY_SIZE = 6
_SYMBOLS_PER_BATCH = 256
# Avoids log(0) when the price is flat over the whole lookback window.
_VOLATILITY_FLOOR = 0.1
_SCHEMA = """symbol STRING, candle_start TIMESTAMP_NTZ, volatility DOUBLE, trend DOUBLE,
             regime STRING, confidence DOUBLE"""


def compute_hourly_features(trades: DataFrame, lookback: int = 6) -> DataFrame:
    """Compute ``volatility`` and ``trend`` for each hour with trades.

    Volatility is null for a symbol's first hour and uses a partial window for the next few. Trend
    is null until there are ``lookback`` returns, since a shorter window would overstate it.
    """
    lookback_window = symbol_window().rowsBetween(1 - lookback, 0)
    rolling_stats = (
        with_step(build_time_candles(filter_positive_prices(trades), HOUR_MS))
        .withColumn("before", lag("close").over(symbol_window()))
        .withColumn("move", log_return("close", "before"))
        .withColumns(
            {
                "net": avg("move").over(lookback_window),
                "path": avg(F.abs("move")).over(lookback_window),
            }
        )
        .withColumn(
            "usual", expr("median(nullif(path, 0))").over(Window.partitionBy("symbol"))
        )
    )
    return rolling_stats.selectExpr(
        "symbol",
        "candle_start",
        f"ln(if(path = 0, 0, path / usual) + {_VOLATILITY_FLOOR}) AS volatility",
        f"if(step < {lookback}, NULL, if(path = 0, 0, abs(net) / path)) AS trend",
    )


def label_regimes(
    hours: DataFrame, max_passes: int = 500, tolerance: float = 1e-6
) -> DataFrame:
    """Add the most likely ``regime`` and its probability, ``confidence``, to the hourly features.

    Hours whose features are all missing are labelled "unknown" with null confidence. The fit
    converges when the log likelihood per hour improves by less than ``tolerance`` and the
    parameters are stable; ``RuntimeError`` is raised if that takes more than ``max_passes``. Labels
    also depend on later hours (look-ahead bias), so they must not be used as a trading signal.
    """
    sorted_hours = sort_array(collect_list(struct("candle_start", *_FEATURES)))
    sequences = materialize(hours.groupBy("symbol").agg(sorted_hours.alias("hours")))
    model = _RegimeModel.first_guess()
    best_log_likelihood = -np.inf
    history = []
    for _ in range(max_passes):
        counts_df = sequences.mapInArrow(
            model.count, "counts ARRAY<DOUBLE>, fit DOUBLE, n BIGINT"
        )
        partition_stats = counts_df.collect()
        log_likelihood = sum(row.fit for row in partition_stats) / max(
            sum(row.n for row in partition_stats), 1
        )
        if len(history) > 1 and not log_likelihood >= best_log_likelihood - tolerance:
            model, history = history[-1][1], []
            continue
        refitted = model.refitted([row.counts for row in partition_stats])
        if (
            log_likelihood - best_log_likelihood < tolerance
            and refitted.distance_from(model) < 100 * tolerance
        ):
            return sequences.mapInArrow(refitted.label, _SCHEMA)
        best_log_likelihood = log_likelihood
        history = [*history, (model, refitted)][-_ANDERSON_HISTORY_SIZE:]
        model = _anderson_extrapolate(history)
    raise RuntimeError(f"the regimes did not settle in {max_passes} passes")


def _anderson_extrapolate(
    history: list[tuple[_RegimeModel, _RegimeModel]],
) -> _RegimeModel:
    """Apply Anderson acceleration: combine recent iterates so as to minimise their residual."""
    inputs, outputs = (
        np.array([pair[i].as_vector() for pair in history]) for i in (0, 1)
    )
    weights = np.linalg.lstsq(
        np.diff(outputs - inputs, axis=0).T, (outputs - inputs)[-1], 1e-6
    )[0]
    extrapolated = outputs[-1] - weights @ np.diff(outputs, axis=0)
    last_model = history[-1][1]
    start, transitions, means, variances = np.hsplit(
        extrapolated.reshape(3, -1), [1, 4, 6]
    )
    return _RegimeModel(
        start=_normalise_rows(np.maximum(start.T, last_model.start / 4))[0],
        transitions=_normalise_rows(
            np.maximum(transitions, last_model.transitions / 4)
        ),
        means=means,
        variances=np.maximum(variances, _MIN_VARIANCE),
    )


@dataclass(frozen=True)
class _RegimeModel:
    """Gaussian HMM parameters. Every array has one row per regime."""

    start: np.ndarray
    transitions: np.ndarray
    means: np.ndarray
    variances: np.ndarray

    @classmethod
    def first_guess(cls) -> _RegimeModel:
        return cls(
            start=np.full(3, 1 / 3),
            transitions=0.1 + 0.7 * np.eye(3),
            means=np.array([[-0.3, 0.3], [0.1, 0.7], [0.6, 0.3]]),
            variances=np.tile([0.15, 0.04], (3, 1)),
        )

    def as_vector(self) -> np.ndarray:
        return np.column_stack(
            [self.start, self.transitions, self.means, self.variances]
        ).ravel()

    def count(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Run the E-step on one partition.

        Yields one row with the expected start counts, transition counts and moments, the log
        likelihood, and the number of hours.
        """
        total_counts = np.zeros_like(self._as_counts())
        log_likelihood = 0.0
        n_hours = 0
        for batch in _batch_by_length(batches):
            features, mask = _pad_sequences(batch)
            posteriors, transitions, log_likelihoods = self._posteriors(features, mask)
            log_likelihood = log_likelihood + log_likelihoods[mask].sum()
            n_hours = n_hours + mask.sum()
            is_observed = np.isfinite(features[mask])
            values = np.nan_to_num(features[mask])
            moments = posteriors[mask].T @ np.hstack([is_observed, values, values**2])
            total_counts += np.column_stack(
                [posteriors[:, 0].sum(axis=0), transitions, moments]
            )
        yield pa.record_batch(
            {"counts": [total_counts.ravel()], "fit": [log_likelihood], "n": [n_hours]}
        )

    def refitted(self, counts: list[list[float]]) -> _RegimeModel:
        """Run the M-step and return the model estimated from the expected counts.

        The current model contributes one pseudo-observation so that no regime collapses.
        """
        pseudo_counts = self._as_counts()
        total_counts = pseudo_counts + np.reshape(
            counts, (-1, *pseudo_counts.shape)
        ).sum(axis=0)
        start, transitions, n_observed, sums, sums_of_squares = np.hsplit(
            total_counts, [1, 4, 6, 8]
        )
        means = sums / n_observed
        return _RegimeModel(
            start=start.ravel() / start.sum(),
            transitions=transitions / transitions.sum(axis=1, keepdims=True),
            means=means,
            variances=np.maximum(
                sums_of_squares / n_observed - means**2, _MIN_VARIANCE
            ),
        )

    def distance_from(self, other: _RegimeModel) -> float:
        deltas = np.hstack(
            [self.means - other.means, self.transitions - other.transitions]
        )
        return np.abs(deltas).max()

    def label(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trending = self.means[:, 1].argmax()
        calm, turbulent = (
            regime for regime in self.means[:, 0].argsort() if regime != trending
        )
        label_by_regime = {calm: "calm", trending: "trending", turbulent: "turbulent"}
        labels = pa.array(
            [label_by_regime[regime] for regime in sorted(label_by_regime)]
            + ["unknown"]
        )
        for batch in _batch_by_length(batches):
            features, mask = _pad_sequences(batch)
            all_missing = np.isnan(features[mask]).all(axis=1)
            posteriors = self._posteriors(features, mask)[0][mask]
            hours = batch["hours"].flatten()
            yield pa.record_batch(
                {
                    "symbol": batch["symbol"].take(np.nonzero(mask)[0]),
                    **{
                        name: hours.field(name) for name in ("candle_start", *_FEATURES)
                    },
                    "regime": labels.take(
                        np.where(
                            all_missing, len(label_by_regime), posteriors.argmax(axis=1)
                        )
                    ),
                    "confidence": pa.array(
                        posteriors.max(axis=1).round(6), mask=all_missing
                    ),
                }
            )

    def _as_counts(self) -> np.ndarray:
        moments = [np.ones_like(self.means), self.means, self.variances + self.means**2]
        return np.column_stack([self.start, self.transitions, *moments])

    def _posteriors(
        self, features: np.ndarray, mask: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Run forward-backward; return posteriors, expected transitions and log likelihoods."""
        deviance = (features[:, :, None] - self.means) ** 2 / self.variances + np.log(
            self.variances
        )
        deviance = np.nansum(deviance, axis=3)
        likelihood = np.exp((deviance.min(axis=2, keepdims=True) - deviance) / 2)

        forward = np.empty_like(likelihood)
        log_likelihoods = -deviance.min(axis=2) / 2
        prior = self.start
        for hour in range(forward.shape[1]):
            joint = prior * likelihood[:, hour]
            forward[:, hour] = _normalise_rows(joint)
            log_likelihoods[:, hour] += np.log(joint.sum(axis=1))
            prior = forward[:, hour] @ self.transitions

        posteriors = forward.copy()
        transitions = np.zeros_like(self.transitions)
        for hour in range(forward.shape[1] - 1, 0, -1):
            prev_forward = forward[:, hour - 1]
            smoothing_ratio = posteriors[:, hour] / (prev_forward @ self.transitions)
            posteriors[:, hour - 1] = prev_forward * (
                smoothing_ratio @ self.transitions.T
            )
            transitions += self.transitions * (
                prev_forward.T @ (smoothing_ratio * mask[:, hour, None])
            )
        return posteriors, transitions, log_likelihoods


def _batch_by_length(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield small batches of similar-length sequences to minimise padding."""
    for batch in batches:
        order = np.argsort(batch["hours"].value_lengths().to_numpy(), stable=True)
        for start in range(0, batch.num_rows, _SYMBOLS_PER_BATCH):
            yield batch.take(order[start : start + _SYMBOLS_PER_BATCH])


def _pad_sequences(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return features by sequence and hour (NaN if missing) and a mask of non-padding positions."""
    lengths = batch["hours"].value_lengths().to_numpy()
    mask = np.arange(lengths.max()) < lengths[:, None]
    features = np.full((*mask.shape, len(_FEATURES)), np.nan)
    hours = batch["hours"].flatten()
    for feature_index, name in enumerate(_FEATURES):
        features[mask, feature_index] = hours.field(name).to_numpy(zero_copy_only=False)
    return features, mask


def _normalise_rows(weights: np.ndarray) -> np.ndarray:
    return weights / weights.sum(axis=1, keepdims=True)
