"""Cluster symbols by their hourly trading profiles using k-means.

A single k-means run can converge to a poor local optimum. Many initialisations are therefore run
together, sharing each pass over the symbols, and the best one is refined until it converges.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_min, expr

from wickwork.batches import from_matrix, to_matrix
from wickwork.operators.trades import filter_timestamped
from wickwork.sources.workspace import materialize

_HOURS = range(24)
_N_INITS = 128
_MAX_ITERATIONS = 100
_CONVERGENCE_TOLERANCE = 1e-3
_MIN_IMPROVEMENT = 0.01
# Sums are accumulated as integer multiples of this step, so they do not depend on row order.
_QUANTISATION_STEP = 2.0**-36


def build_hourly_profiles(trades: DataFrame, min_trades: int = 50) -> DataFrame:
    """Compute each active symbol's ``n_trades`` and ``profile`` (trade share by hour of day)."""
    shares_sql = ", ".join(f"sum(if(hour = {hour}, n, 0)) / sum(n)" for hour in _HOURS)
    return (
        filter_timestamped(trades)
        .groupBy("symbol", expr("hour(moment) AS hour"))
        .agg(expr("count(*) AS n"))
        .groupBy("symbol")
        .agg(expr("sum(n) AS n_trades"), expr(f"array({shares_sql}) AS profile"))
        .filter(f"n_trades >= {min_trades}")
    )


def cluster_profiles(profiles: DataFrame, n_clusters: int = 4) -> DataFrame:
    """Return each symbol's ``cluster`` and its ``distance`` from that cluster's centroid.

    Clusters are numbered from 1, ordered by their minimum symbol. Fewer than ``n_clusters`` are
    returned only if there are fewer distinct profiles.
    """
    profiles = materialize(profiles)
    if profiles.isEmpty():
        return profiles.selectExpr(
            "symbol", "n_trades", "1 AS cluster", "0D AS distance"
        )

    centres = _select_best_init(profiles, _init_centroids(profiles, n_clusters))
    for _ in range(_MAX_ITERATIONS):
        assignments = profiles.withColumn(
            "distances", _centroid_distances(centres)
        ).selectExpr(
            "*", "INT(array_position(distances, array_min(distances))) - 1 AS nearest"
        )
        means, min_symbols = _summarise_clusters(assignments)
        if len(means) < len(centres):
            farthest = assignments.orderBy(
                array_min("distances").desc(), "symbol"
            ).first()
            centres = np.vstack([means, farthest.profile])
        elif np.linalg.norm(means - centres, axis=1).max() > _CONVERGENCE_TOLERANCE:
            centres = means
        else:
            cluster_ids_sql = ", ".join(
                str(sorted(min_symbols).index(s) + 1) for s in min_symbols
            )
            return assignments.withColumn(
                "to_means", _centroid_distances(means)
            ).selectExpr(
                "symbol",
                "n_trades",
                f"array({cluster_ids_sql})[nearest] AS cluster",
                "to_means[nearest] AS distance",
            )
    raise RuntimeError(f"the clusters did not settle in {_MAX_ITERATIONS} passes")


def _centroid_distances(centres: np.ndarray) -> Column:
    """Return an array column of Euclidean distances from ``profile`` to each centroid."""
    centres_sql = ", ".join(
        f"array({', '.join(f'{x!r}D' for x in row)})" for row in centres.tolist()
    )
    squared_diffs_sql = "zip_with(profile, centre, (x, y) -> (x - y) * (x - y))"
    return expr(
        f"transform(array({centres_sql}), centre -> sqrt(aggregate({squared_diffs_sql}, 0D, (a, b) -> a + b)))"
    )


def _summarise_clusters(assignments: DataFrame) -> tuple[np.ndarray, list[str]]:
    """Return the mean profile and minimum symbol of each non-empty cluster."""
    # Decimal sums do not depend on row order, so the means are reproducible.
    mean_sql = ", ".join(
        f"DOUBLE(avg(CAST(profile[{hour}] AS DECIMAL(20,18))))" for hour in _HOURS
    )
    clusters = sorted(
        assignments.groupBy("nearest")
        .agg(expr(f"array({mean_sql}) AS mean"), expr("min(symbol) AS least_symbol"))
        .collect()
    )
    return np.array([row.mean for row in clusters]), [
        row.least_symbol for row in clusters
    ]


def _init_centroids(profiles: DataFrame, n_clusters: int) -> np.ndarray:
    """Sample centroids from all profiles with k-means++, indexed by initialisation and cluster."""
    centres = np.zeros((_N_INITS, 0, len(_HOURS)))
    for cluster in range(n_clusters):
        draw_sql = f"-ln((pmod(xxhash64(symbol, {cluster}, start), {2**50}) + 1) / {2**50 + 1})"
        draws_sql = f"transform(sequence(1, {_N_INITS}), start -> {draw_sql}) AS draws"
        sampled = (
            profiles.selectExpr("profile", draws_sql)
            .mapInArrow(
                partial(_sample_centroid_candidates, centres=centres),
                "start BIGINT, entry ARRAY<DOUBLE>",
            )
            .groupBy("start")
            .agg(F.min("entry").alias("entry"))
        )
        selected = to_matrix(sampled.toArrow().sort_by("start")["entry"])
        if np.isinf(selected[:, 0]).any():
            break
        centres = np.concatenate([centres, selected[:, None, 1:]], axis=1)
    return centres


def _sample_centroid_candidates(
    batches: Iterable[pa.RecordBatch], centres: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Yield the smallest sampling key and its profile for each batch and initialisation.

    The key is an exponential draw divided by the squared distance to the nearest centroid, if any.
    """
    for batch in batches:
        points, keys = to_matrix(batch["profile"]), to_matrix(batch["draws"]).T
        if centres.size:
            with np.errstate(divide="ignore"):
                keys = keys / [
                    _squared_distances(points, run_centres).min(axis=1)
                    for run_centres in centres
                ]
        candidates = np.column_stack([keys.min(axis=1), points[keys.argmin(axis=1)]])
        yield pa.record_batch(
            {"start": np.arange(_N_INITS), "entry": from_matrix(candidates)}
        )


def _select_best_init(profiles: DataFrame, centres: np.ndarray) -> np.ndarray:
    """Run Lloyd's algorithm from every initialisation and return the lowest-cost centroids.

    Iteration stops once no run reduces its cost by more than the fraction ``_MIN_IMPROVEMENT``.
    """
    costs = np.full(len(centres), np.inf)
    for _ in range(_MAX_ITERATIONS):
        compute_stats = partial(_compute_cluster_stats, centres=centres)
        partition_stats = (
            profiles.select("profile")
            .mapInArrow(compute_stats, "totals ARRAY<BIGINT>")
            .toArrow()
        )
        totals = (
            to_matrix(partition_stats["totals"])
            .sum(axis=0)
            .reshape(*centres.shape[:2], -1)
        )
        sizes = totals[..., :1]
        inertias = totals[..., 1]
        sums = totals[..., 2:]
        centres = np.where(sizes > 0, sums / np.maximum(sizes, 1), centres)
        prev_costs, costs = costs, inertias.sum(axis=1)
        if np.all(costs >= (1 - _MIN_IMPROVEMENT) * prev_costs):
            break
    return centres[costs.argmin()]


def _compute_cluster_stats(
    batches: Iterable[pa.RecordBatch], centres: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Accumulate the fixed-point count, inertia and profile sum per initialisation and cluster."""
    totals = np.zeros((*centres.shape[:2], 2 + len(_HOURS)), np.int64)
    for batch in batches:
        points = to_matrix(batch["profile"])
        for run_centres, run_totals in zip(centres, totals, strict=True):
            sq_distances = _squared_distances(points, run_centres)
            stats = np.column_stack(
                [np.ones(len(points)), sq_distances.min(axis=1), points]
            )
            np.add.at(
                run_totals,
                sq_distances.argmin(axis=1),
                np.rint(stats / _QUANTISATION_STEP).astype(np.int64),
            )
    yield pa.record_batch({"totals": [totals.ravel()]})


def _squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((points[:, None, :] - centres) ** 2).sum(axis=2)
