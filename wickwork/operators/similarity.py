"""Approximate nearest neighbour search for earlier trading days with a similar price path.

To avoid comparing all pairs, a k-d tree built on a sample partitions the days into cells of similar
shapes. Searching a day's own cell gives a radius that bounds the distance to its true neighbours.
Only cells within a fraction of that radius are then probed. In a large table, most cells overlap
the radius only marginally and rarely contain a neighbour.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import date, time
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, expr, zeroifnull

from wickwork.batches import from_matrix, to_matrix
from wickwork.functions.clock import HOUR_MS
from wickwork.functions.prices import log_return
from wickwork.operators.candles import build_time_candles
from wickwork.operators.trades import (
    filter_positive_prices,
    with_trade_date,
    filter_by_hours,
)
from wickwork.sources.workspace import materialize

DAYS_PER_CELL = 512

_SAMPLE_PER_CELL = 32
_MAX_DEPTH = 15
_PROBES_PER_BATCH = 256
# Added only to tree positions, to avoid skew by spreading identical shapes over many cells.
_JITTER = 1e-10

_DAY_SCHEMA = "symbol STRING, trade_date DATE, shape ARRAY<DOUBLE>"
_INDEXED_DAY_SCHEMA = f"{_DAY_SCHEMA}, position ARRAY<DOUBLE>, cell BIGINT"
_MATCH_SCHEMA = """symbol STRING, trade_date DATE, match_symbol STRING, match_date DATE,
                   distance DOUBLE"""


def compute_day_shapes(
    trades: DataFrame, hour_from: int = 10, hour_to: int = 18, min_trades: int = 20
) -> DataFrame:
    """Compute a ``shape`` per symbol and date: log returns from the open to each hourly close."""
    session_trades = filter_by_hours(
        filter_positive_prices(trades),
        time(hour_from),
        time(hour_to) if hour_to < 24 else None,
    )
    hourly_candles = with_trade_date(
        build_time_candles(session_trades, HOUR_MS), "candle_start"
    ).selectExpr("*", "hour(candle_start) AS hour")
    cumulative_returns = [
        log_return(
            f"max_by(close, if(hour <= {hour}, hour, NULL))", "min_by(open, hour)"
        )
        for hour in range(hour_from, hour_to)
    ]
    return (
        hourly_candles.groupBy("symbol", "trade_date")
        .agg(
            array(*map(zeroifnull, cumulative_returns)).alias("shape"),
            expr("sum(n_trades) AS n_trades"),
        )
        .filter(f"n_trades >= {min_trades}")
        .drop("n_trades")
    )


def find_nearest_earlier_days(
    shapes: DataFrame,
    k: int = 5,
    days_per_cell: int = DAYS_PER_CELL,
    reach: float = 0.5,
) -> DataFrame:
    """Find each day's approximate ``k`` nearest neighbours on earlier dates by Euclidean distance.

    Each day probes the cells within ``reach`` times its search radius. At 0.5, over 95% of matches
    are true nearest neighbours. At 1 the search is exact, within a distance tolerance of 1e-9.
    """
    days = materialize(
        shapes.selectExpr(
            "symbol",
            "trade_date",
            "shape",
            f"pmod(xxhash64(symbol, trade_date), {2**40}) / {2**40} AS draw",
        )
    )
    n_days = days.count()
    depth = min(math.ceil(math.log2(max(n_days / days_per_cell, 1))), _MAX_DEPTH)
    sample = days.sample(min(_SAMPLE_PER_CELL * 2**depth / max(n_days, 1), 1.0), seed=0)
    tree = _KDTree.grow(sample.toArrow(), depth)

    def add_search_radius(cell_days: pa.Table) -> pa.Table:
        return cell_days.append_column(
            "radius", [_find_nearest_neighbours(cell_days, cell_days, k)[1][:, -1]]
        )

    def find_cell_matches(probes: pa.Table, candidates: pa.Table) -> pa.Table:
        indices, distances = _find_nearest_neighbours(probes, candidates, k)
        is_match = np.isfinite(distances) & (
            distances <= probes["radius"].to_numpy()[:, None]
        )
        matched_sides = probes.take(np.nonzero(is_match)[0]), candidates.take(
            indices[is_match]
        )
        columns = [
            side[name] for side in matched_sides for name in ("symbol", "trade_date")
        ]
        names = ["symbol", "trade_date", "match_symbol", "match_date", "distance"]
        return pa.table([*columns, distances[is_match]], names)

    indexed_days = materialize(
        days.mapInArrow(tree.place, _INDEXED_DAY_SCHEMA)
        .groupBy("cell")
        .applyInArrow(add_search_radius, f"{_INDEXED_DAY_SCHEMA}, radius DOUBLE")
    )
    first_dates = dict(indexed_days.groupBy("cell").agg(F.min("trade_date")).collect())
    generate_probes = partial(tree.visit, first_dates=first_dates, reach=reach)
    probes = indexed_days.mapInArrow(
        generate_probes, f"{_DAY_SCHEMA}, radius DOUBLE, cell BIGINT"
    )
    candidates = indexed_days.drop("position", "radius")
    rank_expr = """row_number() OVER (PARTITION BY symbol, trade_date
                                  ORDER BY distance, match_date, match_symbol) AS place"""
    return (
        probes.groupBy("cell")
        .cogroup(candidates.groupBy("cell"))
        .applyInArrow(find_cell_matches, _MATCH_SCHEMA)
        .selectExpr(
            "symbol", "trade_date", rank_expr, "match_symbol", "match_date", "distance"
        )
        .filter(f"place <= {k}")
    )


def _find_nearest_neighbours(
    probes: pa.Table, candidates: pa.Table, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices and distances of each probe's ``k`` nearest earlier candidates.

    The farthest comes last. If there are fewer than ``k``, the remaining distances are infinite.
    """
    indices = np.zeros((probes.num_rows, k), dtype=np.int64)
    distances = np.full((probes.num_rows, k), np.inf)
    shapes = to_matrix(candidates["shape"])
    dates = candidates["trade_date"].to_numpy()
    effective_k = min(k, candidates.num_rows)
    for start in range(0, probes.num_rows, _PROBES_PER_BATCH):
        rows = slice(start, start + _PROBES_PER_BATCH)
        sq_distances = np.where(
            dates < probes["trade_date"][rows].to_numpy()[:, None], 0.0, np.inf
        )
        for probe_coords, candidate_coords in zip(
            to_matrix(probes["shape"][rows]).T, shapes.T, strict=True
        ):
            sq_distances += (probe_coords[:, None] - candidate_coords) ** 2
        indices[rows, :effective_k] = np.argpartition(
            sq_distances, effective_k - 1, axis=1
        )[:, :effective_k]
        distances[rows, :effective_k] = np.sqrt(
            np.take_along_axis(sq_distances, indices[rows, :effective_k], axis=1)
        )
    return indices, distances


@dataclass(frozen=True)
class _KDTree:
    """K-d tree with median splits on principal axes. Node ``n`` has children ``2n``, ``2n + 1``."""

    rotation: np.ndarray | None
    splits: dict[int, tuple[int, float]]

    @classmethod
    def grow(cls, sample: pa.Table, depth: int) -> _KDTree:
        if sample.num_rows < 2:
            return cls(None, {})
        covariance = np.atleast_2d(np.cov(to_matrix(sample["shape"]), rowvar=False))
        tree = cls(np.linalg.eigh(covariance).eigenvectors, {})
        stack = [(1, tree._positions(sample))]
        while stack:
            node, points = stack.pop()
            if node < 2 ** depth and len(points) > 1:
                axis = int(
                    np.ptp(np.quantile(points, [0.25, 0.75], axis=0), axis=0).argmax()
                )
                median = float(np.median(points[:, axis]))
                tree.splits[node] = axis, median
                above_median = points[:, axis] > median
                stack += [
                    (2 * node, points[~above_median]),
                    (2 * node + 1, points[above_median]),
                ]
        return tree

    def place(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Add each day's ``position`` in tree coordinates and the ``cell`` that contains it."""
        for batch in batches:
            positions = self._positions(batch)
            cells = np.zeros(batch.num_rows, dtype=np.int64)
            for cell, rows in self._reach(positions, np.zeros(batch.num_rows)):
                cells[rows] = cell
            positioned = batch.drop_columns("draw").append_column(
                "position", from_matrix(positions)
            )
            yield positioned.append_column("cell", pa.array(cells))

    def visit(
        self,
        batches: Iterable[pa.RecordBatch],
        first_dates: dict[int, date],
        reach: float,
    ) -> Iterator[pa.RecordBatch]:
        """Replicate each day to every cell within ``reach * radius`` that has an earlier day."""
        for batch in batches:
            dates = batch["trade_date"].to_numpy(zero_copy_only=False)
            probes = batch.select(["symbol", "trade_date", "shape", "radius"])
            radii = reach * batch["radius"].to_numpy()
            for cell, rows in self._reach(to_matrix(batch["position"]), radii):
                probe_rows = rows[dates[rows] > np.datetime64(first_dates.get(cell))]
                if len(probe_rows):
                    yield probes.take(probe_rows).append_column(
                        "cell", pa.repeat(cell, len(probe_rows))
                    )

    def _positions(self, days: pa.Table | pa.RecordBatch) -> np.ndarray:
        shapes = to_matrix(days["shape"])
        rotated = shapes if self.rotation is None else shapes @ self.rotation
        return rotated + _JITTER * days["draw"].to_numpy()[:, None]

    def _reach(
        self, positions: np.ndarray, radii: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each cell with the indices of rows inside it or closer to it than their radius."""
        stack = [(1, np.arange(len(positions)), np.zeros_like(positions))]
        while stack:
            node, rows, node_offsets = stack.pop()
            if node not in self.splits:
                yield node, rows
                continue
            axis, median = self.splits[node]
            split_offsets = positions[rows, axis] - median
            for child, on_child_side in (
                (2 * node, split_offsets <= 0),
                (2 * node + 1, split_offsets > 0),
            ):
                child_offsets = node_offsets.copy()
                child_offsets[~on_child_side, axis] = split_offsets[~on_child_side]
                in_range = on_child_side | (
                    np.linalg.norm(child_offsets, axis=1) < radii[rows]
                )
                if in_range.any():
                    stack.append((child, rows[in_range], child_offsets[in_range]))
