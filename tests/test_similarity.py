"""Test pruned similarity and correlation searches against brute-force pairwise comparison."""

from collections import defaultdict
from datetime import date, timedelta

import numpy as np
import pytest

from tests.comparing import assert_matches_sql, connect
from wickwork.operators.correlation import correlations, with_partner_blocks
from wickwork.operators.returns import compute_hourly_returns
from wickwork.operators.similarity import compute_day_shapes, find_nearest_earlier_days
from wickwork.plans import sql_parts as sql
from wickwork.plans.market import RETURN_CORRELATIONS_SQL, similar_trading_days
from wickwork.sources.tables import read_trades


def assert_exact_nearest_neighbours(neighbours_df, days):
    shapes = {(symbol, day): np.array(shape) for symbol, day, shape in days}
    matches = defaultdict(list)
    for row in neighbours_df.orderBy("place").collect():
        query_key = (row.symbol, row.trade_date)
        match_key = (row.match_symbol, row.match_date)
        assert row.match_date < row.trade_date
        assert row.distance == pytest.approx(
            np.linalg.norm(shapes[query_key] - shapes[match_key]), abs=1e-9
        )
        matches[query_key].append(row)

    points = np.array(list(shapes.values()))
    dates = np.array([day for _, day in shapes])
    for (symbol, day), shape in shapes.items():
        expected_distances = np.sort(
            np.linalg.norm(points[dates < day] - shape, axis=1)
        )[:5]
        rows = matches[symbol, day]
        assert [row.distance for row in rows] == pytest.approx(
            expected_distances, abs=1e-9
        )
        assert [row.place for row in rows] == list(range(1, len(rows) + 1))
        assert len({(row.match_symbol, row.match_date) for row in rows}) == len(rows)


def test_similar_days_match_brute_force_nearest_neighbours(spark, data_dir):
    shape_sql = ", ".join(
        f"""coalesce(ln(last(price ORDER BY {sql.TRADE_ORDER_BY}) FILTER (hour(moment) < {hour})
                        / first(price ORDER BY {sql.TRADE_ORDER_BY})), 0)"""
        for hour in range(11, 19)
    )
    days = connect(data_dir).sql(
        f"""SELECT symbol, moment::DATE, [{shape_sql}] FROM {sql.POSITIVE_PRICE_TRADES}
            WHERE {sql.DEFAULT_HOUR_FILTER} GROUP BY 1, 2 HAVING count(*) >= 20"""
    )
    exact_df = find_nearest_earlier_days(
        compute_day_shapes(read_trades(spark, data_dir)), reach=1
    )
    assert_exact_nearest_neighbours(exact_df, days.fetchall())

    kth_distances = {
        row[:2]: row.distance for row in exact_df.orderBy("place").collect()
    }
    approx_rows = similar_trading_days(spark, data_dir).collect()
    assert len(approx_rows) == exact_df.count()
    assert (
        np.mean([row.distance <= kth_distances[row[:2]] for row in approx_rows]) > 0.98
    )


def test_search_is_exact_with_small_cells_and_many_duplicate_shapes(spark):
    rng = np.random.default_rng(5)
    shapes = rng.standard_t(3, size=(1500, 8)).cumsum(axis=1) / 100
    shapes[::3] = 0
    days = [
        (f"S{n}", date(2019, 1, 1) + timedelta(int(rng.integers(200))), shape.tolist())
        for n, shape in enumerate(shapes)
    ]
    shapes_df = spark.createDataFrame(
        days, "symbol STRING, trade_date DATE, shape ARRAY<DOUBLE>"
    )
    assert_exact_nearest_neighbours(
        find_nearest_earlier_days(shapes_df, days_per_cell=20, reach=1), days
    )


def test_approximate_search_has_high_recall(spark):
    rng = np.random.default_rng(5)
    shapes = rng.normal(size=(20_000, 8)).cumsum(axis=1)
    dates = rng.integers(200, size=len(shapes))
    days = [
        (str(n), date(2019, 1, 1) + timedelta(int(dates[n])), shape.tolist())
        for n, shape in enumerate(shapes)
    ]
    shapes_df = spark.createDataFrame(
        days, "symbol STRING, trade_date DATE, shape ARRAY<DOUBLE>"
    )
    hits = []
    for row in (
        find_nearest_earlier_days(shapes_df).filter("INT(symbol) < 400").collect()
    ):
        query_index = int(row.symbol)
        distances = np.linalg.norm(
            shapes[dates < dates[query_index]] - shapes[query_index], axis=1
        )
        hits.append(row.distance <= np.partition(distances, 4)[4] + 1e-9)
    assert len(hits) == 5 * np.count_nonzero(dates[:400]) and np.mean(hits) > 0.95


def test_symbols_pair_only_with_blocks_that_overlap_in_time(spark):
    vectors_df = spark.range(2000).selectExpr(
        "STRING(id) AS symbol",
        "transform(sequence(id, id + 29), hour -> hour * 3600000000) AS hours",
        "array_repeat(0D, 30) AS returns",
    )
    assert (
        2000
        < with_partner_blocks(vectors_df, min_hours=10, symbols_per_block=50).count()
        < 4000
    )


def test_correlations_are_independent_of_block_size(spark, data_dir):
    returns_df = compute_hourly_returns(read_trades(spark, data_dir))
    correlations_df = correlations(returns_df, symbols_per_block=4)
    assert_matches_sql(correlations_df, RETURN_CORRELATIONS_SQL, data_dir)


def test_correlation_is_null_when_returns_are_constant_in_overlapping_hours(spark):
    returns_df = spark.range(40).selectExpr(
        "TIMESTAMP_NTZ '2019-01-01' + INTERVAL 1 HOUR * id AS candle_start",
        """stack(3, 'constant', if(id < 20, 0.1D, sin(id)),
                    'nearly', if(id < 20, 0.1 + 1e-9 * cos(id), sin(id)),
                    'short', if(id < 20, cos(id), NULL)) AS (symbol, log_return)""",
    )
    pairs_df = correlations(returns_df.filter("log_return IS NOT NULL")).filter(
        "symbol_b = 'short'"
    )
    actual = {row.symbol_a: row.correlation for row in pairs_df.collect()}
    assert actual == {"constant": None, "nearly": pytest.approx(1, abs=1e-9)}
