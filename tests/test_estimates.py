"""Compare sketch-based approximate aggregates with exact results."""

import numpy as np
import pytest

from tests.comparing import connect
from wickwork.operators import estimates
from wickwork.plans import estimates as plans
from wickwork.plans import sql_parts as sql


def groups(data_dir: str, query: str) -> dict[tuple, np.ndarray]:
    """Run the query and return the last column's arrays, keyed by the preceding columns."""
    return {
        row[:-1]: np.array(row[-1]) for row in connect(data_dir).sql(query).fetchall()
    }


def assert_quantile(
    values: np.ndarray, estimate: object, quantile: float, error: float
) -> None:
    assert estimate in values
    assert np.mean(values < estimate) <= quantile + error
    assert np.mean(values <= estimate) >= quantile - error


def test_price_quantiles(spark, data_dir):
    query = f"SELECT symbol, moment::DATE, list(price) FROM {sql.PRICED_TRADES} GROUP BY 1, 2"
    prices_by_symbol_date = groups(data_dir, query)
    for row in plans.approx_price_quantiles(spark, data_dir).collect():
        prices = prices_by_symbol_date.pop((row.symbol, row.trade_date))
        assert (row.n_trades, row.low, row.high) == (
            len(prices),
            prices.min(),
            prices.max(),
        )
        for estimate, quantile in ((row.p05, 0.05), (row.p50, 0.5), (row.p95, 0.95)):
            assert_quantile(prices, estimate, quantile, error=0.002)
    assert not prices_by_symbol_date


def test_feed_delays(spark, data_dir):
    delays_by_hour = groups(
        data_dir,
        """SELECT date_trunc('hour', received_at),
                  list(floor((epoch_us(received_at) - epoch_us(moment)) * 0.001)::BIGINT)
           FROM trades WHERE moment IS NOT NULL GROUP BY 1""",
    )
    for row in plans.approx_feed_delay(spark, data_dir).collect():
        delays = delays_by_hour.pop((row.received_hour,))
        assert (row.n_trades, row.max_ms) == (len(delays), delays.max())
        assert_quantile(delays, row.p50_ms, 0.5, error=0.002)
        assert_quantile(delays, row.p99_ms, 0.99, error=0.002)
    assert not delays_by_hour


def test_large_trades(spark, data_dir):
    volumes_by_symbol = groups(
        data_dir,
        """SELECT symbol, list(volume) FROM trades
           WHERE symbol IS NOT NULL AND volume > 0 GROUP BY 1""",
    )
    for row in plans.approx_large_trades(spark, data_dir).collect():
        volumes = volumes_by_symbol.pop((row.symbol,))
        large_volumes = volumes[volumes > row.threshold]
        assert_quantile(volumes, row.threshold, 0.99, error=0.002)
        assert (row.n_trades, row.volume) == (len(volumes), volumes.sum())
        assert (row.n_large, row.large_volume) == (
            len(large_volumes),
            large_volumes.sum(),
        )
    assert not volumes_by_symbol


def test_distinct_deals(spark, data_dir):
    ids_by_symbol_period = groups(
        data_dir,
        """SELECT symbol, period, date_trunc(period, moment)::DATE, list(deal_id)
           FROM (SELECT *, unnest(['day', 'week', 'month']) AS period FROM trades)
           WHERE symbol IS NOT NULL AND moment IS NOT NULL AND deal_id IS NOT NULL GROUP BY ALL""",
    )
    for row in plans.approx_distinct_deals(spark, data_dir).collect():
        deal_ids = ids_by_symbol_period.pop((row.symbol, row.period, row.period_start))
        assert row.n_rows == len(deal_ids)
        assert row.approx_deals == pytest.approx(len(set(deal_ids)), rel=0.03)
    assert not ids_by_symbol_period


def test_sketches_stay_small_and_accurate_at_high_cardinality(spark):
    trades_df = spark.range(600_000, numPartitions=12).selectExpr(
        "'A' AS symbol",
        "TIMESTAMP_NTZ '2019-12-02' + INTERVAL 1 DAY * (id % 2) AS moment",
        "id DIV 2 AS deal_id",
        "INT(1 + id * 7919 % 600000) AS volume",
    )
    sketches_df = estimates.build_daily_deal_sketches(trades_df)
    weekly_row = (
        estimates.estimate_distinct_deals(sketches_df).filter("period = 'week'").first()
    )
    assert weekly_row.approx_deals == pytest.approx(300_000, rel=0.03)
    assert max(len(row.sketch) for row in sketches_df.collect()) < 17_000
    assert estimates.summarise_large_trades(
        trades_df
    ).first().threshold == pytest.approx(594_000, abs=600)
