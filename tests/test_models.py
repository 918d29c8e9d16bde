"""Test models against reference calculations, simple baselines and synthetic ground truth."""

import math
from collections import Counter
from datetime import datetime, timedelta
from itertools import product

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import desc, expr

from tests.comparing import connect
from tests.made_up import frame, trade
from wickwork.models import (
    anomalies,
    clusters,
    direction,
    factors,
    forecasts,
    garch,
    regimes,
)
from wickwork.models.regression import fit_least_squares, fit_logistic
from wickwork.operators.returns import compute_hourly_returns
from wickwork.operators.slicing import SLICE_ROWS_SETTING
from wickwork.plans import models as plans
from wickwork.plans import sql_parts as sql
from wickwork.sources.tables import read_trades

HOLDOUT_START = datetime(2020, 1, 1)


def run_duckdb_query(data_dir: str, query: str) -> pd.DataFrame:
    return connect(data_dir).sql(query).df()


def to_sorted_pandas(df, *sort_cols: str) -> pd.DataFrame:
    return df.orderBy(*sort_cols).toArrow().to_pandas()


def make_returns_df(spark, returns_by_symbol: dict[str, np.ndarray]):
    rows = [
        (symbol, datetime(2019, 1, 1) + timedelta(hours=hour), float(value))
        for symbol, values in returns_by_symbol.items()
        for hour, value in enumerate(values)
    ]
    schema = "symbol STRING, candle_start TIMESTAMP_NTZ, log_return DOUBLE"
    return spark.createDataFrame(rows, schema)


class TestTradeSides:
    def test_beats_tick_rule_on_holdout(self, spark, sample_dir):
        [[tick_rule_accuracy]] = run_duckdb_query(
            sample_dir,
            f"""WITH moves AS (
                    SELECT *, row_number() OVER w AS n, nullif(price - lag(price) OVER w, 0) AS move
                    FROM {sql.PRICED_TRADES} WINDOW w AS (PARTITION BY symbol ORDER BY {sql.TRADE_ORDER_BY}))
                SELECT avg((direction = if(latest < 0, 'S', 'B'))::INT)
                FROM (SELECT *,
                             last(move IGNORE NULLS) OVER (PARTITION BY symbol ORDER BY n) AS latest
                      FROM moves)
                WHERE moment >= '{HOLDOUT_START}' AND direction IN ('B', 'S')""",
        ).to_numpy()
        scored_df = plans.trade_direction_model(spark, sample_dir).where(
            "direction IN ('B', 'S')"
        )
        assert (
            scored_df.selectExpr("avg(INT(direction = predicted))").first()[0]
            > tick_rule_accuracy + 0.01
        )

    def test_scores_unlabelled_and_holdout_trades_independently_of_slicing(
        self, spark, setting, data_dir
    ):
        expected = connect(data_dir).sql(
            f"""SELECT symbol, moment, deal_id, price, direction FROM {sql.PRICED_TRADES}
                WHERE moment >= '{HOLDOUT_START}' OR coalesce(direction, '') NOT IN ('B', 'S')"""
        )
        unsliced = plans.trade_direction_model(spark, data_dir).collect()
        assert Counter(row[:-1] for row in unsliced) == Counter(expected.fetchall())
        setting(SLICE_ROWS_SETTING, 60)
        assert Counter(
            plans.trade_direction_model(spark, data_dir).collect()
        ) == Counter(unsliced)

    def test_duplicate_trades_get_same_prediction(self, spark, awkward_dir):
        sides_df = (
            plans.trade_direction_model(spark, awkward_dir).drop("direction").distinct()
        )
        assert sides_df.count() == sides_df.drop("predicted").distinct().count()

    def test_does_not_leak_holdout_labels(self, spark, sample_dir):
        trades_df = read_trades(spark, sample_dir)
        masked_df = trades_df.withColumn(
            "direction", expr("if(year(moment) < 2020, direction, NULL)")
        )
        with_labels, without_labels = (
            Counter(
                direction.predict_trade_sides(df, HOLDOUT_START)
                .drop("direction")
                .collect()
            )
            for df in (trades_df, masked_df)
        )
        assert with_labels == without_labels


class TestRegressions:
    def test_next_candle_probabilities_match_gradient_descent(self, spark, data_dir):
        samples = run_duckdb_query(
            data_dir,
            f"""SELECT candle_start, lead(candle_start) OVER ({sql.SERIES_WINDOW}) AS next_start,
                       (lead(close) OVER ({sql.SERIES_WINDOW}) > close)::DOUBLE AS went_up,
                       [1] || [coalesce(part / nullif(high - low, 0), 0) FOR part IN [
                           close - open, high - greatest(open, close), least(open, close) - low
                       ]] AS x
                FROM {sql.candles(300_000)} ORDER BY symbol, candle_start""",
        )
        training = samples[samples.next_start < HOLDOUT_START]
        holdout = samples[samples.candle_start >= HOLDOUT_START]
        x = np.stack(training.x)
        y = training.went_up.to_numpy()
        weights = np.zeros(4)
        for _ in range(4000):
            errors = 1 / (1 + np.exp(-x @ weights)) - y
            weights -= errors @ x / len(x) + 0.01 * weights * [0, 1, 1, 1]

        result = to_sorted_pandas(
            plans.next_candle_direction(spark, data_dir), "symbol", "candle_start"
        )
        expected = 1 / (1 + np.exp(-np.stack(holdout.x) @ weights))
        np.testing.assert_allclose(result.prob_up, expected, atol=1e-10, rtol=0)
        np.testing.assert_array_equal(result.went_up.astype(float), holdout.went_up)

    def test_range_forecasts_match_numpy_least_squares(self, spark, data_dir):
        samples = run_duckdb_query(
            data_dir,
            f"""SELECT trade_date, ln(ln(high / low)) AS actual,
                       [1, lag(actual) OVER w, avg(actual) OVER w] AS x
                FROM {sql.days(sql.POSITIVE_PRICE_TRADES)} WHERE high > low
                WINDOW w AS (PARTITION BY symbol ORDER BY trade_date
                             ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)
                QUALIFY count(*) OVER w = 5 ORDER BY symbol, trade_date""",
        )
        training = samples[samples.trade_date < HOLDOUT_START]
        holdout = samples[samples.trade_date >= HOLDOUT_START]
        weights = np.linalg.lstsq(np.stack(training.x), training.actual)[0]

        result = to_sorted_pandas(
            plans.daily_range_forecast(spark, data_dir), "symbol", "trade_date"
        )
        np.testing.assert_allclose(result.actual, holdout.actual, rtol=1e-9)
        np.testing.assert_allclose(
            result.predicted, np.stack(holdout.x) @ weights, rtol=1e-9
        )

    def test_fit_returns_none_without_unique_solution(self, spark):
        df = spark.range(50).selectExpr(
            "sin(id) AS y", "id / 7 AS a", "id / 3 AS b", "0.1D AS c"
        )
        assert fit_least_squares(df, "y", ["a"]) is not None
        assert fit_least_squares(df, "y", ["a", "b"]) is None
        assert fit_least_squares(df, "y", ["c"]) is None
        assert (
            fit_logistic(df.selectExpr("a", "true AS up"), "up", ["a"], 0.005) is None
        )

    def test_logistic_fit_converges_on_separable_imbalanced_classes(self, spark):
        df = spark.range(100_000).selectExpr("DOUBLE(id = 0) AS a", "id = 0 AS up")
        model = fit_logistic(df, "up", ["a"], 0.005)
        assert model.intercept == pytest.approx(math.log(1e-5), abs=0.01)


class TestVolumeForecast:
    def test_beats_seasonal_baseline_on_holdout(self, spark, sample_dir):
        baseline = run_duckdb_query(
            sample_dir,
            f"""WITH hours AS (
                    SELECT symbol, date_trunc('hour', moment) AS start,
                           ln(1 + sum({sql.NON_NEGATIVE_VOLUME})) AS actual,
                           if(start < '{HOLDOUT_START}', actual, NULL) AS known
                    FROM trades WHERE symbol IS NOT NULL AND moment IS NOT NULL GROUP BY 1, 2)
                SELECT actual,
                       level + coalesce(avg(known - level) OVER (PARTITION BY hour(start)), 0)
                       AS guess
                FROM (SELECT *, avg(known) OVER (PARTITION BY symbol) AS level FROM hours)
                QUALIFY known IS NULL AND level IS NOT NULL ORDER BY symbol, start""",
        )
        result = to_sorted_pandas(
            plans.hourly_volume_forecast(spark, sample_dir), "symbol", "candle_start"
        )
        np.testing.assert_allclose(result.actual, baseline.actual)
        errors = result.predicted - result.actual
        baseline_errors = baseline.guess - baseline.actual
        assert np.mean(errors.to_numpy() ** 2) < np.mean(baseline_errors**2)

    def test_has_no_lookahead_bias(self, spark, sample_dir):
        cutoff = "TIMESTAMP_NTZ '2020-01-08 12:00'"
        trades_df = read_trades(spark, sample_dir)
        modified_df = trades_df.withColumn(
            "volume", expr(f"if(moment >= {cutoff}, 9999, volume)")
        )
        before, after = (
            sorted(
                forecasts.forecast_hourly_volumes(df, HOLDOUT_START)
                .where(f"candle_start <= {cutoff}")
                .drop("actual")
                .collect()
            )
            for df in (trades_df, modified_df)
        )
        assert before and before == after


class TestGarch:
    @staticmethod
    def run_through(returns, alpha, beta) -> tuple[float, float]:
        long_run_variance = variance = np.mean(np.square(returns))
        log_likelihood = 0
        for value in returns:
            log_likelihood -= (
                math.log(2 * math.pi * variance) + value**2 / variance
            ) / 2
            variance = (
                (1 - alpha - beta) * long_run_variance
                + alpha * value**2
                + beta * variance
            )
        return log_likelihood, math.sqrt(variance)

    def test_fit_is_at_least_as_good_as_coarse_grid_search(self, spark, data_dir):
        query = f"""SELECT symbol, list(r ORDER BY candle_start) FROM {sql.HOURLY_RETURNS}
                        GROUP BY symbol HAVING count(*) >= 50 AND bool_or(r <> 0)"""
        returns_by_symbol = dict(connect(data_dir).sql(query).fetchall())
        grid = [(a / 20, b / 20) for a, b in product(range(20), repeat=2) if a + b < 20]
        for fit in plans.garch_volatility_fit(spark, data_dir).collect():
            returns = returns_by_symbol.pop(fit.symbol)
            assert fit.n_returns == len(returns)
            assert min(fit.alpha, fit.beta) >= 0 and fit.alpha + fit.beta <= 0.99
            expected = self.run_through(returns, fit.alpha, fit.beta)
            assert (fit.log_likelihood, fit.next_volatility) == pytest.approx(
                expected, rel=1e-9
            )
            assert (
                expected[0]
                >= max(self.run_through(returns, *params)[0] for params in grid) - 1e-6
            )
        assert not returns_by_symbol

    def test_recovers_parameters_from_simulated_returns(self, spark):
        returns, variance = [], 1.0
        for shock in np.random.default_rng(2).normal(size=8000):
            returns.append(shock * math.sqrt(variance))
            variance = 0.05 + 0.12 * returns[-1] ** 2 + 0.83 * variance
        fit = garch.fit_garch(make_returns_df(spark, {"A": returns})).first()
        assert (fit.alpha, fit.beta) == pytest.approx((0.12, 0.83), abs=0.03)


class TestClusters:
    @staticmethod
    def assert_settled(result: pd.DataFrame, profiles: np.ndarray) -> None:
        assert list(dict.fromkeys(result.cluster)) == [1, 2, 3, 4]
        centroids = np.array(
            [profiles[result.cluster == n].mean(axis=0) for n in (1, 2, 3, 4)]
        )
        distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
        assigned_distances = distances[np.arange(len(result)), result.cluster - 1]
        np.testing.assert_allclose(result.distance, assigned_distances, atol=1e-12)
        assert np.all(assigned_distances <= distances.min(axis=1) + 0.005)

    @staticmethod
    def profile_frame(spark, profiles: np.ndarray):
        rows = [
            (f"S{n:04}", 50, profile.tolist()) for n, profile in enumerate(profiles)
        ]
        return spark.createDataFrame(
            rows, "symbol STRING, n_trades BIGINT, profile ARRAY<DOUBLE>"
        )

    def test_assigns_each_symbol_to_nearest_centroid(self, spark, data_dir):
        shares_sql = ", ".join(
            f"avg((hour(moment) = {hour})::INT)" for hour in range(24)
        )
        expected = run_duckdb_query(
            data_dir,
            f"""SELECT symbol, count(*) AS n_trades, [{shares_sql}] AS profile FROM trades
                WHERE symbol IS NOT NULL AND moment IS NOT NULL
                GROUP BY symbol HAVING n_trades >= 50 ORDER BY symbol""",
        )
        result = to_sorted_pandas(
            plans.intraday_profile_clusters(spark, data_dir), "symbol"
        )
        assert list(result.n_trades) == list(expected.n_trades)
        self.assert_settled(result, np.stack(expected.profile))
        assert result.equals(
            to_sorted_pandas(plans.intraday_profile_clusters(spark, data_dir), "symbol")
        )

    def test_matches_brute_force_optimum(self, spark):
        profiles = np.random.default_rng(4).dirichlet(np.full(24, 0.3), size=8)
        min_inertia = min(
            sum(
                profiles[labels == n].var(axis=0).sum() * np.sum(labels == n)
                for n in set(labels)
            )
            for labels in (np.array((0, *rest)) for rest in product(range(4), repeat=7))
        )
        result = to_sorted_pandas(
            clusters.cluster_profiles(self.profile_frame(spark, profiles)), "symbol"
        )
        assert np.sum(result.distance**2) == pytest.approx(min_inertia)

    def test_converges_on_scattered_profiles(self, spark):
        profiles = np.random.default_rng(4).dirichlet(np.full(24, 0.1), size=300)
        result_df = clusters.cluster_profiles(self.profile_frame(spark, profiles))
        self.assert_settled(to_sorted_pandas(result_df, "symbol"), profiles)

    def test_finds_small_distant_cluster_among_thousands_of_symbols(self, spark):
        rng = np.random.default_rng(4)
        sizes = 3000, 3000, 2000, 3
        true_clusters = [
            rng.dirichlet(1 + 1000 * np.eye(24)[n], size)
            for n, size in enumerate(sizes)
        ]
        result_df = clusters.cluster_profiles(
            self.profile_frame(spark, np.vstack(true_clusters))
        )
        true_inertia = sum(
            cluster.var(axis=0).sum() * len(cluster) for cluster in true_clusters
        )
        assert (
            result_df.selectExpr("sum(distance * distance)").first()[0]
            <= 1.25 * true_inertia
        )

    def test_cluster_count_does_not_exceed_distinct_profiles(self, spark):
        profiles = np.eye(24)[[3, 5, 3, 3, 5, 3]]
        result = to_sorted_pandas(
            clusters.cluster_profiles(self.profile_frame(spark, profiles)), "symbol"
        )
        assert list(result.cluster) == [1, 2, 1, 1, 2, 1]


class TestFactors:
    @staticmethod
    def assert_leading_eigenvectors(factors_df, returns: pd.DataFrame) -> None:
        result = to_sorted_pandas(factors_df, "symbol", "factor")
        loadings = result.pivot(index="symbol", columns="factor", values="loading")
        assert list(loadings.index) == list(returns.columns)
        eigenvectors = loadings.to_numpy()
        corr_matrix = returns.corr().to_numpy()
        eigenvalues = np.linalg.eigvalsh(corr_matrix)[::-1][:3]
        variance_shares = result.groupby("factor").variance_share.first()
        np.testing.assert_allclose(
            variance_shares, eigenvalues / len(corr_matrix), atol=1e-9
        )
        np.testing.assert_allclose(
            eigenvectors.T @ eigenvectors, np.eye(len(eigenvalues)), atol=1e-7
        )
        np.testing.assert_allclose(
            corr_matrix @ eigenvectors, eigenvectors * eigenvalues, atol=1e-7
        )

    def test_matches_eigenvectors_of_full_correlation_matrix(self, spark, data_dir):
        eligible_returns = run_duckdb_query(
            data_dir,
            f"SELECT * FROM {sql.HOURLY_RETURNS} QUALIFY count(*) OVER (PARTITION BY symbol) >= 20",
        )
        wide = eligible_returns.pivot(
            index="candle_start", columns="symbol", values="r"
        ).fillna(0)
        returns_df = compute_hourly_returns(read_trades(spark, data_dir))
        factors_df = factors.compute_principal_factors(returns_df)
        self.assert_leading_eigenvectors(factors_df, wide.loc[:, wide.nunique() > 1])

    @pytest.mark.parametrize("scales", [[1], [1, -2], [1, 2, 3, -1]])
    def test_factors_are_orthonormal_for_perfectly_correlated_symbols(
        self, spark, scales
    ):
        series = {
            f"S{n}": scale * np.sin(np.arange(30)) for n, scale in enumerate(scales)
        }
        factors_df = factors.compute_principal_factors(
            make_returns_df(spark, series | {"steady": np.ones(30)})
        )
        self.assert_leading_eigenvectors(factors_df, pd.DataFrame(series))


class TestRegimes:
    def test_recovers_simulated_regimes(self, spark):
        # Drift and volatility of hourly returns in each regime.
        regime_params = {
            "calm": (0, 0.001),
            "trending": (0.004, 0.001),
            "turbulent": (0, 0.015),
        }
        rng = np.random.default_rng(6)
        trades, true_labels = [], []
        for symbol in "ABCD":
            labels = np.repeat(rng.permutation(list(regime_params) * 3), 70)
            prices = 1000 * np.exp(
                np.cumsum([rng.normal(*regime_params[label]) for label in labels])
            )
            start = datetime(2019, 1, 1)
            trades += [
                trade(start + timedelta(hours=n), f"{price:.4f}", symbol)
                for n, price in enumerate(prices)
            ]
            true_labels += list(labels)
        labelled_df = regimes.label_regimes(
            regimes.compute_hourly_features(frame(spark, trades))
        )
        assert (
            np.mean(
                to_sorted_pandas(labelled_df, "symbol", "candle_start").regime
                == true_labels
            )
            > 0.9
        )

    def test_labels_every_traded_hour(self, spark, data_dir):
        hourly_candles = run_duckdb_query(
            data_dir,
            f"FROM {sql.candles(3_600_000, sql.POSITIVE_PRICE_TRADES)} ORDER BY 1, 2",
        )
        result = to_sorted_pandas(
            plans.market_regimes(spark, data_dir), "symbol", "candle_start"
        )
        assert list(result.candle_start) == list(hourly_candles.candle_start)
        is_first = ~result.symbol.duplicated()
        assert set(result.regime[is_first]) == {"unknown"}
        assert result.confidence[is_first].isna().all()
        assert set(result.regime[~is_first]) == {"calm", "trending", "turbulent"}
        assert result.confidence[~is_first].between(0.33, 1).all()

    def test_fit_converges_or_raises(self, spark, sample_dir):
        features_df = regimes.compute_hourly_features(read_trades(spark, sample_dir))
        default_labels, strict_labels = (
            to_sorted_pandas(
                regimes.label_regimes(features_df, **options), "symbol", "candle_start"
            ).regime
            for options in ({}, {"tolerance": 1e-8})
        )
        assert np.mean(default_labels != strict_labels) < 0.01
        with pytest.raises(RuntimeError, match="did not settle"):
            regimes.label_regimes(features_df, max_passes=2)


class TestUnusualCandles:
    def test_injected_anomalies_rank_highest_with_correct_cause(self, spark):
        rng = np.random.default_rng(8)
        trades = [
            trade(
                datetime(2019, 12, 2) + timedelta(seconds=30 * n),
                100 + int(rng.integers(10)),
                volume=int(rng.integers(1, 10)),
                open_pos=1000 + int(rng.integers(20)) + (50_000 if n >= 3005 else 0),
                direction=str(rng.choice(["B", "S"])),
            )
            for n in range(4000)
        ]
        trades[1005]["price"] *= 3
        trades[2005].update(volume=5000, direction="?")
        scored_df = anomalies.score_candles(
            anomalies.compute_candle_features(frame(spark, trades))
        )
        top_rows = scored_df.orderBy(desc("score")).limit(3).collect()
        assert {
            (row.candle_start, row.main_cause, row.is_unusual) for row in top_rows
        } == {
            (trades[1000]["moment"], "price_range", True),
            (trades[2000]["moment"], "volume", True),
            (trades[3000]["moment"], "open_interest_change", True),
        }

    def test_scores_all_candles_with_low_anomaly_rate(self, spark, data_dir):
        result = to_sorted_pandas(
            plans.unusual_candles(spark, data_dir), "symbol", "candle_start"
        )
        assert result.groupby("symbol").size().min() == 1
        assert np.isfinite(result.score).all()
        assert 0 < result.is_unusual.mean() < 0.05

    def test_thinly_traded_symbol_uses_market_baseline(self, spark):
        start = datetime(2019, 12, 2)
        trades = [
            trade(start + timedelta(minutes=5 * n), volume=5 + n % 3)
            for n in range(500)
        ]
        trades += [
            trade(f"1{n}:00", symbol="THIN", volume=v)
            for n, v in enumerate([6, 90_000, 5])
        ]
        scored_df = anomalies.score_candles(
            anomalies.compute_candle_features(frame(spark, trades))
        )
        assert scored_df.where("is_unusual").select("symbol", "volume").collect() == [
            ("THIN", 90_000)
        ]
