"""Predict the aggressor side of trades and the direction of the next candle."""

from datetime import date

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lag, lead, when

from wickwork.functions.clock import epoch_micros, wall_clock
from wickwork.functions.prices import price_ratio, to_units
from wickwork.models.regression import fit_logistic, score_or_null
from wickwork.operators.candles import symbol_window
from wickwork.operators.slicing import WindowFrame, WindowAggregate, slice_groups
from wickwork.operators.trades import SIDE, TRADE_ORDER, filter_priced
from wickwork.sources.workspace import materialize

_NEIGHBOURS_PER_SIDE = 3
_BURST_MICROS = 1_000_000
# Prior weight of the tick rule, in votes, so that a few noisy trades cannot override it.
_TICK_RULE_LEAD = 8.5


def _burst_edge_price_sql(direction: str) -> str:
    """Build SQL for the price of the farthest neighbour in ``direction`` within the same burst."""
    when_clauses = " ".join(
        f"WHEN abs(micros_{direction}_{offset} - micros) < {_BURST_MICROS} THEN units_{direction}_{offset}"
        for offset in range(_NEIGHBOURS_PER_SIDE, 0, -1)
    )
    return f"CASE {when_clauses} END"


# Price and time differences whose signs are the features for predicting the aggressor side.
_SIDE_FEATURE_EXPRS = (
    "units - units_back_1",
    "units_ahead_1 - units",
    f"micros - micros_back_1 - {_BURST_MICROS}",
    f"units - {_burst_edge_price_sql('back')}",
    f"{_burst_edge_price_sql('ahead')} - units",
    "4 * units - units_back_2 - units_back_1 - units_ahead_1 - units_ahead_2",
)


def predict_trade_sides(trades: DataFrame, holdout_from: date) -> DataFrame:
    """Return the ``predicted`` side (B or S) of each trade with no direction or in the holdout.

    The tick rule classifies a trade as a sell if the last price change was a downtick. This model
    refines it with the price moves just before and after, because one order often sweeps several
    price levels within a second. Labelled trades vote on the side for each feature combination.
    """
    features = materialize(
        _with_side_features(filter_priced(trades))
        .withColumn(
            "vote", when(col("moment") < wall_clock(holdout_from), F.expr(SIDE))
        )
        .selectExpr(
            "tick",
            "clues",
            "vote",
            "if(vote IS NULL, struct(symbol, moment, deal_id, price, direction), NULL) AS trade",
        )
    )
    votes = features.groupBy("tick", "clues").agg(
        F.expr("coalesce(sum(vote), 0) AS votes")
    )
    # Safe to broadcast: two tick values and six ternary features give at most 1,458 rows.
    return (
        features.filter("vote IS NULL")
        .join(broadcast(votes), ["tick", "clues"])
        .selectExpr(
            "trade.*",
            f"if(votes + {_TICK_RULE_LEAD} * tick > 0, 'B', 'S') AS predicted",
        )
    )


def _with_side_features(trades: DataFrame) -> DataFrame:
    """Add ``tick`` (sign of the last price change) and ``clues`` (feature signs as one integer).

    Duplicates of a trade inherit the features of its first occurrence, so they get the same side.
    """

    def build_neighbour_columns(window: WindowSpec) -> dict[str, Column]:
        shifted_columns = {
            f"{column}_{direction}_{offset}": shift(column, offset).over(window)
            for column in ("micros", "units")
            for direction, shift in (("back", lag), ("ahead", lead))
            for offset in range(1, _NEIGHBOURS_PER_SIDE + 1)
        }
        return {**shifted_columns, "deal_back_1": lag("deal_id").over(window)}

    is_duplicate = (
        "micros = micros_back_1 AND deal_id <=> deal_back_1 AND units = units_back_1"
    )
    packed_signs = " + ".join(
        f"{3**i} * nvl(INT(sign({expr})), 0)"
        for i, expr in enumerate(_SIDE_FEATURE_EXPRS)
    )
    ticks = trades.withColumns(
        {"micros": epoch_micros("moment"), "units": to_units("price")}
    )
    windowed = (
        slice_groups(ticks, ["symbol"], TRADE_ORDER)
        .with_neighbours(_NEIGHBOURS_PER_SIDE, build_neighbour_columns)
        .with_totals(
            change=WindowAggregate(
                "last", "nullif(units - units_back_1, 0)", WindowFrame.UP_TO_LAST_TIE
            ),
            clues=WindowAggregate(
                "last",
                f"if({is_duplicate}, NULL, {packed_signs})",
                WindowFrame.UP_TO_LAST_TIE,
            ),
        )
    )
    return windowed.rows.selectExpr(
        *trades.columns, "if(change < 0, -1, 1) AS tick", "clues"
    )


def predict_next_candles(
    candles: DataFrame, holdout_from: date, penalty: float = 0.005
) -> DataFrame:
    """Predict, for each holdout candle, whether the next candle closes higher.

    Returns the probability ``prob_up`` and the actual outcome ``went_up``. A single logistic
    regression is fitted across all symbols. Its features are the candle's body and its upper and
    lower shadows, each as a fraction of the high-low range.
    """
    feature_exprs = {
        "body": "close - open",
        "upper_shadow": "high - greatest(open, close)",
        "lower_shadow": "least(open, close) - low",
    }
    has_range = F.expr("high > low")
    examples = materialize(
        candles.select(
            "symbol",
            "candle_start",
            lead("candle_start").over(symbol_window()).alias("next_start"),
            (lead("close").over(symbol_window()) > col("close")).alias("went_up"),
            *(
                when(has_range, price_ratio(expr, "high - low"))
                .otherwise(0)
                .alias(name)
                for name, expr in feature_exprs.items()
            ),
        )
    )
    holdout_start = wall_clock(holdout_from)
    training = examples.filter(col("next_start") < holdout_start)
    model = fit_logistic(training, "went_up", list(feature_exprs), penalty)
    return (
        examples.filter(col("candle_start") >= holdout_start)
        .withColumn("log_odds", score_or_null(model))
        .selectExpr(
            "symbol", "candle_start", "1 / (1 + exp(-log_odds)) AS prob_up", "went_up"
        )
    )
